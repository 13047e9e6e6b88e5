"""Reports on deal transitions between workflow steps and handoffs between groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    array_size,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    flatten,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from leasemart.functions.columns import sum_where
from leasemart.functions.statuses import (
    COMPLETED,
    EXPIRED,
    LOSE,
    TRANSFER,
    WIN,
    has_task_status,
    is_handed_off,
)
from leasemart.functions.times import hours_between
from leasemart.operators.fixed_point import solve_fixed_point
from leasemart.operators.hot_keys import SALT_COLUMN, salted_join
from leasemart.operators.joins import join_on
from leasemart.operators.ordered import with_running_columns, lead_struct, with_slice_id
from leasemart.operators.percentiles import exact_percentiles
from leasemart.plans.deals import get_tasks_with_deal_id, with_history
from leasemart.sources.crm import Crm, read_crm
from leasemart.storage.scratch import materialize


def get_handoffs(crm: Crm) -> DataFrame:
    """Return transferred or expired tasks that have a next task in the same deal, with source and target groups."""
    return (
        with_running_columns(
            crm.tasks,
            ["deal_id"],
            "deal_task_id",
            successor=lead_struct("assigned_group"),
        )
        .filter(is_handed_off() & isnotnull("successor"))
        .withColumns(
            {
                "from_group": col("assigned_group"),
                "to_group": col("successor.assigned_group"),
            }
        )
    )


def task_handoff_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate handoff counts and average hours held by source group, target group and task status."""
    return (
        get_handoffs(read_crm(spark, source_dir))
        .groupBy("from_group", "to_group", "task_status")
        .agg(
            count("*").alias("n_handoffs"),
            count_distinct("deal_id").alias("n_deals"),
            avg(_hours_held()).alias("avg_held_hours"),
        )
    )


def transfer_group_rank(
    spark: SparkSession, source_dir: str, damping: float = 0.85
) -> DataFrame:
    """Rank groups by weighted PageRank over the task transfer graph.

    Teleportation and dangling nodes (groups with no outgoing transfers) each add a constant to every group. This only
    scales the solution, so the system is solved with a constant term of 1 and then normalized.
    """
    edges = materialize(
        get_handoffs(read_crm(spark, source_dir))
        .filter(has_task_status(TRANSFER) & (col("from_group") != col("to_group")))
        .groupBy(col("from_group").alias("from_node"), col("to_group").alias("node"))
        .count()
    )
    is_incoming = col("side") == "node"
    degrees = materialize(
        edges.unpivot("count", ["node", "from_node"], "side", "group_id")
        .groupBy("group_id")
        .agg(
            sum_where(is_incoming, "count").alias("n_in"),
            sum_where(~is_incoming, "count").alias("n_out"),
        )
    )
    weights = edges.join(degrees, col("from_node") == col("group_id")).select(
        "node", "from_node", (damping * col("count") / col("n_out")).alias("weight")
    )
    ranks = solve_fixed_point(
        degrees.select(col("group_id").alias("node"), lit(1.0).alias("mass")), weights
    )
    score = col("mass") / ranks.agg(F.sum("mass")).scalar()
    return degrees.join(
        ranks.select(col("node").alias("group_id"), score.alias("score")), "group_id"
    )


def workflow_step_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute task, repeat and handoff counts, and mean and exact median hours, for each workflow step."""
    is_finished = has_task_status(COMPLETED, TRANSFER, EXPIRED)
    tasks = get_tasks_with_deal_id(read_crm(spark, source_dir)).withColumn(
        "hours", when(is_finished, _hours_held())
    )
    totals = tasks.groupBy("task_id").agg(
        count_if(has_task_status(TRANSFER)).alias("n_transferred"),
        count_if(has_task_status(EXPIRED)).alias("n_expired"),
        avg("hours").alias("avg_hours"),
    )
    step_counts = (
        tasks.groupBy("task_id", "deal_id")
        .count()
        .groupBy("task_id")
        .agg(
            F.sum("count").alias("n_tasks"),
            count("*").alias("n_deals"),
            count_if(col("count") > 1).alias("n_repeating_deals"),
        )
    )
    medians = exact_percentiles(
        tasks, ["task_id"], "hours", {"median_hours": 0.5}
    ).drop("n_values")
    return join_on(
        join_on(step_counts, totals, null_safe=["task_id"]),
        medians,
        how="left",
        null_safe=["task_id"],
    )


def workflow_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count deals, wins and losses for each path through the workflow steps, such as `1>2>4`.

    For skewed deals with very many tasks, consecutive duplicate steps are removed within each slice before the slices
    are concatenated.
    """
    crm = read_crm(spark, source_dir)
    paths = (
        with_slice_id(_get_workflow_steps(crm), ["deal_id"], "deal_task_id")
        .groupBy("deal_id", SALT_COLUMN)
        .agg(
            sort_array(collect_list(struct("deal_task_id", "task_id")))[
                "task_id"
            ].alias("steps")
        )
        .withColumn("steps", _remove_consecutive_duplicates(col("steps")))
        .groupBy("deal_id")
        .agg(
            flatten(
                sort_array(collect_list(struct(SALT_COLUMN, "steps")))["steps"]
            ).alias("steps")
        )
        .withColumn("steps", _remove_consecutive_duplicates(col("steps")))
    )
    return (
        with_history(crm.deals, crm)
        .join(paths, "deal_id", "left")
        .groupBy(
            concat_ws(">", col("steps").cast("array<string>")).alias("path"),
            zeroifnull(array_size("steps")).alias("n_steps"),
        )
        .agg(
            count("*").alias("n_deals"),
            count_if(col("outcome") == WIN).alias("n_won"),
            count_if(col("outcome") == LOSE).alias("n_lost"),
        )
    )


def step_win_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the eventual win probability and expected number of remaining tasks for each workflow step.

    Step sequences are modelled as an absorbing Markov chain that ends in a win, a loss or an open deal. Each step's
    value is its immediate reward plus the values of its successors, weighted by transition probability.
    """
    crm = read_crm(spark, source_dir)
    steps = with_running_columns(
        _get_workflow_steps(crm),
        ["deal_id"],
        "deal_task_id",
        successor=lead_struct("task_id"),
    )
    outcomes = with_history(crm.deals, crm).select("deal_id", "outcome")
    transitions = materialize(
        salted_join(outcomes, steps, "deal_id", child_id="deal_task_id")
        .groupBy(
            col("task_id").alias("node"), col("successor.task_id").alias("from_node")
        )
        .agg(
            count("*").alias("count"),
            count_if(isnull("successor") & (col("outcome") == WIN)).alias("n_won"),
        )
    )
    step_counts = transitions.groupBy("node").agg(
        F.sum("count").alias("n_tasks"), F.sum("n_won").alias("n_won")
    )
    immediate_rewards = step_counts.select(
        "node",
        (col("n_won") / col("n_tasks")).alias("win_probability"),
        lit(1.0).alias("expected_tasks"),
    )
    transition_probs = (
        transitions.dropna(subset="from_node")
        .join(step_counts, "node")
        .select("node", "from_node", (col("count") / col("n_tasks")).alias("weight"))
    )
    solution = solve_fixed_point(immediate_rewards, transition_probs)
    return (
        step_counts.drop("n_won")
        .join(solution, "node")
        .withColumnRenamed("node", "task_id")
    )


def _get_workflow_steps(crm: Crm) -> DataFrame:
    return crm.tasks.select("deal_id", "deal_task_id", "task_id").dropna()


def _hours_held() -> Column:
    return hours_between("task_created_at", "task_updated_at")


def _remove_consecutive_duplicates(steps: Column) -> Column:
    """Collapse each run of equal array elements into a single element."""
    shifted = array_prepend(steps, lit(None))
    return array_compact(
        zip_with(steps, shifted, lambda step, prev: when(~step.eqNullSafe(prev), step))
    )
