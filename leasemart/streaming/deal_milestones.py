"""Track each deal's first contact and close milestones as comments arrive."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from leasemart.jobs.replica import copy_for_lookups
from leasemart.operators.key_sets import KeySet
from leasemart.plans.deals import with_history
from leasemart.sources.crm import Crm, read_crm
from leasemart.storage.scratch import ScratchFolder
from leasemart.storage.store import Draft, TableStore, open_store
from leasemart.streaming.backfill import replay
from leasemart.streaming.runner import start_stream

DEAL_MILESTONES_TABLE = "deal_milestones"

# Columns for each milestone. The first two are its sort key within the deal's history.
_CONTACT_COLUMNS = (
    "contact_task_id",
    "contact_comment_id",
    "first_contacted_time_used",
)
_CLOSE_COLUMNS = ("close_task_id", "close_comment_id", "outcome", "deal_time_used")


def follow_deal_milestones(
    comments: DataFrame,
    store: TableStore,
    source_dir: str,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain one row per deal in the extract. A late-arriving comment replaces a milestone if it sorts earlier."""
    if DEAL_MILESTONES_TABLE not in store.current():
        crm = read_crm(store.spark, source_dir)
        with store.publishing() as draft:
            copy_for_lookups(draft, crm, ["deals", "deal_tasks"])
            draft.create(
                DEAL_MILESTONES_TABLE,
                _compute_milestones(crm).schema,
                clustered_by=["deal_id"],
            )
    return start_stream(comments, store, _update_milestones, every_seconds)


def stream_deal_milestones(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all comments and return the milestones for each deal that has comments."""
    store = open_store(spark, output_dir, "deal-milestones")
    replay(
        partial(follow_deal_milestones, source_dir=source_dir),
        source_dir,
        ["deal_comments"],
        store,
    )
    return store.read(DEAL_MILESTONES_TABLE).select(
        "deal_id",
        "n_comments",
        "contact_comment_id",
        "close_comment_id",
        "outcome",
        "first_contacted_time_used",
        "deal_time_used",
    )


def _update_milestones(
    draft: Draft, comments: DataFrame, scratch: ScratchFolder
) -> None:
    deal_keys = KeySet(comments.select("deal_id"), scratch)
    batch_tables = {
        "deal_comments": comments,
        "deal_tasks": draft.look_up("deal_tasks", "deal_id", deal_keys),
        "deals": draft.look_up("deals", "id", deal_keys),
    }
    merged = (
        _compute_milestones(Crm.of(batch_tables))
        .unionByName(draft.look_up(DEAL_MILESTONES_TABLE, "deal_id", deal_keys))
        .groupBy("deal_id")
        .agg(
            F.sum("n_comments").alias("n_comments"),
            *_earliest_milestone_aggs(_CONTACT_COLUMNS),
            *_earliest_milestone_aggs(_CLOSE_COLUMNS)
        )
    )
    draft.upsert(DEAL_MILESTONES_TABLE, merged, ["deal_id"])


def _compute_milestones(crm: Crm) -> DataFrame:
    deals_with_comments = with_history(crm.deals, crm).filter(col("n_comments") > 0)
    return deals_with_comments.select(
        "deal_id", "n_comments", *_CONTACT_COLUMNS, *_CLOSE_COLUMNS
    )


def _earliest_milestone_aggs(milestone_columns: tuple[str, ...]) -> list[Column]:
    task_id, comment_id = milestone_columns[:2]
    sort_key = when(isnotnull(comment_id), struct(task_id, comment_id))
    return [min_by(name, sort_key).alias(name) for name in milestone_columns]
