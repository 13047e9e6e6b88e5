"""Maintain per-group counts of current tasks as tasks are created, claimed, reassigned and deleted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, nullif, when
from pyspark.sql.streaming import StreamingQuery

from leasemart.functions.statuses import ACTIVE, has_task_status, is_unclaimed
from leasemart.jobs.replica import copy_for_lookups, merge_changes
from leasemart.operators.diff import changed_groups
from leasemart.operators.key_sets import KeySet
from leasemart.plans.deals import MAX_ID_SENTINEL, get_latest_tasks
from leasemart.sources.changes import keyed_changes
from leasemart.sources.crm import Crm, read_crm
from leasemart.storage.scratch import ScratchFolder
from leasemart.storage.store import Draft, TableStore, open_store
from leasemart.streaming.backfill import replay
from leasemart.streaming.runner import start_stream

GROUP_QUEUES_TABLE = "group_queues"
QUEUED_TASKS_TABLE = "queued_tasks"
TASKS_TABLE = "deal_tasks"


def follow_group_queues(
    changes: DataFrame,
    store: TableStore,
    source_dir: str,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Load the initial tasks from the extract, then recompute the current task for deals affected by each micro-batch.

    Deleting a deal's latest task makes the previous one current, so the job tracks all tasks, not just queued ones.
    Counts are recomputed only for groups that gain or lose a queued task.
    """
    if GROUP_QUEUES_TABLE not in store.current():
        with store.publishing() as draft:
            copy_for_lookups(draft, read_crm(store.spark, source_dir), [TASKS_TABLE])
            queued_tasks = draft.replace(
                QUEUED_TASKS_TABLE,
                _get_queued_tasks(draft.read(TASKS_TABLE)),
                clustered_by=["queue", "deal_id"],
            )
            draft.replace(GROUP_QUEUES_TABLE, _count_queued_tasks(queued_tasks))
    task_changes = keyed_changes(changes).filter(col("table_name") == TASKS_TABLE)
    return start_stream(task_changes, store, _update_queues, every_seconds)


def stream_group_queues(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the full change log and return each group's counts of unclaimed and claimed current tasks."""
    store = open_store(spark, output_dir, "group-queues")
    replay(
        partial(follow_group_queues, source_dir=source_dir),
        source_dir,
        ["source_changes"],
        store,
    )
    return store.read(GROUP_QUEUES_TABLE)


def _update_queues(draft: Draft, changes: DataFrame, scratch: ScratchFolder) -> None:
    deal_keys = KeySet(
        merge_changes(draft, changes, [TASKS_TABLE], scratch).parents(
            TASKS_TABLE, draft.before, "deal_id"
        ),
        scratch,
    )
    old_tasks, new_tasks = (
        _get_queued_tasks(release.look_up(TASKS_TABLE, "deal_id", deal_keys))
        for release in (draft.before, draft)
    )
    new_tasks = draft.upsert(
        QUEUED_TASKS_TABLE,
        new_tasks,
        ["deal_id"],
        clear=deal_keys.ids,
        n_keys=deal_keys.size,
    )
    queue_keys = KeySet(
        changed_groups(old_tasks, new_tasks, ["queue"]).select("queue"), scratch
    )
    group_ids = queue_keys.ids.select(
        nullif("queue", lit(MAX_ID_SENTINEL)).alias("group_id")
    )
    counts = _count_queued_tasks(draft.look_up(QUEUED_TASKS_TABLE, "queue", queue_keys))
    draft.upsert(
        GROUP_QUEUES_TABLE,
        counts,
        ["group_id"],
        clear=group_ids,
        n_keys=queue_keys.size,
    )


def _get_queued_tasks(tasks: DataFrame) -> DataFrame:
    """Return each deal's latest task if it is active. The lookup key `queue` is the group ID, or a sentinel if null."""
    active_tasks = get_latest_tasks(Crm.of({TASKS_TABLE: tasks})).filter(
        has_task_status(ACTIVE)
    )
    return active_tasks.select(
        "deal_id",
        col("assigned_group").alias("group_id"),
        coalesce("assigned_group", lit(MAX_ID_SENTINEL)).alias("queue"),
        is_unclaimed().alias("is_unclaimed"),
        "task_created_at",
    )


def _count_queued_tasks(queued_tasks: DataFrame) -> DataFrame:
    unclaimed = col("is_unclaimed")
    return queued_tasks.groupBy("group_id").agg(
        count_if(unclaimed).alias("n_unclaimed"),
        count_if(~unclaimed).alias("n_claimed"),
        F.min(when(unclaimed, col("task_created_at"))).alias("oldest_unclaimed_at"),
    )
