"""Alert on deals not contacted by their deadline, and retract the alert if a late-arriving comment shows they were."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from leasemart.functions.columns import is_true
from leasemart.functions.statuses import CONTACTED
from leasemart.schemas import TIMESTAMP
from leasemart.storage.scratch import ScratchFolder
from leasemart.storage.store import Draft, TableStore, open_store
from leasemart.streaming.backfill import replay
from leasemart.streaming.runner import start_stream

CONTACT_ALERTS_TABLE = "contact_alerts"
AWAITING_DEADLINE_TABLE = "awaiting_deadline"

_ALERT_COLUMNS = ("deal_id", "group_id", "deadline", "first_contact_at")


def follow_contact_alerts(
    deals: DataFrame,
    comments: DataFrame,
    store: TableStore,
    time_allowed: timedelta = timedelta(hours=24),
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain alerts for deals that missed their contact deadline. Event time is the latest comment timestamp seen.

    Both streams are unioned and aggregated per deal, so comments may arrive before their deal and need no join state.
    Uncontacted deals are stored in a separate table until event time passes their deadline.
    """
    deadline = col("created_at") + time_allowed
    deal_events = deals.select(
        col("id").alias("deal_id"), "group_id", deadline.alias("deadline")
    )
    # Non-contact comments only advance event time, so they share a single state row under the null key.
    contacted_deal_id = when(col("status") == CONTACTED, col("deal_id"))
    comment_events = comments.select(
        contacted_deal_id.alias("deal_id"), col("created_at").alias("comment_at")
    )
    deal_state = (
        deal_events.unionByName(comment_events, allowMissingColumns=True)
        .groupBy("deal_id")
        .agg(
            F.max("group_id").alias("group_id"),
            F.max("deadline").alias("deadline"),
            F.min("comment_at").alias("first_contact_at"),
            F.max("comment_at").alias("last_comment_at"),
        )
    )
    store.create(
        dict.fromkeys(
            [CONTACT_ALERTS_TABLE, AWAITING_DEADLINE_TABLE],
            deal_state.select(*_ALERT_COLUMNS).schema,
        )
    )
    return start_stream(deal_state, store, _update_alerts, every_seconds)


def stream_contact_alerts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all deals and comments and return the deals not contacted within 24 hours."""
    store = open_store(spark, output_dir, "contact-alerts")
    replay(follow_contact_alerts, source_dir, ["deals", "deal_comments"], store)
    return store.read(CONTACT_ALERTS_TABLE)


def _update_alerts(draft: Draft, batch: DataFrame, scratch: ScratchFolder) -> None:
    updates = scratch.keep(batch)
    prev_event_time = lit(draft.progress.get("clock")).cast(TIMESTAMP)
    draft.progress["clock"] = updates.agg(
        greatest(F.max("last_comment_at"), prev_event_time).cast("string")
    ).first()[0]

    is_overdue = is_true(col("deadline") < lit(draft.progress["clock"]).cast(TIMESTAMP))
    is_on_time = is_true(col("first_contact_at") <= col("deadline"))
    uncontacted = (
        draft.read(AWAITING_DEADLINE_TABLE)
        .join(updates, "deal_id", "left_anti")
        .unionByName(
            updates.filter(isnotnull("deadline") & ~is_on_time).select(*_ALERT_COLUMNS)
        )
    )
    draft.upsert(
        CONTACT_ALERTS_TABLE,
        uncontacted.filter(is_overdue),
        ["deal_id"],
        clear=updates.filter(is_on_time),
    )
    draft.replace(AWAITING_DEADLINE_TABLE, uncontacted.filter(~is_overdue))
