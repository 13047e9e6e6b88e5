"""Rolling seven-day counts of comments, contacts, wins and losses per employee, with comments deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    date_sub,
    explode,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from leasemart.functions.statuses import CONTACTED, LOSE, WIN
from leasemart.functions.times import to_calendar_date
from leasemart.operators.copies import content_digest
from leasemart.storage.scratch import ScratchFolder
from leasemart.storage.store import Draft, TableStore, open_store
from leasemart.streaming.backfill import replay
from leasemart.streaming.runner import start_stream

STAFF_ACTIVITY_TABLE = "staff_activity"
WINDOW_DAYS = 7

_WINDOW_KEY = ["user_id", "window_start"]
_STATUS_COUNTS = {"n_contacted": CONTACTED, "n_won": WIN, "n_lost": LOSE}


def follow_staff_activity(
    comments: DataFrame, store: TableStore, every_seconds: float | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains activity counts for sliding windows aligned to midnight.

    Each comment is counted once, however late a duplicate arrives: it is new only if no earlier micro-batch contained
    it. Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily duplicated comment
    doesn't skew a single task.
    """
    new_comments = (
        comments.dropna(subset=["user_id", "created_at"])
        .withColumn("batch_time", current_timestamp())
        .groupBy(
            "user_id",
            to_calendar_date("created_at").alias("day"),
            "status",
            content_digest(comments).alias("posting"),
        )
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select("user_id", "day", "status")
    )
    store.create({STAFF_ACTIVITY_TABLE: _count_by_window(new_comments).schema})
    return start_stream(new_comments, store, _update_staff_activity, every_seconds)


def stream_staff_activity(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all comments through the stream and return the seven-day counts per employee."""
    store = open_store(spark, output_dir, "staff-activity")
    replay(follow_staff_activity, source_dir, ["deal_comments"], store)
    return store.read(STAFF_ACTIVITY_TABLE)


def _update_staff_activity(
    draft: Draft, postings: DataFrame, scratch: ScratchFolder
) -> None:
    batch_counts = scratch.keep(_count_by_window(postings))
    existing_counts = draft.read(STAFF_ACTIVITY_TABLE).join(
        batch_counts, _WINDOW_KEY, "left_semi"
    )
    draft.upsert(
        STAFF_ACTIVITY_TABLE,
        _sum_window_counts(existing_counts.unionByName(batch_counts)),
        _WINDOW_KEY,
    )


def _count_by_window(postings: DataFrame) -> DataFrame:
    daily_counts = postings.groupBy("user_id", "day").agg(
        count("*").alias("n_comments"),
        *(
            count_if(col("status") == status).alias(name)
            for name, status in _STATUS_COUNTS.items()
        ),
    )
    return _sum_window_counts(
        daily_counts.withColumn(
            "window_start", explode(sequence(date_sub("day", WINDOW_DAYS - 1), "day"))
        )
    )


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in ("n_comments", *_STATUS_COUNTS))
    )
