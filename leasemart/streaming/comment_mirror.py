"""Keep a replica of the comments table in sync with the source change stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from leasemart.jobs.replica import copy_tables, merge_changes
from leasemart.sources.changes import keyed_changes
from leasemart.sources.crm import read_crm
from leasemart.storage.store import TableStore, open_store
from leasemart.streaming.backfill import replay
from leasemart.streaming.runner import start_stream

COMMENTS_TABLE = "deal_comments"


def follow_comments(
    changes: DataFrame,
    store: TableStore,
    source_dir: str,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Run an initial load of comments from the extract, then write only those changed in each micro-batch."""
    with store.publishing() as initial_draft:
        copy_tables(initial_draft, read_crm(store.spark, source_dir), [COMMENTS_TABLE])
    return start_stream(
        keyed_changes(changes).filter(col("table_name") == COMMENTS_TABLE),
        store,
        lambda draft, batch, scratch: merge_changes(
            draft, batch, [COMMENTS_TABLE], scratch
        ),
        every_seconds,
    )


def stream_comment_mirror(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the full change log and return the replicated comments table."""
    store = open_store(spark, output_dir, "comment-mirror")
    replay(
        partial(follow_comments, source_dir=source_dir),
        source_dir,
        ["source_changes"],
        store,
    )
    return store.read(COMMENTS_TABLE)
