"""Count incoming leads by hour and source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from leasemart.functions.times import slot_start
from leasemart.storage.store import TableStore, open_store
from leasemart.streaming.backfill import replay
from leasemart.streaming.runner import start_stream

LEAD_INTAKE_TABLE = "lead_intake"


def follow_lead_intake(
    leads: DataFrame, store: TableStore, every_seconds: float | None = None
) -> StreamingQuery:
    """Maintain lead counts by wall-clock hour and source. Late-arriving leads count toward their creation hour."""
    counts = (
        leads.dropna(subset="created_at")
        .groupBy(slot_start("created_at", minutes=60).alias("hour_start"), "source")
        .agg(
            count("*").alias("n_leads"),
            count_if(isnull("user_id")).alias("n_tenant"),
            count("user_id").alias("n_employee"),
        )
    )
    store.create({LEAD_INTAKE_TABLE: counts.schema})
    return start_stream(
        counts,
        store,
        lambda draft, batch, _: draft.upsert(
            LEAD_INTAKE_TABLE, batch, ["hour_start", "source"]
        ),
        every_seconds,
    )


def stream_lead_intake(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all leads and return the hourly counts."""
    store = open_store(spark, output_dir, "lead-intake")
    replay(follow_lead_intake, source_dir, ["leads"], store)
    return store.read(LEAD_INTAKE_TABLE)
