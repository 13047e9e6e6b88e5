"""Deal state transitions, derived from each deal's JSON state history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    concat,
    count,
    count_distinct,
    forall,
    from_json,
    inline,
    isnull,
    json_object_keys,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
)

from leasemart.functions.parsing import parse_strictly
from leasemart.functions.times import hours_between
from leasemart.operators.sizing import repartition_if_small
from leasemart.schemas import TIMESTAMP
from leasemart.sources.crm import read_crm
from leasemart.storage.scratch import materialize
from leasemart.storage.store import publish_table

MALFORMED_HISTORIES_TABLE = "unreadable_state_flows"


def parse_state_histories(deals: DataFrame) -> DataFrame:
    """Parse non-null `state_flows` into `entries` of state and timestamp. Malformed rows keep the raw text instead."""
    # Spark's parser ignores trailing content and accepts a single object as an array. A wrapper object prevents both.
    # The input can't close the wrapper early, as it can't contain its own digest, and the key count catches injected keys.
    digest = sha2("state_flows", 256)
    wrapped_json = concat(
        lit('{"entries":'), "state_flows", lit(',"seal":"'), digest, lit('"}')
    )
    is_wrapper_intact = (col("seal") == digest) & (
        size(json_object_keys(wrapped_json)) == 2
    )
    parsed = from_json(
        wrapped_json,
        "entries array<struct<state: int, at: string>>, seal string",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )

    def parse_entry(entry: Column) -> Column:
        return struct(
            entry["state"].alias("state"),
            parse_strictly(entry["at"], TIMESTAMP).alias("at"),
        )

    def is_valid(entry: Column) -> Column:
        return entry["state"].isNotNull() & entry["at"].isNotNull()

    return (
        repartition_if_small(deals.dropna(subset="state_flows"), "deal_id")
        .select("deal_id", "state_flows", inline(array(parsed)))
        .withColumn("entries", transform("entries", parse_entry))
        .withColumn(
            "entries",
            when(is_wrapper_intact & forall("entries", is_valid), col("entries")),
        )
        .select(
            "deal_id",
            "entries",
            when(isnull("entries"), col("state_flows")).alias("state_flows"),
        )
    )


def deal_state_transitions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the count and average duration of each state transition. Malformed histories are quarantined for repair."""
    histories = materialize(parse_state_histories(read_crm(spark, source_dir).deals))
    publish_table(
        MALFORMED_HISTORIES_TABLE,
        histories.dropna(subset="state_flows").drop("entries"),
        output_dir,
    )

    n_transitions = size("entries") - 1
    transitions = arrays_zip(
        F.slice("entries", 1, n_transitions).alias("old"),
        F.slice("entries", 2, n_transitions).alias("new"),
    )
    return (
        histories.filter(n_transitions > 0)
        .select("deal_id", inline(transitions))
        .groupBy(
            col("old.state").alias("from_state"), col("new.state").alias("to_state")
        )
        .agg(
            count("*").alias("n_transitions"),
            count_distinct("deal_id").alias("n_deals"),
            avg(hours_between("old.at", "new.at")).alias("avg_hours"),
        )
        .withColumn(
            "share",
            col("n_transitions")
            / F.sum("n_transitions").over(Window.partitionBy("from_state")),
        )
    )
