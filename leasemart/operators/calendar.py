"""Gap filling for daily time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, explode, least, sequence

from leasemart.operators.joins import join_on
from leasemart.storage.scratch import materialize


def fill_calendar(
    daily_counts: DataFrame, key: str, date_column: str, min_days: int = 1
) -> DataFrame:
    """Fill missing dates with zero counts, so that every key covers the full date range of the input.

    A range shorter than `min_days` is extended backwards. The input has one row per key and date, so a per-key window
    over the result is bounded by the number of days, regardless of how many source rows were counted.
    """
    counts = materialize(daily_counts)
    start_date = least(F.min(date_column), date_sub(F.max(date_column), min_days - 1))
    calendar = (
        counts.select(key)
        .distinct()
        .withColumn(
            "_days", counts.agg(sequence(start_date, F.max(date_column))).scalar()
        )
    )
    filled = join_on(
        calendar.select(key, explode("_days").alias(date_column)),
        counts,
        [date_column],
        "left",
        null_safe=[key],
    )
    return filled.fillna(
        0, subset=[name for name in counts.columns if name not in (key, date_column)]
    )
