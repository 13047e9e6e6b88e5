"""Parquet folders range-partitioned by ID, with per-file min/max statistics for file pruning."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from leasemart.operators.numbering import range_sort
from leasemart.storage.folders import Folder

_FILE_STATS_FILENAME = "_extents.json"


def write_clustered(
    df: DataFrame,
    columns: Sequence[str],
    folder: Folder,
    compression: str | None = None,
) -> None:
    """Write `df` sorted by the given ID columns, and record each column's min and max per file."""
    range_sort(df, columns).write.parquet(folder.path, compression=compression)
    written_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    stats = written_df.groupBy("_metadata.file_name").agg(
        *(array(F.min(c), F.max(c)).alias(c) for c in columns)
    )
    folder.publish_text(
        _FILE_STATS_FILENAME, json.dumps([row.asDict() for row in stats.collect()])
    )


def prune_files_by_ids(
    folder: Folder, column: str, sorted_ids: np.ndarray
) -> list[str]:
    """Return the files whose `column` range contains any of the IDs, or the whole folder if statistics are missing."""
    file_stats = (
        json.loads(folder.read_text(_FILE_STATS_FILENAME))
        if folder.has(_FILE_STATS_FILENAME)
        else [{}]
    )
    if not all(column in stats for stats in file_stats):
        return [folder.path]

    def contains_any_id(min_id: int | None, max_id: int | None) -> bool:
        return min_id is not None and sorted_ids.searchsorted(
            min_id
        ) < sorted_ids.searchsorted(max_id, "right")

    return [
        folder.path_of(stats["file_name"])
        for stats in file_stats
        if contains_any_id(*stats[column])
    ]
