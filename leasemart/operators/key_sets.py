"""Filter large tables by a set of keys."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from leasemart.operators.hot_keys import salted_join
from leasemart.operators.sizing import MAX_BROADCAST_IDS
from leasemart.storage.scratch import ScratchFolder


class KeySet:
    """The distinct non-null ids of a single-column DataFrame, materialized and counted once for repeated lookups.

    If the set is small enough to broadcast, `ascending` holds the sorted ids for file pruning; otherwise it is None.
    """

    def __init__(
        self,
        ids: DataFrame,
        scratch: ScratchFolder,
        max_broadcast: int = MAX_BROADCAST_IDS,
    ):
        self.ids = scratch.keep(ids.dropna().distinct())
        self.size = self.ids.count()
        self.ascending = (
            np.sort(self.ids.toArrow()[0].to_numpy())
            if self.size <= max_broadcast
            else None
        )

    def restrict(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose `column` is in the set, shuffling only if the set is too large to broadcast.

        For smaller sets, a min/max predicate is pushed down to the scan to skip row groups outside that range.
        """
        ids = self.ids.toDF(column)
        if self.ascending is not None:
            min_id, max_id = (
                self.ascending[[0, -1]].tolist() if self.size else (None, None)
            )
            filtered_df = df.filter(col(column).between(min_id, max_id)).join(
                broadcast(ids), column, "left_semi"
            )
        else:
            composite_id = struct(
                *(name for name, dtype in df.dtypes if dtype == "bigint")
            )
            filtered_df = salted_join(ids, df, column, child_id=composite_id)
        return filtered_df.select(*df.columns)
