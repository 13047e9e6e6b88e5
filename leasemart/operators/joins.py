"""Equi-joins on same-named columns, with support for null-safe join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = (),
    how: str = "inner",
    *,
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Join on `keys` using standard equality and on `null_safe` using null-safe equality.

    As with a join on column names, each join key appears once in the result.
    """
    right_aliases = {name: f"_right_{name}" for name in (*keys, *null_safe)}
    condition = [col(name) == col(right_aliases[name]) for name in keys]
    condition += [col(name).eqNullSafe(col(right_aliases[name])) for name in null_safe]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {name: coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())
