"""Assign rows to shards using weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored as -ln(u) / weight, where u is a hash of the row key and the child's name, and the
lowest score wins. Each child therefore receives rows in proportion to its weight, and reweighting moves rows only into
or out of the subtrees whose weight changed. See Weil et al., "CRUSH: Controlled, Scalable, Decentralized Placement of
Replicated Data" (2006). Each row needs one hash per child along its path, rather than one per shard.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    pmod,
    row_number,
    struct,
    transform,
    xxhash64,
)

from leasemart.llm.frames import unique_column_name, uniform_hash
from leasemart.operators.sizing import broadcast_ids_if_small

BUCKETS_PER_SHARD = 4_096


class Shard(NamedTuple):
    """A shard and its location. Shards of a later `generation` form a separate subtree within their region."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


@dataclass(frozen=True)
class ShardTree:
    """The shard topology of a corpus. The weight of a rack or region is the sum of its shard weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self):
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "weights have to be finite and not negative, and one has to be positive"
            )
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers have to be distinct")

    @classmethod
    def regular(
        cls, n_regions: int, racks_per_region: int, shards_per_rack: int
    ) -> Self:
        """Build a balanced tree of equally weighted shards, numbered from 0."""
        locations = product(
            range(n_regions), range(racks_per_region), range(shards_per_rack)
        )
        return cls(
            tuple(
                Shard(n, f"region-{region}", f"rack-{rack}")
                for n, (region, rack, _) in enumerate(locations)
            )
        )

    def grown(self, *new_shards: Shard) -> Self:
        """Return a tree with the given shards added. Rows move only to the new shards.

        They form a new generation, since raising an existing rack's weight would also move rows to its old shards.
        """
        generation = 1 + max(shard.generation for shard in self.shards)
        return type(self)(
            (
                *self.shards,
                *(shard._replace(generation=generation) for shard in new_shards),
            )
        )

    def reweighted(self, number: int, weight: float) -> Self:
        """Return a tree with one shard's weight updated. A weight of 0 drains the shard."""
        return type(self)(
            tuple(
                s._replace(weight=weight) if s.number == number else s
                for s in self.shards
            )
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. Keys are hashed as strings, and all null keys map to the same shard."""
        key_hash = xxhash64(key.cast("string"))

        def score_child(child: Column) -> Column:
            return struct(
                -log(uniform_hash(key_hash, child["name"])) / child["weight"],
                child["next"].alias("next"),
            )

        selected = lit(0)
        for level in self._levels():
            nodes = from_json(
                lit(json.dumps(level)),
                "array<array<struct<name string, weight double, next int>>>",
            )
            selected = array_min(transform(nodes[selected], score_child))["next"]
        return selected

    def _levels(self) -> list[list[list[dict]]]:
        """Return each node's children by level. `next` is a child's index in the next level, or its shard number."""
        nodes = [[shard for shard in self.shards if shard.weight]]
        levels = []
        for depth in (1, 2, 3):
            level, next_nodes = [], []
            for shards in nodes:
                children = defaultdict(list)
                for shard in shards:
                    path = [[shard.region, shard.generation], shard.rack, shard.number]
                    children[json.dumps(path[:depth])].append(shard)
                level.append([])
                for name, subtree in sorted(children.items()):
                    next_id = subtree[0].number if depth == 3 else len(next_nodes)
                    level[-1].append(
                        {
                            "name": name,
                            "weight": math.fsum(s.weight for s in subtree),
                            "next": next_id,
                        }
                    )
                    next_nodes.append(subtree)
            levels.append(level)
            nodes = next_nodes
        return levels


def shard_rows(
    df: DataFrame,
    tree: ShardTree,
    key: str = "doc_id",
    *,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index in the shard's fixed pseudo-random order.

    Each shard is numbered in thousands of parallel buckets, so no task processes a whole shard, and rows are shuffled
    once. The input is scanned a second time for its keys and must be deterministic. Rows with duplicate or null keys
    share a shard but get distinct slots; the `tie_breakers` columns spread them across its buckets. All rows and
    columns are preserved, but existing `shard` and `slot` columns are overwritten.
    """
    hash_column, bucket_column, offset_column = (
        unique_column_name(df, name) for name in ("draw", "run", "first_slot")
    )
    sharded = df.withColumns(
        {"shard": tree.shard_of(col(key)), hash_column: xxhash64(key, *tie_breakers)}
    )
    sharded = sharded.withColumn(
        bucket_column,
        col("shard").cast("long") * BUCKETS_PER_SHARD
        + pmod(hash_column, lit(BUCKETS_PER_SHARD)),
    )

    rows_before = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_column)
    ) - col("count")
    offsets = (
        sharded.groupBy("shard", bucket_column)
        .count()
        .select(bucket_column, rows_before.alias(offset_column))
    )
    position = (
        row_number().over(
            Window.partitionBy(bucket_column).orderBy(hash_column, key, *tie_breakers)
        )
        - 1
    )
    with_offsets = sharded.join(
        broadcast_ids_if_small(offsets, len(tree.shards) * BUCKETS_PER_SHARD),
        bucket_column,
    )
    return with_offsets.withColumn("slot", col(offset_column) + position).drop(
        hash_column, bucket_column, offset_column
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `shard_rows` to a new directory, partitioned by shard with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
