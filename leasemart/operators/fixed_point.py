"""Solve x = b + Ax for a sparse, non-negative, contracting A, as in PageRank and absorbing Markov chains.

Uses block Jacobi iteration, with the unknowns hash-partitioned into blocks of bounded size. Each iteration solves every
block directly within a task, then propagates cross-block flow with a join. Slowly converging cycles within a block
therefore need no extra iterations.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from leasemart.storage.scratch import ScratchFolder

# A block with this many unknowns needs an 8 MB dense matrix.
BLOCK_UNKNOWNS = 1_000
MAX_PASSES_PER_WRITE = 8


def solve_fixed_point(
    constants: DataFrame,
    weights: DataFrame,
    *,
    block_unknowns: int = BLOCK_UNKNOWNS,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Solve x = b + Ax and return x with the same columns as `constants`.

    `constants` has one row per `node` and one double column for each right-hand side b. `weights` has at most one
    row per pair of these nodes: x[`node`] receives `weight` times x[`from_node`]. Iteration stops once every node's
    residual is within `tolerance`, relative to its magnitude (floored at 1). The number of iterations between
    checkpoints doubles, up to `MAX_PASSES_PER_WRITE`.
    """
    rhs_columns = [name for name in constants.columns if name != "node"]
    inflow_columns = [f"_inflow_{rhs}" for rhs in rhs_columns]
    exceeds_tolerance = [
        F.abs(inflow) > tolerance * greatest(F.abs(rhs), lit(1.0))
        for rhs, inflow in zip(rhs_columns, inflow_columns)
    ]

    scratch = ScratchFolder.until_exit(constants.sparkSession)
    initial_inflows = constants.withColumnsRenamed(
        dict(zip(rhs_columns, inflow_columns))
    )
    state = scratch.keep(
        initial_inflows.withColumns(dict.fromkeys(rhs_columns, lit(0.0)))
    )
    weights = scratch.keep(weights.select("node", "from_node", "weight"))
    n_blocks = max(1, math.ceil(state.count() / block_unknowns))
    n_passes = 1
    while not state.where(greatest(lit(False), *exceeds_tolerance)).isEmpty():
        next_state = state
        for _ in range(n_passes):
            next_state = _relax(
                next_state, weights, n_blocks, rhs_columns, inflow_columns
            )
        state = scratch.replace(state, next_state)
        n_passes = min(2 * n_passes, MAX_PASSES_PER_WRITE)
    scratch.release(weights)
    return state.select("node", *rhs_columns)


def _relax(
    state: DataFrame,
    weights: DataFrame,
    n_blocks: int,
    rhs_columns: list[str],
    inflow_columns: list[str],
) -> DataFrame:
    """Run one iteration: solve each block for its inflows, apply the deltas and propagate them to other blocks."""

    def solve_block(
        nodes: pd.DataFrame, intra_block_edges: pd.DataFrame
    ) -> pd.DataFrame:
        get_indices = pd.Index(nodes["node"]).get_indexer
        matrix = np.eye(len(nodes))
        matrix[
            get_indices(intra_block_edges["to_node"]),
            get_indices(intra_block_edges["from_node"]),
        ] -= intra_block_edges["weight"].to_numpy()
        deltas = np.linalg.solve(matrix, nodes[inflow_columns].to_numpy())
        if not np.isfinite(deltas).all():
            raise ArithmeticError("the weights don't contract")
        solution = pd.DataFrame(
            np.hstack([nodes[rhs_columns].to_numpy() + deltas, deltas]),
            columns=[*rhs_columns, *inflow_columns],
        )
        return solution.assign(from_node=nodes["node"].to_numpy())

    block, from_block = (
        pmod(xxhash64(name), lit(n_blocks)) for name in ("node", "from_node")
    )
    intra_block_edges = weights.where(block == from_block).withColumnRenamed(
        "node", "to_node"
    )
    cogrouped = state.groupBy(block).cogroup(intra_block_edges.groupBy(from_block))
    solved_df = cogrouped.applyInPandas(
        solve_block, state.withColumnRenamed("node", "from_node").schema
    )

    # Emit each node's own value alongside its outgoing messages, so the block solutions are read only once.
    self_message = struct(
        col("from_node").alias("node"),
        *rhs_columns,
        *(lit(0.0).alias(inflow) for inflow in inflow_columns),
    )
    null_values = (lit(None).cast("double").alias(rhs) for rhs in rhs_columns)
    outgoing_message = struct(
        "node",
        *null_values,
        *((col(inflow) * col("weight")).alias(inflow) for inflow in inflow_columns),
    )
    return (
        solved_df.join(weights.where(block != from_block), "from_node", "left")
        .select(inline(array(self_message, outgoing_message)))
        .where(isnotnull("node"))
        .groupBy("node")
        .agg(
            *(F.max(rhs).alias(rhs) for rhs in rhs_columns),
            *(F.sum(inflow).alias(inflow) for inflow in inflow_columns),
        )
    )
