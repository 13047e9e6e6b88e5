"""Approximate maximum inner product search over multiple shifted Hilbert curves.

See Liao, Lopez and Leutenegger, "High dimensional similarity search with space filling curves" (2001). Vectors and
queries are range-partitioned together by their keys on each curve. Each query is scored exactly against the window
around its position, and the top results from all windows are merged. The window size is calibrated to reach the target
recall against the exact neighbours of a sample of queries.

Each pass searches a few curves and persists its results. Executor disks therefore hold only one copy of the vectors
per curve in the current pass, and losing an executor means recomputing at most that pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    ceil,
    col,
    collect_list,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    percentile,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from leasemart.llm.batches import arrow_column, map_batches, map_groups
from leasemart.llm.hilbert import CurveFamily
from leasemart.operators.numbering import number_rows
from leasemart.storage.scratch import ScratchFolder, materialize, releasing_shuffles

MIN_WINDOW = 256
MAX_BLOCK_POINTS = 8_192
QUERIES_PER_MATMUL = 256

_POINT_KEY = ["point", "is_query"]
_PAIR_SCHEMA = "asker long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double, window long"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    n_curves: int = 16,
    curves_per_pass: int = 3,
    target_recall: float = 0.92,
    n_fitting_vectors: int = 2_048,
    n_calibration_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k` vectors, excluding its own id: `query_id`, `rank`, `vec_id` and `score`.

    The score is the exact inner product in double precision, and ties go to the lower id. All vectors are indexed.
    Sampling is used only to fit the curve scale (`n_fitting_vectors`) and to calibrate `window`, the number of
    positions searched on each side (`n_calibration_queries`). Unclustered vectors need a wide window for high recall.
    `curves_per_pass` trades disk space against the number of passes and does not affect the result.

    Rows are dropped if the id is null, or the vector is null, empty, zero, or has a null or non-finite component.
    Duplicate ids keep the greatest vector, and shorter vectors are zero-padded. Identical queries are searched once,
    and only the k + 1 lowest ids among identical vectors can appear in the results. Other columns are ignored.
    """
    spark = vectors.sparkSession
    with ScratchFolder(spark) as scratch, releasing_shuffles(spark):
        valid_queries = scratch.keep(
            _select_valid_vectors(queries, id_column, vector_column)
        )
        duplicate_rank = F.row_number().over(
            Window.partitionBy("vector").orderBy("point")
        )
        ranked_vectors = _select_valid_vectors(
            vectors, id_column, vector_column
        ).withColumn("copy", duplicate_rank)
        index_points = (
            ranked_vectors.filter(col("copy") <= k + 1)
            .drop("copy")
            .withColumn("is_query", lit(False))
        )
        query_points = (
            valid_queries.groupBy("vector")
            .agg(F.min("point").alias("point"))
            .withColumn("is_query", lit(True))
        )
        points = scratch.keep(index_points.unionByName(query_points))

        vector_sample = _sample(points.filter("NOT is_query"), n_fitting_vectors)
        query_sample = _sample(points.filter("is_query"), n_calibration_queries)
        if not len(vector_sample) or not len(query_sample):
            return spark.createDataFrame([], _RESULT_SCHEMA)
        curve_family = CurveFamily.fit(
            _to_matrix(vector_sample["vector"]), n_curves, seed
        )
        points = scratch.replace(points, _with_positions(points, curve_family, scratch))
        window = max(
            _calibrate_window(points, query_sample, k, target_recall), MIN_WINDOW, 4 * k
        )

        first_pass, *later_passes = (
            range(n_curves)[n : n + curves_per_pass]
            for n in range(0, n_curves, curves_per_pass)
        )
        top_pairs = scratch.keep(
            _search_windows(points, first_pass, window, k + 1, None)
        )
        for curves in later_passes:
            top_pairs = scratch.replace(
                top_pairs, _search_windows(points, curves, window, k + 1, top_pairs)
            )

        unique_queries = points.filter("is_query").select(
            "vector", col("point").alias("asker")
        )
        by_score = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return materialize(
            valid_queries.join(unique_queries, "vector")
            .select(col("point").alias("query_id"), "asker")
            .join(top_pairs, "asker")
            .filter(col("vec_id") != col("query_id"))
            .select(
                "query_id",
                F.row_number().over(by_score).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
            .withColumn("window", lit(window).cast("long"))
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    points = df.select(
        col(id_column).cast("long").alias("point"), col(vector_column).alias("vector")
    )
    is_valid = forall("vector", lambda x: F.abs(x) < float("inf")) & exists(
        "vector", lambda x: x != 0
    )
    return (
        points.filter(col("point").isNotNull() & is_valid)
        .groupBy("point")
        .agg(F.max("vector").alias("vector"))
    )


def _sample(points: DataFrame, size: int) -> pa.Table:
    return points.orderBy(xxhash64("point")).limit(size).toArrow()


def _with_positions(
    points: DataFrame, curves: CurveFamily, scratch: ScratchFolder
) -> DataFrame:
    """Add each point's `positions` on all curves, using a single range sort of the keys without the vectors."""

    def compute_keys(batch: pa.Array) -> pa.Array:
        keys = curves.keys(
            _to_matrix(batch.field("vector")),
            batch.field("is_query").to_numpy(zero_copy_only=False),
        )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    inputs = points.withColumn("pair", struct("vector", "is_query"))
    curve_keys = inputs.select(
        *_POINT_KEY,
        arrow_column(inputs, "pair", compute_keys, "array<long>").alias("keys"),
    )
    n_points = points.count()
    curve_positions = transform(
        sort_array(collect_list("id")), lambda row_number: row_number % n_points
    )
    with ScratchFolder(points.sparkSession) as sort_scratch:
        exploded_keys = sort_scratch.keep(curve_keys).select(
            *_POINT_KEY, posexplode("keys").alias("curve", "key")
        )
        numbered = number_rows(
            exploded_keys, ["curve", "key", *_POINT_KEY], sort_scratch, first=0
        )
        positions = scratch.keep(
            numbered.groupBy(*_POINT_KEY).agg(curve_positions.alias("positions"))
        )
    return points.join(positions, _POINT_KEY)


def _calibrate_window(
    points: DataFrame, query_sample: pa.Table, k: int, recall: float
) -> int:
    """Return the window that covers a `recall` fraction of the sample's exact neighbours on at least one curve."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_top_k_pairs(
                query_sample, pa.table(batch), k + 1
            ).to_batches()

    index_points = points.filter("NOT is_query")
    ground_truth = _rank_top_k(
        map_batches(
            index_points.select("point", "vector"), score_batches, _PAIR_SCHEMA
        ),
        k + 1,
    ).filter("asker != vec_id")
    queries = points.filter(
        col("is_query") & col("point").isin(query_sample["point"].to_pylist())
    )
    pairs = ground_truth.join(
        queries.select(col("point").alias("asker"), col("positions").alias("origins")),
        "asker",
    )
    min_distance = array_min(
        zip_with(
            "positions", "origins", lambda position, origin: F.abs(position - origin)
        )
    )
    neighbours = index_points.join(
        broadcast(pairs.withColumnRenamed("vec_id", "point")), "point"
    )
    return neighbours.agg(ceil(percentile(min_distance, recall))).first()[0] or 0


def _search_windows(
    points: DataFrame, curves: range, window: int, k: int, top_pairs: DataFrame | None
) -> DataFrame:
    """Search each query's windows on the given curves, merge with the previous `top_pairs`, and keep the top k.

    Each curve is split into blocks of positions, and a query is scored in every block its window overlaps. Its current
    k-th best score is passed as `floor`, so each block can prune pairs that cannot reach the top k.
    """
    query_points = points.filter("is_query").withColumn(
        "floor", lit(None).cast("double")
    )
    if top_pairs is not None:
        min_scores = (
            top_pairs.filter(col("rank") == k)
            .select("asker", "score")
            .toDF("point", "floor")
        )
        query_points = query_points.drop("floor").join(min_scores, "point", "left")

    block_size = min(window, MAX_BLOCK_POINTS)
    margin = when(col("is_query"), window).otherwise(0)
    bounds = greatest(col("position") - margin, lit(0)), col("position") + margin
    block_points = (
        query_points.unionByName(
            points.filter("NOT is_query"), allowMissingColumns=True
        )
        .select(
            "*",
            posexplode(F.slice("positions", curves.start + 1, len(curves))).alias(
                "curve", "position"
            ),
        )
        .withColumn(
            "block", explode(sequence(*(floor(bound / block_size) for bound in bounds)))
        )
        .drop("positions", "position")
    )

    def rerank(block: pa.Table) -> pa.Table:
        queries = block.filter(block["is_query"])
        candidates = block.filter(pc.invert(block["is_query"]))
        return _score_top_k_pairs(queries, candidates, k, queries["floor"].to_numpy())

    pairs = map_groups(block_points, ["curve", "block"], rerank, _PAIR_SCHEMA)
    return _rank_top_k(
        pairs if top_pairs is None else pairs.unionByName(top_pairs.drop("rank")), k
    )


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top k distinct pairs per query, with their `rank`. Spark also applies the limit before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("asker").orderBy(desc("score"), "vec_id")
    )
    return pairs.withColumn("rank", rank).filter(col("rank") <= k).distinct()


def _score_top_k_pairs(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    min_scores: np.ndarray | float = np.nan,
) -> pa.Table:
    """Return each query's top k candidates, pruning those clearly below its minimum score. NaN means no minimum.

    Candidates are selected by matrix multiplication, with a tolerance for rounding error. Their scores are then
    recomputed by summing in component order, so a pair gets an identical score in every block.
    """
    matrix = _to_matrix(
        pa.concat_tables([queries.select(["vector"]), candidates.select(["vector"])])[
            "vector"
        ]
    )
    left = matrix[: len(queries)]
    right = matrix[len(queries) :]
    ids = candidates["point"].to_numpy()
    min_scores = np.broadcast_to(min_scores, len(left))
    tolerances = 1e-12 * np.abs(left).sum(axis=1) * np.abs(right).max(initial=0)
    results = [(np.zeros(0, np.intp), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(0, len(left) if len(right) else 0, QUERIES_PER_MATMUL):
        batch = slice(start, start + QUERIES_PER_MATMUL)
        rows, columns = _select_top_k_candidates(
            left[batch] @ right.T, k, min_scores[batch], tolerances[batch]
        )
        scores = sum(a[rows] * b[columns] for a, b in zip(left[batch].T, right.T))
        order = np.lexsort((ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        results.append((start + rows[top_k], ids[columns[top_k]], scores[top_k]))
    rows, vec_ids, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {"asker": queries["point"].take(rows), "vec_id": vec_ids, "score": scores}
    )


def _select_top_k_candidates(
    scores: np.ndarray, k: int, min_scores: np.ndarray, tolerances: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices of scores that reach both their row's threshold and k-th largest value, within tolerance."""
    is_candidate = ~(scores < (min_scores - tolerances)[:, None])
    rows_over_k = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > k)
    if len(rows_over_k):
        row_scores = scores[rows_over_k]
        is_candidate[rows_over_k] = ~(
            row_scores
            < (np.partition(row_scores, -k)[:, -k] - tolerances[rows_over_k])[:, None]
        )
    return np.divmod(np.flatnonzero(is_candidate), scores.shape[1])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
