"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

See Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012). With shingles sorted by ascending frequency, two
similar sets must share a shingle in their prefixes (their first few shingles). The steps are:

1. Prune texts with too many unique shingles to match any other text, and deduplicate identical sets.
2. Group sets with the same prefix and size, and build an inverted index from prefix shingles to groups.
   Shingles unique to one set cannot match, so they are only counted and their values do not affect the grouping.
3. Apply the size and positional filters to pairs of groups.
4. Expand the candidate pairs to their members, and verify them against the full sets.

Pairs are only enumerated within tiles of bounded size. When only clusters are needed, each set is first verified
against its most likely match, which connects most of a large cluster in linear time; only pairs still in different
components are compared in tiles. Nothing is capped or sampled, so the result is exact up to 64-bit hash collisions.
"""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    avg,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from leasemart.llm.batches import arrow_column, limit_arrow_batch_size, map_groups
from leasemart.llm.frames import (
    join_by_row_key,
    prefilter_by_hash,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from leasemart.llm.shingles import SET_TYPE, is_similar, links_in_tile, shingle_sets
from leasemart.operators.components import find_component_roots
from leasemart.storage.scratch import ScratchFolder, materialize, releasing_shuffles

SHINGLE_WORDS = 5
THRESHOLD = 0.75
TILE_SHINGLES = 250_000
TILES_PER_TASK = 4


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the lowest id among transitively similar texts.

    `row` and `first_row` hold the id and text hash of the row and of its cluster's first row. They distinguish rows
    with null or duplicate ids; null ids sort last. Texts are tokenized on ASCII whitespace, with A to Z lowercased.
    A text that is null or has no words matches nothing, not even an exact duplicate. Other columns are ignored.
    """
    spark = docs.sparkSession
    with ScratchFolder(spark) as scratch, releasing_shuffles(
        spark
    ), limit_arrow_batch_size(spark):
        prefix_join = _GroupedPrefixJoin(
            docs,
            id_column,
            text_column,
            threshold,
            shingle_words,
            tile_shingles,
            scratch,
        )
        initial_roots = find_component_roots(prefix_join.likeliest_links(), scratch)
        roots = find_component_roots(
            prefix_join.remaining_links(initial_roots).union(initial_roots), scratch
        ).toDF("set_id", "root")
        set_roots = prefix_join.sets.join(roots, "set_id", "left").select(
            "set_key", coalesce("root", "set_id").alias("root")
        )
        labelled = prefix_join.members.join(set_roots, "set_key", "left")
        label = struct("root", when(isnull("root"), col("set_key")).alias("set_key"))
        labelled = scratch.keep(labelled.select("row", "size", label.alias("label")))
        representatives = scratch.keep(
            labelled.filter(col("size") > 0)
            .groupBy("label")
            .agg(_first_row().alias("first_row"))
        )
        first_row = coalesce("first_row", "row")
        return materialize(
            labelled.join(representatives, "label", "left").select(
                "row.doc_id",
                col("size").alias("n_shingles"),
                first_row["doc_id"].alias("component_id"),
                "row",
                first_row.alias("first_row"),
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (`doc_id` and a higher `other_id`), and each row's `representative`.

    Rows with identical sets are represented by their lowest id rather than expanded into pairs. Rows without words
    appear in neither DataFrame. n distinct near-duplicates yield up to n^2 pairs; `cluster_near_duplicates` avoids
    enumerating them.
    """
    spark = docs.sparkSession
    with ScratchFolder(spark) as scratch, releasing_shuffles(
        spark
    ), limit_arrow_batch_size(spark):
        prefix_join = _GroupedPrefixJoin(
            docs,
            id_column,
            text_column,
            threshold,
            shingle_words,
            tile_shingles,
            scratch,
        )
        representatives = scratch.keep(
            prefix_join.members.groupBy("set_key").agg(
                F.min("row.doc_id").alias("representative")
            )
        )
        set_to_doc = prefix_join.sets.join(representatives, "set_key").select(
            "set_id", "representative"
        )
        edges = prefix_join.remaining_links(None).select(
            least("set_id", "other_id"), greatest("set_id", "other_id")
        )
        edges = edges.toDF("one", "other").distinct()
        doc_edges = edges.join(set_to_doc.toDF("one", "a"), "one").join(
            set_to_doc.toDF("other", "b"), "other"
        )
        pairs = doc_edges.select(
            least("a", "b").alias("doc_id"), greatest("a", "b").alias("other_id")
        )
        membership = prefix_join.members.join(representatives, "set_key").select(
            "row.doc_id", "representative"
        )
        return materialize(pairs), materialize(membership)


def drop_near_duplicates(
    docs: DataFrame,
    clusters: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the first row of each cluster from `cluster_near_duplicates`, plus every row without words.

    All columns are preserved. If several rows share the first row's id and text, an arbitrary one is kept.
    """
    key = row_key(id_column, text_column)
    key_counts = (
        clusters.filter(col("n_shingles") > 0).groupBy("row", "first_row").count()
    )
    is_first = col("row") == col("first_row")
    duplicate_keys = materialize(key_counts.filter(~is_first | (col("count") > 1)))
    unique_docs = join_by_row_key(docs, key, duplicate_keys.select("row"), "left_anti")
    duplicate_first_keys = duplicate_keys.filter(is_first).select("row")
    if duplicate_first_keys.isEmpty():
        return unique_docs
    key_column = unique_column_name(docs, "row")
    deduplicated = (
        join_by_row_key(docs, key, duplicate_first_keys, "left_semi")
        .withColumn(key_column, key)
        .dropDuplicates([key_column])
    )
    return unique_docs.union(deduplicated.drop(key_column))


class _GroupedPrefixJoin:
    """Materialized intermediate tables for one similarity join.

    `members` holds every row with its set's digest and size, `sets` holds the distinct candidate sets, `grouping` maps
    those sets to groups, and `postings` is the filtered inverted index of the groups' prefix shingles. A group is
    identified by its leader's set id. A shingle's hub is the group in its posting list with the lowest fraction of
    unique shingles. In a cluster of near-duplicates, the original text tends to be the hub for every shingle.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_column: str,
        text_column: str,
        threshold: float,
        shingle_words: int,
        tile_shingles: int,
        scratch: ScratchFolder,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold has to be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._shingle_words = shingle_words
        self._tile_shingles = tile_shingles
        self._scratch = scratch
        texts = docs.select(
            row_key(id_column, text_column).alias("row"), col(text_column).alias("text")
        )
        self.members, candidate_hashes = self._screen(texts)
        candidate_texts = prefilter_by_hash(
            texts.select("row.text_hash", "text"), candidate_hashes, "text_hash"
        ).distinct()
        sets = self._with_sets(
            candidate_texts.join(candidate_hashes, "text_hash", "left_semi"),
            Fraction(1),
        ).drop("text_hash")
        self.sets = scratch.keep(
            sets.withColumn("set_id", monotonically_increasing_id())
        )
        self.grouping, self.postings = self._group(scratch.keep(self._prefixes()))

    def likeliest_links(self) -> DataFrame:
        """Return verified edges from each set to its group's leader and to its most frequent size-compatible hub."""
        hub = col("hub")
        hub_candidates = self.postings.filter(
            (hub["group"] != col("group"))
            & _passes_size_filter(hub["size"], hub["reach"])
        )
        best_hubs = self._scratch.keep(
            hub_candidates.groupBy("group").agg(
                mode("hub.group", deterministic=True).alias("hub")
            )
        )
        pairs = self._scratch.keep(
            self.grouping.join(best_hubs, "group", "left")
            .select("set_id", explode(array("group", "hub")).alias("other_id"))
            .filter("set_id != other_id")
        )
        other_shingles = self._shingles_of(pairs, "other_id").withColumnRenamed(
            "shingles", "others"
        )
        pairs_with_shingles = pairs.join(
            self._shingles_of(pairs, "set_id"), "set_id"
        ).join(other_shingles, "other_id")
        n_common = F.size(array_intersect("shingles", "others")).cast("long")
        similar_pairs = pairs_with_shingles.filter(
            is_similar(n_common, F.size("shingles"), F.size("others"), self._threshold)
        )
        return similar_pairs.select("set_id", "other_id")

    def remaining_links(self, roots: DataFrame | None) -> DataFrame:
        """Return edges that complete the connected components in `roots`, or all edges if `roots` is None.

        A shingle's `home` is the component of its hub. A shingle can only yield a new edge if it also occurs in a
        group outside that component. The sets containing such shingles are compared together, per `home`.
        """
        labelled = self.grouping.withColumn("label", col("set_id"))
        if roots is not None:
            labelled = labelled.join(roots.toDF("set_id", "root"), "set_id", "left")
            labelled = labelled.withColumn("label", coalesce("root", "label")).drop(
                "root"
            )
        hub_components = labelled.select(
            col("set_id").alias("hub"), col("label").alias("home")
        )
        label_ranges = labelled.groupBy("group").agg(
            F.min("label").alias("lowest"), F.max("label").alias("highest")
        )
        is_outside = (col("lowest") != col("home")) | (col("highest") != col("home"))
        postings = self._scratch.keep(
            self.postings.withColumn("hub", col("hub.group"))
            .join(label_ranges, "group")
            .join(hub_components, "hub")
            .select(
                "shingle",
                "group",
                "size",
                "reach",
                "home",
                is_outside.alias("is_outside"),
            )
        )
        cross_component_shingles = self._scratch.keep(
            postings.filter("is_outside").groupBy("shingle").agg(*_size_bound_aggs())
        )
        candidate_groups = (
            postings.join(cross_component_shingles, "shingle")
            .filter(
                col("is_outside")
                | _passes_size_filter(col("least_size"), col("most_reach"))
            )
            .groupBy("home", "group")
            .agg(collect_list(struct("shingle", "reach")).alias("postings"))
        )
        tiles = self._tiles(
            self._scratch.keep(candidate_groups.join(labelled, "group"))
        )
        verify_tile = partial(links_in_tile, self._threshold, roots is None)
        return map_groups(
            tiles, ["home", "tile"], verify_tile, "set_id long, other_id long"
        )

    def _screen(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the members table and one text hash per candidate set.

        A set cannot match if more than 1 - threshold of its shingles occur in no other text. Counting shingles in only
        part of the hash range is enough to prove this for a typical text; any text not ruled out remains a candidate.
        """
        hash_fraction = min(Fraction(1), (1 - self._threshold) * Fraction(4, 3))
        with ScratchFolder(texts.sparkSession) as local_scratch:
            sampled_sets = local_scratch.keep(self._with_sets(texts, hash_fraction))
            members = self._scratch.keep(sampled_sets.drop("shingles"))
            unique_shingle_counts = (
                sampled_sets.select(
                    "row.text_hash", explode("shingles").alias("shingle")
                )
                .groupBy("shingle")
                .agg(
                    F.min("text_hash").alias("text_hash"),
                    F.max("text_hash").alias("last_hash"),
                )
                .filter(col("text_hash") == col("last_hash"))
                .groupBy("text_hash")
                .agg(count("*").alias("n_private"))
            )
            distinct_sets = members.groupBy("set_key", "size").agg(
                F.min("row.text_hash").alias("text_hash")
            )
            size = col("size")
            max_overlap = col("size") - coalesce("n_private", lit(0))
            is_candidate = (size > 0) & is_similar(
                max_overlap, size, max_overlap, self._threshold
            )
            candidate_hashes = (
                distinct_sets.join(unique_shingle_counts, "text_hash", "left")
                .filter(is_candidate)
                .select("text_hash")
            )
            return members, self._scratch.keep(candidate_hashes)

    def _with_sets(self, texts: DataFrame, share: Fraction) -> DataFrame:
        build_sets = partial(shingle_sets, width=self._shingle_words, share=share)
        return with_struct_fields(
            texts, arrow_column(texts, "text", build_sets, SET_TYPE)
        ).drop("text")

    def _shingles_of(self, rows: DataFrame, id_column: str) -> DataFrame:
        """Prefilter to the sets referenced by `rows` to reduce the next shuffle. A few false positives may remain."""
        hashed_sets = self.sets.withColumn("id_hash", xxhash64("set_id"))
        referenced_sets = prefilter_by_hash(
            hashed_sets, rows.select(xxhash64(id_column).alias("id_hash")), "id_hash"
        )
        return referenced_sets.select(col("set_id").alias(id_column), "shingles")

    def _prefixes(self) -> DataFrame:
        """Return each set's prefix: the count of leading unique shingles (`n_own`) and the shared shingles after them.

        Sets with no shared shingle in their prefix are dropped.
        """
        set_shingles = self.sets.select(
            "set_id", "size", explode("shingles").alias("shingle")
        )
        shared_shingles = self._scratch.keep(
            set_shingles.groupBy("shingle").count().filter(col("count") > 1)
        )
        rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
        shared_prefix_length = (
            _floor_multiply(col("size"), 1 - self._threshold) + 1 - col("n_own")
        )
        return (
            set_shingles.join(shared_shingles, "shingle")
            .groupBy("set_id", "size")
            .agg(
                (col("size") - count("*")).alias("n_own"), rarest_first.alias("shared")
            )
            .filter(shared_prefix_length > 0)
            .select(
                "set_id",
                "size",
                "n_own",
                F.slice("shared", 1, shared_prefix_length.cast("int")).alias("prefix"),
            )
        )

    def _group(self, prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Group sets by size and prefix, and return the set-to-group mapping and the postings."""
        group_aggs = F.min("set_id").alias("group"), count("*").alias("n_sets")
        groups = self._scratch.keep(
            prefixes.groupBy("size", "n_own", "prefix").agg(*group_aggs)
        )
        digest = xxhash64("size", "prefix").alias("digest")
        grouping = prefixes.select("set_id", "size", digest).join(
            groups.select("group", digest), "digest"
        )

        # Positional filter: if this is the first shingle two sets share, their overlap is at most the remainder of
        # either set. `reach` is the resulting upper bound on the size of a matching set.
        size = col("size")
        max_match_size = (
            _floor_multiply(
                size - col("n_own") - col("position"), 1 + 1 / self._threshold
            )
            - size
        )
        all_postings = groups.select(
            "*", posexplode("prefix").alias("position", "shingle")
        ).withColumn("reach", max_match_size)
        hub = F.min(
            struct((col("n_own") / size).alias("own_share"), "group", "size", "reach")
        ).alias("hub")
        shingle_stats = all_postings.groupBy("shingle").agg(
            hub, F.sum("n_sets").alias("n_holders"), *_size_bound_aggs()
        )
        shared_shingles = self._scratch.keep(shingle_stats.filter(col("n_holders") > 1))
        postings = all_postings.join(shared_shingles, "shingle").filter(
            _passes_size_filter(col("least_size"), col("most_reach"))
        )
        return (
            self._scratch.keep(grouping.drop("digest")),
            self._scratch.keep(
                postings.select("shingle", "group", "size", "reach", "hub")
            ),
        )

    def _tiles(self, candidates: DataFrame) -> DataFrame:
        """Replicate sets to a grid of tiles per `home`, with outside sets hashed into rows and all sets into columns.

        The tile size is reduced when full-size tiles would be too few to keep all tasks busy.
        """
        is_home = col("label") == col("home")
        n_partitions = int(
            candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_shingles = candidates.agg(F.sum("size")).first()[0] or 1
        target_tile_side = min(
            self._tile_shingles, n_shingles / math.sqrt(TILES_PER_TASK * n_partitions)
        )
        tile_side = greatest(lit(target_tile_side), avg("size"))
        grid_shapes = candidates.groupBy("home").agg(
            ceil(F.sum(when(~is_home, col("size"))) / tile_side).alias("n_rows"),
            ceil(F.sum("size") / tile_side).alias("n_columns"),
        )
        n_rows = col("n_rows")
        n_columns = col("n_columns")
        row_start = pmod(xxhash64("set_id"), n_rows) * n_columns
        column_index = pmod(F.hash("set_id"), n_columns)
        row_tiles = sequence(row_start, row_start + n_columns - 1)
        column_tiles = sequence(column_index, n_rows * n_columns - 1, n_columns)
        assigned_tiles = when(is_home, column_tiles).otherwise(
            array_union(row_tiles, column_tiles)
        )
        return (
            candidates.join(self._scratch.keep(grid_shapes), "home")
            .join(self._shingles_of(candidates, "set_id"), "set_id")
            .withColumn("tile", explode(assigned_tiles))
            .withColumns(
                {
                    "is_home": is_home,
                    "is_probing": ~is_home
                    & col("tile").between(row_start, row_start + n_columns - 1),
                    "is_probed": col("tile") % n_columns == column_index,
                }
            )
        )


def _passes_size_filter(other_size: Column, other_max_match_size: Column) -> Column:
    return (col("size") <= other_max_match_size) & (other_size <= col("reach"))


def _size_bound_aggs() -> tuple[Column, Column]:
    return F.min("size").alias("least_size"), F.max("reach").alias("most_reach")


def _first_row() -> Column:
    return F.min(struct(isnull("row.doc_id"), "row"))["row"]


def _floor_multiply(number: Column, factor: Fraction) -> Column:
    return call_function("div", number * factor.numerator, lit(factor.denominator))
