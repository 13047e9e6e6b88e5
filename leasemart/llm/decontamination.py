"""Detect benchmark questions in documents, including variants with different numbers, names or units.

Both inputs are normalised to templates in which those words become typed slots, and their n-gram windows are joined by
hash. Windows that align with the same item form a match. A match is a leak if it quotes the item verbatim, or covers
most of its template with consistent slot values. Implemented entirely in Spark SQL; no Python runs on the executors.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    dense_rank,
    exists,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    lag,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from leasemart.llm.frames import join_by_row_key, prefilter_by_hash, row_key
from leasemart.storage.scratch import ScratchFolder, materialize

WORD_PATTERN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+"

NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()

# Units of length, mass, volume, time, currency and physics. Unit names also match with a plural "s".
UNIT_SYMBOLS = "mm cm m km ft feet inches mph kph mg g kg lb lbs oz ml l ms sec min h hr hrs usd eur gbp yen kw".split()
UNIT_NAMES = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile
    milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee percent degree joule newton volt watt""".split()

# Common sentence-initial words, which are capitalised but should not be treated as names.
SENTENCE_OPENERS = """a after all an and as at but calculate each every find for given he her his how if in is it on
    she so suppose the then there these they this to we what when where which who why you""".split()

# Slot type codes used in templates. Every other word is represented by its hash.
_NUMBER, _UNIT, _NAME = 1, 2, 3


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds that determine whether a document leaks a benchmark item.

    A document leaks an item if it contains `min_quoted_words` of it verbatim, or all of a shorter item. It also leaks
    the item if it covers `min_coverage` of the template and `min_consistency` of the slots are consistent: repeated
    words map to the same value, and distinct names stay distinct. Matching uses n-grams of `window` words, whose
    offsets may differ by up to `max_drift`. Any sequence of numbers or names matches the template of any other, so
    unless the coverage is verbatim, a match must preserve `min_fixed_words` words (or half of a shorter item) that are
    neither numbers nor units. Items shorter than a window must match in full. Items shorter than `min_item_words` are
    ignored because they are indistinguishable from ordinary text.
    """

    window: int = 8
    min_quoted_words: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.8
    max_drift: int = 4
    min_item_words: int = 4
    min_fixed_words: int = 3


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per occurrence of a leaked `benchmark` item (`item_id`, `text`) in a document.

    `row` holds the document's `doc_id` and `text_hash`, which distinguishes rows with null or duplicate ids. The other
    columns are `item_id`, the span from `first_word` to `last_word`, `coverage`, `slot_consistency` and
    `is_reparameterised`. Matching ignores case and punctuation. Null and empty texts never match, and duplicate rows in
    either input count once.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        item_windows = scratch.keep(_build_benchmark_windows(benchmark, rules))
        widths = sorted(
            width for (width,) in item_windows.select("width").distinct().collect()
        ) or [rules.window]
        texts = docs.select(
            row_key(id_column, text_column).alias("row"), col(text_column).alias("text")
        )
        windows = _build_ngram_windows(_add_template_columns(texts), lit(widths), rules)
        candidates = prefilter_by_hash(
            windows.select("row", "position", "key", "is_bare", "words"),
            item_windows,
            "key",
        )
        hits = _find_window_hits(
            scratch.keep(candidates.distinct()), item_windows, rules
        )
        return materialize(_judge(_aggregate_matches(hits, rules), rules))


def flag_contaminated(
    docs: DataFrame,
    leaks: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a `contaminated` flag, the leaked item count `n_items`, and the top leak's `item_id` and `coverage`.

    The top leak has the highest coverage, with ties broken by lowest `item_id`. Existing columns with these four names
    are replaced.
    """
    top_item_id = F.min(struct(-col("coverage"), "item_id"))["item_id"]
    summary = leaks.groupBy("row").agg(
        F.count_distinct(struct("item_id")).alias("n_items"),
        top_item_id.alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    base_docs = docs.drop("contaminated", "n_items", "item_id", "coverage")
    return join_by_row_key(
        base_docs, row_key(id_column, text_column), summary, "left"
    ).withColumns(
        {
            "contaminated": col("n_items").isNotNull(),
            "n_items": coalesce("n_items", lit(0)),
            "coverage": coalesce("coverage", lit(0.0)),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    leaks: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop contaminated rows, preserving all columns. Clean rows are kept even if a contaminated row has their id."""
    return join_by_row_key(
        docs, row_key(id_column, text_column), leaks.select("row"), "left_anti"
    )


def _add_template_columns(texts: DataFrame) -> DataFrame:
    """Replace `text` with its lowercased `words` and their `template`."""
    units = [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]

    def encode_word(raw_word: Column, word: Column) -> Column:
        is_name = (
            (raw_word != word)
            & (raw_word != upper(raw_word))
            & ~word.isin(SENTENCE_OPENERS)
        )
        starts_with_digit = (word < ":") & (word >= "0")
        return (
            when(starts_with_digit | word.isin(NUMBER_WORDS), _NUMBER)
            .when(word.isin(units), _UNIT)
            .when(is_name, _NAME)
            .otherwise(xxhash64(word))
        )

    return (
        texts.withColumn("written", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .withColumn("words", transform("written", lambda raw_word: lower(raw_word)))
        .withColumn("template", zip_with("written", "words", encode_word))
        .drop("text", "written")
    )


def _build_ngram_windows(
    templates: DataFrame, widths: Column, rules: ContaminationRules
) -> DataFrame:
    """Return one row per `position`, `width` and join `key`, with that window's `words`.

    Every window is keyed by its template hash; `is_bare` marks that key if the window contains only slots. Windows that
    are mostly slots are also keyed by the hash of their words, to find verbatim matches regardless of capitalisation.
    """
    position = col("position")
    width = col("width")
    # With an inner explode, Spark would infer a filter on the array and compute the whole template twice.
    exploded = (
        templates.select("*", posexplode_outer("template").alias("position", "first"))
        .withColumn("width", explode(widths))
        .filter(position + width <= size("template"))
    )
    words, template = (
        F.slice(name, position + 1, width) for name in ("words", "template")
    )
    slot_flags = (
        ((width > i) & _is_slot(get("template", position + i))).cast("int")
        for i in range(rules.window)
    )
    template_key = xxhash64(template)
    words_key = xxhash64(words)
    keys = when(2 * col("n_slots") > width, array(template_key, words_key)).otherwise(
        array(template_key)
    )
    return (
        exploded.withColumn("n_slots", reduce(add, slot_flags))
        .select("*", posexplode_outer(keys).alias("key_no", "key"))
        .withColumns(
            {
                "is_bare": (col("key_no") == 0) & (col("n_slots") == width),
                "words": words,
            }
        )
    )


def _build_benchmark_windows(
    benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Build each item's windows. Name detection is case-sensitive, so lower and title case variants are also indexed.

    A window's `template` always comes from the original text, since title case makes most words look like names.
    """
    items = benchmark.select(
        struct("item_id", xxhash64("text").alias("text_hash")).alias("item"),
        array_distinct(array("text", lower("text"), initcap("text"))).alias(
            "spellings"
        ),
        "text",
    )
    case_variants = _add_template_columns(items).select(
        "item", col("template").alias("as_written"), explode("spellings").alias("text")
    )
    templates = _add_template_columns(case_variants).withColumn(
        "item_size", size("template")
    )
    windows = _build_ngram_windows(
        templates, array(least("item_size", lit(rules.window))), rules
    )
    original_template = F.slice("as_written", col("position") + 1, col("width"))
    return (
        windows.filter(col("width") >= rules.min_item_words)
        .groupBy(
            "key",
            "is_bare",
            "item",
            "item_size",
            "width",
            col("position").alias("item_position"),
        )
        .agg(
            F.min("words").alias("item_words"),
            F.min(original_template).alias("template"),
        )
    )


def _find_window_hits(
    doc_windows: DataFrame, item_windows: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return pairs of document and item windows that differ only in the item's slots.

    Slot-only (`is_bare`) windows can't establish a leak on their own, so they are joined only to items for which the
    document has another hit. This avoids joining every table of numbers to every item that contains a list.
    """
    is_bare = col("is_bare")
    word_conditions = (
        get("words", i).eqNullSafe(get("item_words", i)) | _is_slot(get("template", i))
        for i in range(rules.window)
    )
    is_hit = reduce(and_, word_conditions)
    anchor_hits = (
        doc_windows.filter(~is_bare)
        .join(item_windows, ["key", "is_bare"])
        .filter(is_hit)
    )
    pairs = anchor_hits.select("row", "item").distinct()
    bare_hits = (
        doc_windows.filter(is_bare)
        .join(pairs, "row")
        .join(item_windows, ["key", "is_bare", "item"])
        .filter(is_hit)
    )
    return anchor_hits.unionByName(bare_hits)


def _align_hits(hits: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Assign each hit to a `match`, and set `is_best` on the top-ranked hit per item window within that match.

    A list still matches its own template when shifted by one entry, which would assign several values to each slot. The
    correct alignment is the one with the longest run of consecutive windows (`stretch`).
    """
    pair_keys = ("row", "item")
    by_shift = Window.partitionBy(*pair_keys).orderBy("shift")
    by_shift_and_position = Window.partitionBy(*pair_keys).orderBy(
        "shift", "item_position"
    )
    per_run = Window.partitionBy(*pair_keys, "shift", "stretch_no")
    by_rank = Window.partitionBy(*pair_keys, "match", "item_position").orderBy("rank")
    return (
        hits.withColumn("shift", col("position") - col("item_position"))
        .withColumn("is_quote", col("words") == col("item_words"))
        .withColumn(
            "stretch_no",
            col("item_position") - dense_rank().over(by_shift_and_position),
        )
        .withColumn(
            "stretch", F.max("position").over(per_run) - F.min("position").over(per_run)
        )
        .withColumn(
            "longest", F.max("stretch").over(Window.partitionBy(*pair_keys, "position"))
        )
        .filter(~col("is_bare") | (col("stretch") == col("longest")))
        .withColumn(
            "opens_match", col("shift") - lag("shift").over(by_shift) > rules.max_drift
        )
        .withColumn("match", count_if("opens_match").over(by_shift))
        .withColumn("rank", struct(-col("stretch"), ~col("is_quote"), "shift"))
        .withColumn("is_best", row_number().over(by_rank) == 1)
    )


def _aggregate_matches(hits: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Aggregate hits that align an item at about the same document offset. Each group is bounded by one document."""

    def build_entry(word: Column, offset: Column) -> Column:
        return struct(
            (col("item_position") + offset).alias("at"),
            col("rank"),
            col("template")[offset].alias("kind"),
            col("item_words")[offset].alias("original"),
            word.alias("value"),
        )

    def collect_union(arrays: Column, flag_column: str = "is_best") -> Column:
        return array_distinct(flatten(collect_set(when(col(flag_column), arrays))))

    def is_first_at_position(slot: Column, i: Column) -> Column:
        return ~slot["at"].eqNullSafe(get("slots", i - 1)["at"])

    item_span, doc_span = (
        sequence(pos, col(pos) + col("width") - 1)
        for pos in ("item_position", "position")
    )
    slot_entries = F.filter(
        transform("words", build_entry), lambda entry: _is_slot(entry["kind"])
    )
    return (
        _align_hits(hits, rules)
        .filter(col("is_best") | col("is_quote"))
        .groupBy("row", "item", "item_size", "match")
        .agg(
            F.min("position").alias("first_word"),
            F.max(col("position") + col("width") - 1).alias("last_word"),
            size(collect_union(item_span)).alias("n_matched"),
            size(collect_union(doc_span)).alias("n_used"),
            size(collect_union(item_span, "is_quote")).alias("n_quoted"),
            sort_array(collect_union(slot_entries)).alias("slots"),
        )
        .withColumn("slots", F.filter("slots", is_first_at_position))
    )


def _judge(matches: DataFrame, rules: ContaminationRules) -> DataFrame:
    def count_distinct(slots: Column, *fields: str) -> Column:
        return size(
            array_distinct(
                transform(
                    slots, lambda slot: concat_ws(" ", *map(slot.getField, fields))
                )
            )
        )

    slots = col("slots")
    name_slots = F.filter(slots, lambda slot: slot["kind"] == _NAME)
    n_one_to_many = count_distinct(slots, "original", "value") - count_distinct(
        slots, "original"
    )
    n_many_to_one = count_distinct(name_slots, "original", "value") - count_distinct(
        name_slots, "value"
    )
    consistency = greatest(
        lit(0.0), 1 - (n_one_to_many + n_many_to_one) / greatest(size(slots), lit(1))
    )
    # A short list matches every segment of a longer one, so cap coverage at the number of document words matched.
    coverage = least("n_matched", "n_used") / col("item_size")
    n_unchanged_names = size(
        F.filter(name_slots, lambda slot: slot["original"] == slot["value"])
    )
    n_fixed = col("n_matched") - size(slots) + n_unchanged_names
    has_min_fixed_words = n_fixed >= least(
        col("item_size") / 2, lit(rules.min_fixed_words)
    )
    is_distinctive = has_min_fixed_words | (
        col("n_quoted") / col("item_size") >= rules.min_coverage
    )
    is_verbatim_match = col("n_quoted") >= least(
        "item_size", lit(rules.min_quoted_words)
    )
    is_template_match = (
        is_distinctive
        & (coverage >= rules.min_coverage)
        & (consistency >= rules.min_consistency)
    )
    return matches.filter(is_verbatim_match | is_template_match).select(
        "row",
        "item.item_id",
        "first_word",
        "last_word",
        coverage.alias("coverage"),
        consistency.alias("slot_consistency"),
        exists(slots, lambda slot: slot["original"] != slot["value"]).alias(
            "is_reparameterised"
        ),
    )


def _is_slot(token: Column) -> Column:
    return token.isin(_NUMBER, _UNIT, _NAME)
