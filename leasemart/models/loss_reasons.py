"""Extract the reasons deals are lost from the free text of loss comments.

Comments mix the reason with boilerplate that appears under every status. A *cue* is a short phrase with a high and
statistically significant lift in loss comments over other comments, even if it is rare overall. Each cue is labelled
with the sentence it occurs in most often, which groups the cues of one reason, and paraphrases that share a cue with
it, under a single label. The number of topics is not fixed in advance.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    split,
    try_divide,
    when,
    zeroifnull,
)

from leasemart.functions.columns import is_true
from leasemart.functions.statuses import LOSE, has_comment_status
from leasemart.operators.hot_keys import salted_join
from leasemart.operators.picks import last_per_key
from leasemart.operators.sizing import broadcast_if_small
from leasemart.plans.deals import join_leads_with_deals
from leasemart.sources.crm import read_crm
from leasemart.storage.scratch import materialize
from leasemart.storage.store import publish_table

CUES_TABLE = "loss_cues"
NO_TEXT = "(no text)"
OTHER_REASON = "(other reason)"

# Critical value of the likelihood-ratio (G-test) statistic at p = 0.01.
MIN_EVIDENCE = 6.63

# Unicode scripts written without spaces between words.
UNSPACED_SCRIPTS = ("Thai", "Lao", "Khmer", "Myanmar", "Han", "Hiragana", "Katakana")


def discover_cues(
    comments: DataFrame, min_evidence: float, min_lift: float
) -> DataFrame:
    """Return each `cue` with its `reason`, its loss comment count and its `lift` over all other comments."""
    is_lost = is_true(has_comment_status(LOSE))
    n_lost, n_other = comments.agg(count_if(is_lost), count_if(~is_lost)).first()
    lift = (col("n_lost") / max(n_lost, 1)) / ((col("n_other") + 1) / (n_other + 1))

    def g_test_term(observed_column: str, n_comments: int) -> Column:
        expected = (col("n_lost") + col("n_other")) * (
            n_comments / max(n_lost + n_other, 1)
        )
        return zeroifnull(
            col(observed_column) * log(try_divide(observed_column, expected))
        )

    g_statistic = 2 * (g_test_term("n_lost", n_lost) + g_test_term("n_other", n_other))
    cues = materialize(
        comments.select(
            is_lost.alias("is_lost"),
            explode(_extract_phrases(col("text"))).alias("cue"),
        )
        .groupBy("cue")
        .agg(
            count_if("is_lost").alias("n_lost"),
            count_if(~col("is_lost")).alias("n_other"),
        )
        .withColumn("lift", lift)
        .filter(
            (col("n_lost") > 1)
            & (g_statistic >= min_evidence)
            & (col("lift") >= min_lift)
        )
    )
    sentences = (
        comments.filter(is_lost)
        .select(explode(split(lower("text"), r"\s*[.!?\n]+\s*")).alias("reason"))
        .groupBy("reason")
        .count()
        .withColumn("cue", explode(_extract_phrases(col("reason"))))
    )
    labelled_cues = last_per_key(
        sentences.join(broadcast_if_small(cues), "cue"), ["cue"], "count", "reason"
    )
    return labelled_cues.select("cue", "reason", "n_lost", "lift")


def loss_reason_topics(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    min_evidence: float = MIN_EVIDENCE,
    min_lift: float = 4.0,
) -> DataFrame:
    """Return the loss comment count, deal count and share of the category's losses for each category and reason.

    Each comment is assigned the reason with the most matching cues. Comments with no cue fall back to `OTHER_REASON`,
    or to `NO_TEXT` if they contain no letters. The cues are published for analysts to review.
    """
    crm = read_crm(spark, source_dir)
    cues = publish_table(
        CUES_TABLE, discover_cues(crm.comments, min_evidence, min_lift), output_dir
    )
    loss_comments = crm.comments.filter(has_comment_status(LOSE))
    cue_counts = (
        loss_comments.select(
            "comment_id", explode(_extract_phrases(col("text"))).alias("cue")
        )
        .join(broadcast_if_small(cues), "cue")
        .groupBy("comment_id", "reason")
        .count()
    )
    deals = join_leads_with_deals(crm, "inner").select("deal_id", "category")
    fallback_reason = when(col("text").rlike(r"\p{L}"), OTHER_REASON).otherwise(NO_TEXT)
    return (
        salted_join(
            deals,
            loss_comments.withColumn("unexplained", fallback_reason),
            "deal_id",
            child_id="comment_id",
        )
        .join(
            last_per_key(cue_counts, ["comment_id"], "count", "reason"),
            "comment_id",
            "left",
        )
        .groupBy("category", coalesce("reason", "unexplained").alias("reason"))
        .agg(count("*").alias("n_comments"), count_distinct("deal_id").alias("n_deals"))
        .withColumn(
            "category_share",
            col("n_comments")
            / F.sum("n_comments").over(Window.partitionBy("category")),
        )
    )


def _extract_phrases(text: Column) -> Column:
    """Return the distinct lowercase phrases in `text`.

    A phrase is a word bigram separated by a single space, a word that is in no such bigram, or a character 6-gram in an
    unspaced script.
    """
    letter = r"[\p{L}\p{M}]"
    unspaced = "".join(rf"\p{{Is{script}}}" for script in UNSPACED_SCRIPTS)
    bigram = rf"(?<!{letter}){letter}++ {letter}++"
    unigram = rf"(?<!{letter})(?<!{letter} ){letter}++"
    phrase_pattern = (
        rf"(?=([{unspaced}]{{6}}|{bigram}|{unigram}))(?:[{unspaced}]|{letter}++)"
    )
    return array_distinct(regexp_extract_all(lower(text), lit(phrase_pattern), 1))
