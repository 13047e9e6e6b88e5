"""Identify a text's language by its best-fitting character model, and reject texts that fit even that model poorly.

The models are trained on a bounded sample of labelled texts. Rejection thresholds are calibrated on the held-out texts.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    median,
    percentile,
)

from leasemart.llm.batches import (
    arrow_column,
    limit_arrow_batch_size,
    map_groups,
    lengths_to_offsets,
    text_slices,
)
from leasemart.llm.frames import (
    join_by_row_key,
    row_key,
    uniform_hash,
    with_struct_fields,
)
from leasemart.llm.kneser_ney import CharacterModel, iter_char_ngrams
from leasemart.storage.scratch import ScratchFolder, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
ORDER = 4
MAX_TRAINING_CHARS = 8_000_000
FALSE_REJECTION_RATE = 0.001

# Maximum fraction of a language's texts used for training, so that some are held out for calibration.
MAX_TRAINING_SHARE = 0.8

# The standard deviation of a text's cross-entropy scales as 1/sqrt(length) up to about this many characters; beyond
# that, topic variance dominates.
VARIANCE_FLOOR_CHARS = 500

# Per-character surprisal has a standard deviation of about two bits, so an excess below this is noise in any corpus.
MIN_EXCESS_LIMIT = 12.0

_PREDICTION_TYPE = "struct<lang_pred string, score double, cross_entropy double, n_scored long, rejected boolean>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with a model, baseline cross-entropy and excess-entropy threshold for each language."""

    order: int
    languages: list[str]
    models: list[CharacterModel]
    usual_entropies: np.ndarray
    excess_limits: np.ndarray

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace five prediction columns that depend only on each row's full text. Does not shuffle.

        `lang_pred` is the language with the lowest `cross_entropy`, in bits per character over `n_scored` characters;
        ties go to the first by name. `score` is its posterior probability. `rejected` flags texts whose excess entropy
        is above that language's threshold. A text that is null or has no letters is `und`, scores 0, and is rejected.
        If no language was trained, all other texts are also `und`, but not rejected. Duplicate rows get equal results.
        """
        return with_struct_fields(
            docs, arrow_column(docs, text_column, self._judge, _PREDICTION_TYPE)
        )

    def drop_rejected(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Drop the rows that `identify` rejects, without adding prediction columns."""
        return docs.filter(
            ~arrow_column(docs, text_column, self._judge, _PREDICTION_TYPE)["rejected"]
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.fill_null(
            pc.match_substring_regex(texts, r"\pL"), False
        ).to_numpy(zero_copy_only=False)
        bits, n_scored = self._total_bits(texts)
        is_classifiable = has_letter & (n_scored > 0) & bool(self.languages)
        best_index = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        entropy = min_bits / n_scored.clip(min=1)
        excess = (entropy - self.usual_entropies[best_index]) / _entropy_std_factor(
            n_scored.clip(min=1)
        )
        predictions = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(
                np.where(is_classifiable, best_index, len(self.languages))
            ),
            "score": is_classifiable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "cross_entropy": pa.array(entropy, mask=~is_classifiable),
            "n_scored": n_scored,
            "rejected": ~has_letter | (excess > self.excess_limits[best_index]),
        }
        return pa.record_batch(predictions).to_struct_array()

    def _total_bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total surprisal in bits under each model, and its number of scored characters."""
        bits = np.zeros((len(texts), len(self.usual_entropies)))
        n_scored = np.zeros(len(texts), np.int64)
        for row_slice in text_slices(texts):
            for batch in iter_char_ngrams(_decode_texts(texts[row_slice]), self.order):
                np.add.at(n_scored[row_slice], batch.owners, np.diff(batch.offsets))
                for model_index, model in enumerate(self.models):
                    surprisals = model.bits(batch.distinct)[batch.occurrences]
                    np.add.at(
                        bits[row_slice, model_index],
                        batch.owners,
                        np.add.reduceat(surprisals, batch.offsets[:-1]),
                    )
        return bits, n_scored


def fit_language_identifier(
    docs: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    order: int = ORDER,
    max_training_chars: int = MAX_TRAINING_CHARS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageIdentifier:
    """Train one character model per label and calibrate its rejection threshold.

    `max_training_chars` is split evenly across languages. Each samples whole texts in hash order until it reaches its
    budget, which bounds per-task work and model size. All held-out texts are scored, and each language's threshold is
    set to reject at most `false_rejection_rate` of its correctly classified texts; a language with no such texts
    rejects nothing. Rows without a label or a letter are ignored, and duplicates count once.
    """
    labelled = docs.select(*_sampling_columns(text_column, label_column)).filter(
        "teaches"
    )
    uncalibrated, is_held_out = _fit_models(labelled, order, max_training_chars)
    if not uncalibrated.languages:
        return uncalibrated
    return _calibrate(
        uncalibrated,
        uncalibrated.identify(labelled.filter(is_held_out)),
        false_rejection_rate,
    )


def drop_unknown_languages(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    order: int = ORDER,
    max_training_chars: int = MAX_TRAINING_CHARS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> DataFrame:
    """Return the rows of `fit_language_identifier(docs).drop_rejected(docs)`, scoring each text once instead of twice.

    The predictions are materialized without the texts, then used for both calibration and filtering.
    """
    key = row_key(id_column, text_column)
    texts = docs.select(key.alias("row"), *_sampling_columns(text_column, label_column))
    uncalibrated, is_held_out = _fit_models(
        texts.filter("teaches"), order, max_training_chars
    )
    if not uncalibrated.languages:
        return uncalibrated.drop_rejected(docs, text_column)
    with ScratchFolder(docs.sparkSession) as scratch, limit_arrow_batch_size(
        docs.sparkSession
    ):
        predictions = scratch.keep(uncalibrated.identify(texts).drop("text", "score"))
        calibrated = _calibrate(
            uncalibrated,
            predictions.filter(col("teaches") & is_held_out),
            false_rejection_rate,
        )
        baseline, threshold = (
            _lookup_by_language(
                dict(zip(calibrated.languages, values.tolist())), "lang_pred"
            )
            for values in (calibrated.usual_entropies, calibrated.excess_limits)
        )
        rejected_keys = materialize(
            predictions.filter(
                col("rejected") | (_normalized_excess_entropy(baseline) > threshold)
            ).select("row")
        )
    return join_by_row_key(docs, key, rejected_keys, "left_anti")


def _sampling_columns(text_column: str, label_column: str) -> list[Column]:
    lang = col(label_column).cast("string")
    text = col(text_column)
    is_valid_example = lang.isNotNull() & text.rlike(r"\p{L}")
    return [
        lang.alias("lang"),
        text.alias("text"),
        uniform_hash(text).alias("draw"),
        is_valid_example.alias("teaches"),
    ]


def _fit_models(
    labelled: DataFrame, order: int, max_chars: int
) -> tuple[LanguageIdentifier, Column]:
    """Return an uncalibrated identifier and a predicate selecting the labelled texts held out from training."""
    counts = _count_sample_ngrams(
        labelled.select("lang", "text", "draw"), order, max_chars
    )
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    models, sample_cutoffs = [], {}
    for language in languages:
        language_counts = counts.filter(pc.field("lang") == language)
        ngrams = (
            pc.list_flatten(language_counts["gram"])
            .to_numpy()
            .astype(np.uint32)
            .reshape(-1, order)
        )
        models.append(
            CharacterModel.from_counts(ngrams, language_counts["n"].to_numpy())
        )
        sample_cutoffs[language] = language_counts["last_draw"][0].as_py()

    n_classes = max(len(languages), 1)
    uncalibrated = LanguageIdentifier(
        order, languages, models, np.zeros(n_classes), np.full(n_classes, np.inf)
    )
    return uncalibrated, col("draw") > _lookup_by_language(sample_cutoffs)


def _count_sample_ngrams(labelled: DataFrame, order: int, max_chars: int) -> pa.Table:
    """Return the n-gram counts and the highest sampling hash (`last_draw`) of each language's training sample."""
    distinct_texts = labelled.select(
        "lang", "draw", length("text").alias("n_chars")
    ).distinct()
    language_stats = (
        distinct_texts.groupBy("lang")
        .agg(F.sum("n_chars"), F.min("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    char_budget = max_chars / max(len(language_stats), 1)
    sampling_rates = {
        lang: max(min(2 * char_budget / n_chars, MAX_TRAINING_SHARE), min_hash)
        for lang, n_chars, min_hash in language_stats
    }

    def count_ngrams(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        sample = group.filter(
            lengths_to_offsets(pc.utf8_length(group["text"]).to_numpy())[:-1]
            < char_budget
        )
        batches = iter_char_ngrams(_decode_texts(sample["text"]), order)
        partial_counts = [
            (batch.distinct, np.bincount(batch.occurrences)) for batch in batches
        ]
        ngrams, inverse_indices = np.unique(
            np.concatenate([distinct for distinct, _ in partial_counts]),
            axis=0,
            return_inverse=True,
        )
        return pa.table(
            {
                "lang": pa.repeat(sample["lang"][0], len(ngrams)),
                "last_draw": pa.repeat(sample["draw"][-1], len(ngrams)),
                "gram": pa.ListArray.from_arrays(
                    np.arange(len(ngrams) + 1) * order, ngrams.ravel().astype(np.int32)
                ),
                "n": np.bincount(
                    inverse_indices, np.concatenate([n for _, n in partial_counts])
                ).astype(np.int64),
            }
        )

    candidates = labelled.filter(
        col("draw") <= _lookup_by_language(sampling_rates)
    ).distinct()
    return map_groups(
        candidates,
        ["lang"],
        count_ngrams,
        "lang string, last_draw double, gram array<int>, n long",
    ).toArrow()


def _calibrate(
    uncalibrated: LanguageIdentifier,
    held_out_predictions: DataFrame,
    false_rejection_rate: float,
) -> LanguageIdentifier:
    """Calibrate rejection thresholds on held-out predictions. Rounding keeps the exact percentiles' state small."""
    predictions = held_out_predictions.select(
        "lang", "lang_pred", "draw", "cross_entropy", "n_scored"
    ).distinct()
    with ScratchFolder(held_out_predictions.sparkSession) as scratch:
        by_language = (
            scratch.keep(predictions)
            .filter(col("lang") == col("lang_pred"))
            .groupBy("lang")
        )
        baselines = dict(by_language.agg(median(F.round("cross_entropy", 3))).collect())
        excess = _normalized_excess_entropy(_lookup_by_language(baselines))
        threshold = greatest(
            percentile(F.round(excess, 1), 1 - false_rejection_rate),
            lit(MIN_EXCESS_LIMIT),
        )
        thresholds = dict(by_language.agg(threshold).collect())
    return replace(
        uncalibrated,
        usual_entropies=np.array(
            [baselines.get(language, 0.0) for language in uncalibrated.languages]
        ),
        excess_limits=np.array(
            [thresholds.get(language, np.inf) for language in uncalibrated.languages]
        ),
    )


def _normalized_excess_entropy(baseline_entropy: Column) -> Column:
    return (col("cross_entropy") - baseline_entropy) / _entropy_std_factor(
        col("n_scored")
    )


def _entropy_std_factor(n_chars: np.ndarray | Column) -> np.ndarray | Column:
    return (1 / n_chars + 1 / VARIANCE_FLOOR_CHARS) ** 0.5


def _lookup_by_language(
    values_by_language: dict[str, float], column: str = "lang"
) -> Column:
    lookup_map = create_map(
        *(lit(part) for entry in values_by_language.items() for part in entry)
    )
    return lookup_map.cast("map<string,double>")[col(column)]


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
