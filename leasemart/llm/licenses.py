"""Detect licence notices using a positional index of their rarest words.

The first pass computes the document frequency of each template word. The index then stores each template's words with
the highest inverse document frequency (IDF), along with their positions. A second pass looks up those words in every
text: each occurrence implies a start position for the notice, and candidates supported by enough words are verified
against the key phrases. Only the counts are shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leasemart.llm.batches import arrow_column, map_batches, split_words, text_slices
from leasemart.llm.frames import with_struct_fields
from leasemart.llm.license_templates import BASE_TEMPLATES, NOTICE_TEMPLATES, Template

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())

_ANY_WORD = -1
_NOTICE_FIELDS = {
    "template": pa.int32(),
    "label": pa.string(),
    "first_word": pa.int64(),
    "score": pa.float64(),
}
_SCAN_TYPE = "struct<n_words long, notices array<struct<template int, label string, first_word long, score double>>>"

# A global position is document index * stride + word position, so that no match can span two documents.
_DOCUMENT_STRIDE = 1 << 40


class _TemplateIndexEntry(NamedTuple):
    """An indexed template: its word ids and the positions of its anchor, rare words and key phrases."""

    words: np.ndarray
    anchor: int
    rare: np.ndarray
    weights: np.ndarray
    phrases: list[range]


class _Occurrences:
    """Positional index of the vocabulary words in a batch of texts."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        words, offsets = split_words(texts, SEPARATORS)
        word_ids = pc.index_in(words, value_set=vocabulary)
        match_indices = np.flatnonzero(
            word_ids.is_valid().to_numpy(zero_copy_only=False)
        )
        doc_indices = np.searchsorted(offsets, match_indices, "right") - 1
        matched_word_ids = word_ids.drop_null().to_numpy()
        sort_order = np.argsort(matched_word_ids, kind="stable")
        self.n_words = np.diff(offsets)
        self._places = (
            doc_indices * _DOCUMENT_STRIDE + match_indices - offsets[doc_indices]
        )[sort_order]
        self._bounds = np.searchsorted(
            matched_word_ids[sort_order], np.arange(len(vocabulary) + 1)
        )

    def of(self, word_id: int) -> np.ndarray:
        """Return a word's global positions in ascending order."""
        return self._places[self._bounds[word_id] : self._bounds[word_id + 1]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*BASE_TEMPLATES, *NOTICE_TEMPLATES),
    *,
    text_column: str = "text",
    n_rare_words: int = 12,
    max_drift: int = 3,
    min_score: float = 0.6,
) -> DataFrame:
    """Add each text's `n_words` and all its `notices`, each with a `template` index, `label`, `first_word` and `score`.

    Matching ignores ASCII case and punctuation. The score is the IDF-weighted fraction of the template's `n_rare_words`
    rarest words found within `max_drift` words of their expected positions. A match requires `min_score` and every key
    phrase. It is anchored at the rarest word of the key phrases, so no candidate containing them is missed.
    A null or empty text has no words. All rows are kept, and existing `n_words` and `notices` columns are replaced.
    """
    vocabulary = pc.unique(
        split_words(pa.array([template.text for template in templates]), SEPARATORS)[0]
    )
    idf = _inverse_document_frequencies(
        docs.select(col(text_column).alias("text")), vocabulary
    )
    index = [
        _build_index_entry(template, vocabulary, idf, n_rare_words)
        for template in templates
    ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        n_words = np.zeros(len(texts), np.int64)
        notices = [[] for _ in range(len(texts))]
        for row_slice in text_slices(texts):
            occurrences = _Occurrences(texts[row_slice], vocabulary)
            n_words[row_slice] = occurrences.n_words
            for template_id, entry in enumerate(index):
                for global_position, score in zip(
                    *_verify_anchors(entry, occurrences, max_drift, min_score)
                ):
                    doc_index, position = divmod(global_position, _DOCUMENT_STRIDE)
                    notice = (
                        template_id,
                        templates[template_id].label,
                        max(position - entry.anchor, 0),
                        score,
                    )
                    notices[row_slice.start + doc_index].append(notice)
        notices_array = pa.array(notices, pa.list_(pa.struct(_NOTICE_FIELDS)))
        return pa.record_batch(
            {"n_words": n_words, "notices": notices_array}
        ).to_struct_array()

    return with_struct_fields(
        docs, arrow_column(docs, text_column, scan_batch, _SCAN_TYPE)
    )


def _inverse_document_frequencies(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_ids = range(len(vocabulary))
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                occurrences = _Occurrences(batch["text"][row_slice], vocabulary)
                n_docs = [
                    len(np.unique(occurrences.of(word_id) // _DOCUMENT_STRIDE))
                    for word_id in word_ids
                ]
                yield pa.record_batch(
                    {
                        "word": [_ANY_WORD, *word_ids],
                        "n_docs": [row_slice.stop - row_slice.start, *n_docs],
                    }
                )

    doc_frequencies = dict(
        map_batches(texts, count_doc_frequencies, "word long, n_docs long")
        .groupBy("word")
        .sum("n_docs")
        .collect()
    )
    total_docs = doc_frequencies.get(_ANY_WORD, 0)
    return np.array(
        [
            1 + math.log((1 + total_docs) / (1 + doc_frequencies.get(word_id, 0)))
            for word_id in range(len(vocabulary))
        ]
    )


def _build_index_entry(
    template: Template, vocabulary: pa.Array, idf: np.ndarray, n_rare_words: int
) -> _TemplateIndexEntry:
    def encode_words(text: str) -> list[int]:
        return pc.index_in(
            split_words(pa.array([text]), SEPARATORS)[0], value_set=vocabulary
        ).to_pylist()

    word_ids = encode_words(template.text)
    phrase_spans = []
    for text in template.key_phrases or [template.text]:
        phrase = encode_words(text)
        starts = [
            start
            for start in range(len(word_ids))
            if phrase and word_ids[start : start + len(phrase)] == phrase
        ]
        if not starts:
            raise ValueError(
                f"the {template.label} template lacks its key phrase {text!r}"
            )
        phrase_spans.append(range(starts[0], starts[0] + len(phrase)))
    rarest_first = np.argsort(-idf[word_ids], kind="stable")
    anchor = next(
        int(position)
        for position in rarest_first
        if any(position in span for span in phrase_spans)
    )
    rare_positions = rarest_first[:n_rare_words]
    return _TemplateIndexEntry(
        np.array(word_ids),
        anchor,
        rare_positions,
        idf[word_ids][rare_positions],
        phrase_spans,
    )


def _verify_anchors(
    entry: _TemplateIndexEntry,
    occurrences: _Occurrences,
    max_drift: int,
    min_score: float,
) -> tuple[list, list]:
    """Return the global anchor positions and scores of a template's verified matches."""

    def get_candidate_starts(position: int) -> np.ndarray:
        return occurrences.of(entry.words[position]) - position

    starts = get_candidate_starts(entry.anchor)
    if not len(starts):
        return [], []
    rare_word_matches = [
        _has_value_within(get_candidate_starts(position), starts, max_drift)
        for position in entry.rare
    ]
    scores = np.average(rare_word_matches, axis=0, weights=entry.weights).round(9)
    is_notice = scores >= min_score
    for phrase in entry.phrases:
        phrase_matches, *remaining_starts = sorted(
            map(get_candidate_starts, phrase), key=len
        )
        for other_starts in remaining_starts:
            phrase_matches = phrase_matches[
                _has_value_within(other_starts, phrase_matches, 0)
            ]
        is_notice &= _has_value_within(
            phrase_matches, starts, 0 if entry.anchor in phrase else max_drift
        )
    return (starts[is_notice] + entry.anchor).tolist(), scores[is_notice].tolist()


def _has_value_within(
    sorted_values: np.ndarray, targets: np.ndarray, distance: int
) -> np.ndarray:
    return np.searchsorted(sorted_values, targets - distance) < np.searchsorted(
        sorted_values, targets + distance, "right"
    )
