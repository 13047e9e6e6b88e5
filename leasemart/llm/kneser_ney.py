"""Character language models with interpolated Kneser-Ney smoothing, stored as sorted arrays of n-gram hashes.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998). Input is normalized to
lowercase letters and marks, with each run of other characters collapsed to a single space.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from leasemart.llm.batches import concat_ranges, lengths_to_offsets, slices_by_weight

CHUNK_CHARS = 1_000_000

# Unigrams back off to a uniform distribution over approximately all Unicode letters.
ALPHABET_SIZE = 150_000

_SPACE = ord(" ")
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class NGramBatch(NamedTuple):
    """Dictionary-encoded n-grams for a batch of texts.

    `distinct` holds the unique n-grams as rows of code points, and `occurrences` the index of the n-gram ending at each
    character. `offsets` delimits the chunks of `occurrences`, and `owners` holds the index of each chunk's source text.
    """

    distinct: np.ndarray
    occurrences: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray


class _SortedTable(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    def look_up(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes, keys).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


class CharacterModel(NamedTuple):
    """Discounted n-gram probabilities (`shares`) and context backoff weights (`leftovers`) for each order from 1."""

    shares: list[_SortedTable]
    leftovers: list[_SortedTable]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> Self:
        """Build a smoothed model from the counts of distinct n-grams. Lower orders use continuation counts."""
        discounted_probs, backoff_weights = [], []
        while ngrams.shape[1]:
            n_singletons = max(np.sum(counts == 1), 1)
            n_doubletons = max(np.sum(counts == 2), 1)
            discount = n_singletons / (n_singletons + 2 * n_doubletons)
            context_hashes, context_ids, n_successors = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True, return_counts=True
            )
            context_totals = np.bincount(context_ids, counts)
            hashes, hash_order = np.unique(_hash_ngrams(ngrams), return_index=True)
            discounted_probs.insert(
                0,
                _SortedTable(
                    hashes,
                    ((counts - discount) / context_totals[context_ids])[hash_order],
                ),
            )
            backoff_weights.insert(
                0,
                _SortedTable(context_hashes, discount * n_successors / context_totals),
            )
            _, first_indices, counts = np.unique(
                _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]
        return cls(discounted_probs, backoff_weights)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of each n-gram's last character, given its context."""
        probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for order, (discounted_probs, backoff_weights) in enumerate(
            zip(self.shares, self.leftovers), 1
        ):
            probability *= backoff_weights.look_up(
                _hash_ngrams(ngrams[:, -order:-1]), 1.0
            )
            probability += discounted_probs.look_up(
                _hash_ngrams(ngrams[:, -order:]), 0.0
            )
        return -np.log2(probability)


def iter_char_ngrams(texts: Sequence[str], order: int) -> Iterator[NGramBatch]:
    """Yield all character n-grams of the texts in bounded batches. Context resets every `CHUNK_CHARS` characters."""
    chunks = [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(0, len(text), CHUNK_CHARS)
    ]
    lengths = np.array(
        [
            min(len(texts[text_index]) - offset, CHUNK_CHARS)
            for text_index, offset in chunks
        ],
        np.int64,
    )
    for batch_slice in slices_by_weight(lengths, CHUNK_CHARS):
        padded = "".join(
            f"{' ' * (order - 1)}{texts[text_index][offset : offset + CHUNK_CHARS]} "
            for text_index, offset in chunks[batch_slice]
        )
        code_points = _to_code_points(padded)
        starts = lengths_to_offsets(lengths[batch_slice] + order)[:-1]
        is_padding = np.zeros(len(code_points), bool)
        is_padding[concat_ranges(starts, np.full(len(starts), order - 1))] = True
        is_letter = code_points != _SPACE
        is_scored = (is_letter | np.roll(is_letter, 1)) & ~is_padding
        keep_mask = is_scored | is_padding
        if is_scored.any():
            windows = sliding_window_view(code_points[keep_mask], order)
            scored_indices = np.flatnonzero(is_scored[keep_mask]) - (order - 1)
            encoded = pa.array(
                _hash_ngrams(windows)[scored_indices]
            ).dictionary_encode()
            occurrences = encoded.indices.to_numpy().astype(np.intp)
            distinct_indices = np.empty(len(encoded.dictionary), np.intp)
            distinct_indices[occurrences] = scored_indices
            n_scored = np.add.reduceat(is_scored, starts, dtype=np.int64)
            text_indices = np.array(
                [text_index for text_index, _ in chunks[batch_slice]]
            )
            yield NGramBatch(
                windows[distinct_indices],
                occurrences,
                text_indices[n_scored > 0],
                lengths_to_offsets(n_scored[n_scored > 0]),
            )


def _to_code_points(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    distinct_codes = np.flatnonzero(np.bincount(codes))
    translation_table = np.zeros(distinct_codes[-1] + 1, np.uint32)
    translation_table[distinct_codes] = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
        for c in map(chr, distinct_codes)
    ]
    return translation_table[codes]


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for characters in ngrams.T:
        hashes += characters
        hashes *= _HASH_BASE
    return hashes
