"""Convert texts to sets of hashed word shingles, and compare those sets within a single task."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from leasemart.llm.batches import (
    SLICE_BYTES,
    concat_ranges,
    lengths_to_offsets,
    split_words,
    text_slices,
    word_hashes,
)

WHITE_SPACE = b" \t\n\v\f\r"
SET_TYPE = "struct<set_key binary, size long, shingles array<long>>"

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(
    texts: pa.Array, width: int, share: Fraction = Fraction(1)
) -> pa.Array:
    """Return each text's shingle set digest, set size, and the shingles in the lowest `share` of the hash range.

    A text with fewer than `width` words has one shingle. A text with no words has no shingles and a null digest.
    """
    max_hash = int(share * (2**64 - 1)) - 2**63
    digests, sizes, samples = [], [], []
    for rows in text_slices(texts, SLICE_BYTES):
        for shingles in _build_shingle_sets(texts[rows], width):
            digests.append(xxh3_128_digest(shingles) if len(shingles) else None)
            sizes.append(len(shingles))
            samples.append(shingles[shingles <= max_hash])
    columns = [
        pa.array(digests, pa.binary()),
        pa.array(sizes, pa.int64()),
        pa.array(samples, pa.list_(pa.int64())),
    ]
    return pa.StructArray.from_arrays(columns, ["set_key", "size", "shingles"])


def is_similar(n_common, size, other_size, threshold: Fraction):
    """Check whether Jaccard similarity meets the threshold, using integer math. Accepts scalars, arrays or columns."""
    return (
        n_common * threshold.denominator
        >= (size + other_size - n_common) * threshold.numerator
    )


def links_in_tile(threshold: Fraction, every_link: bool, tile: pa.Table) -> pa.Table:
    """Find similar pairs between a tile's probing and probed sets: prefix-filter the groups, then verify their members.

    Sets with the same label are already connected. Unless `every_link` is set, each link merges the labels of its
    endpoints, so a tile returns fewer links than it has sets.
    """
    ids, labels, sizes = (
        tile[name].to_numpy().copy() for name in ("set_id", "label", "size")
    )
    is_probing, is_probed, is_home = (
        tile[name].to_numpy() for name in ("is_probing", "is_probed", "is_home")
    )
    _, representatives, group_ids = np.unique(
        tile["group"].to_numpy(), return_index=True, return_inverse=True
    )
    prefix_index = _PrefixIndex(
        tile["postings"].take(representatives).combine_chunks(), sizes[representatives]
    )
    overlaps = _IntersectionCounter(tile["shingles"], sizes)

    links = [np.zeros((2, 0), np.int64)]
    for group in np.unique(group_ids[is_probing]):
        candidates = np.flatnonzero(prefix_index.partners(group)[group_ids] & is_probed)
        for probe in np.flatnonzero((group_ids == group) & is_probing):
            needs_check = (labels[candidates] != labels[probe]) & (
                is_home[candidates] | (ids[candidates] < ids[probe])
            )
            matches = candidates[needs_check]
            matches = matches[
                is_similar(
                    overlaps.between(probe, matches),
                    sizes[probe],
                    sizes[matches],
                    threshold,
                )
            ]
            if len(matches) and not every_link:
                merged_labels, first_indices = np.unique(
                    labels[matches], return_index=True
                )
                matches = matches[first_indices]
                labels[np.isin(labels, merged_labels)] = labels[probe]
            links.append(np.stack([np.full(len(matches), ids[probe]), ids[matches]]))
    return pa.table(list(np.concatenate(links, axis=1)), names=["set_id", "other_id"])


class _PrefixIndex:
    """Inverted index of each group's prefix shingles. A posting's reach is the maximum set size it can match."""

    def __init__(self, postings: pa.Array, sizes: np.ndarray):
        self._sizes = sizes
        self._offsets = lengths_to_offsets(pc.list_value_length(postings).to_numpy())
        self._owners = np.repeat(np.arange(len(sizes)), np.diff(self._offsets))
        self._shingles, self._reaches = (
            field.to_numpy() for field in postings.flatten().flatten()
        )
        self._by_shingle = np.argsort(self._shingles)
        self._sorted = self._shingles[self._by_shingle]

    def partners(self, group: int) -> np.ndarray:
        """Return a mask of groups that share a shingle with `group` where each size is within the other's reach."""
        group_slice = slice(self._offsets[group], self._offsets[group + 1])
        starts = np.searchsorted(self._sorted, self._shingles[group_slice])
        counts = (
            np.searchsorted(self._sorted, self._shingles[group_slice], "right") - starts
        )
        matches = self._by_shingle[concat_ranges(starts, counts)]
        within_size_limit = self._sizes[self._owners[matches]] <= np.repeat(
            self._reaches[group_slice], counts
        )
        is_candidate = np.zeros(len(self._sizes), bool)
        is_candidate[
            self._owners[
                matches[
                    within_size_limit & (self._reaches[matches] >= self._sizes[group])
                ]
            ]
        ] = True
        return is_candidate


class _IntersectionCounter:
    """Computes exact intersection sizes between one set and many others."""

    def __init__(self, sets: pa.ChunkedArray, sizes: np.ndarray):
        encoded = pc.list_flatten(sets).combine_chunks().dictionary_encode()
        self._members = encoded.indices.to_numpy().astype(np.intp)
        self._sizes = sizes
        self._offsets = lengths_to_offsets(sizes)
        self._is_marked = np.zeros(len(encoded.dictionary), bool)

    def between(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_members = self._members[self._offsets[probe] : self._offsets[probe + 1]]
        self._is_marked[probe_members] = True
        is_common = self._is_marked[
            self._members[
                concat_ranges(self._offsets[candidates], self._sizes[candidates])
            ]
        ]
        self._is_marked[probe_members] = False
        return np.add.reduceat(
            is_common, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words, offsets = split_words(texts, WHITE_SPACE)
    encoded = words.dictionary_encode()
    # Zero-pad each text so that a short text still yields one full shingle.
    padded = np.insert(
        word_hashes(encoded.dictionary)[encoded.indices.to_numpy()],
        np.repeat(offsets[1:], width),
        0,
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        hashes += padded[position : position + len(hashes)]
        hashes *= _HASH_BASE

    n_words = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    sets = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        sorted_hashes = np.sort(hashes[start:end].view(np.int64))
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets
