"""Tokenize Arrow batches of text with a pretrained tokenizer, using bounded memory and a per-word cache.

A tokenizer never merges across certain boundaries, such as between a word and the following space. Texts are split
into words at these boundaries and processed in batches of roughly equal byte size, so a long text spans several
batches. Only cache misses are sent to the tokenizer. The token ids are identical to encoding each text whole.
"""

import os
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leasemart.llm.batches import (
    BATCH_BYTES,
    binary_array,
    lengths_to_offsets,
    utf8_buffer,
)
from leasemart.llm.word_memo import WordCache
from leasemart.llm.worker_memory import cached_for_stage

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 48 * 1024 * 1024
WORDS_PER_CALL = 128

# Candidate split points: before each of these characters, when preceded by one of the given bytes.
_VISIBLE = bytes([*range(0x21, 0x7F), *range(0x80, 0x100)])
_LETTERS = string.ascii_letters.encode()
_SPLIT_RULES = {" ": _VISIBLE, "\n": _VISIBLE, ",": _LETTERS, ".": _LETTERS}

# Never split after non-ASCII whitespace or the SentencePiece space marker.
_SPACE_MARKER = "▁"
_UNICODE_SPACES = [*filter(str.isspace, map(chr, range(0x80, 0x3001))), _SPACE_MARKER]

# A split rule is enabled for a tokenizer only if it leaves the token ids of this text unchanged.
_PROBE_TEXT = "It's 12,5 km, i.e. far.\n\nNo.  Café   naïve\n  x = [1];\r\n'll do, ok... 日本語 ไทย\n<|endoftext|> a.b,c \n"


class _TokenizerBackend(NamedTuple):
    """A loaded tokenizer. `encode` returns the concatenated token ids of a list of texts and each text's token count.

    `lead` must be prepended to each full text, and the strings in `unbreakable` must never be split.
    """

    encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    lead: str
    unbreakable: list[str]
    highest_id: int


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory` (default: TOKENIZER_DIR). It must exist on every executor."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each sequence of token ids into one binary value of little-endian uint32."""
    return binary_array(ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize)


class Encoder:
    """Encoder for a Hugging Face tokenizers `.json` or SentencePiece `.model` file. Does not add special tokens."""

    def __init__(self, path: str, memo_bytes: int = CACHE_BYTES):
        self._library = (
            _load_sentencepiece(path)
            if path.endswith(".model")
            else _load_tokenizers(path)
        )
        self._narrow_type = np.min_scalar_type(self._library.highest_id)
        self._ends_space = _build_byte_pair_table(
            space.encode()[-2:] for space in _UNICODE_SPACES
        )
        self._safe_pairs = self._find_safe_pairs()
        self._memo = WordCache(self._encode_words, memo_bytes)

    def lengths(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
        """Return the token count of each text, treating nulls as empty."""
        return sum(
            (counts for _, counts in self._encoded_batches(texts, batch_bytes)),
            np.zeros(len(texts), np.int64),
        )

    def encode(
        self, texts: pa.Array, end_id: int, batch_bytes: int = BATCH_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, with `end_id` appended to each text."""
        ids = [np.zeros(0, ID_TYPE)]
        lengths = np.zeros(len(texts), np.int64)
        for batch_ids, counts in self._encoded_batches(texts, batch_bytes):
            ids.append(batch_ids)
            lengths += counts
        return (
            np.insert(np.concatenate(ids, dtype=ID_TYPE), np.cumsum(lengths), end_id),
            lengths + 1,
        )

    def _encoded_batches(
        self, texts: pa.Array, batch_bytes: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and per-text token counts of each batch."""
        if self._library.lead:
            texts = pa.array(
                [text and self._library.lead + text for text in texts.to_pylist()],
                pa.large_string(),
            )
        data, offsets = utf8_buffer(texts)
        for split_points in self._balanced_batches(data, offsets, batch_bytes):
            words = binary_array(data, split_points).dictionary_encode()
            ids, word_offsets = utf8_buffer(
                self._memo.look_up(words.dictionary).take(words.indices)
            )
            text_boundaries = np.searchsorted(
                split_points, offsets.clip(split_points[0], split_points[-1])
            )
            yield ids.view(self._narrow_type), np.diff(
                word_offsets[text_boundaries]
            ) // self._narrow_type.itemsize

    def _balanced_batches(
        self, data: np.ndarray, offsets: np.ndarray, batch_bytes: int
    ) -> Iterator[np.ndarray]:
        """Yield each batch's split points. Batches are similar in size unless an unsplittable span extends one."""
        n_batches = -(-len(data) // batch_bytes)
        start = 0
        for batch_number in range(1, n_batches + 1):
            split_points = self._cuts(
                data,
                offsets,
                start,
                len(data) * batch_number // n_batches,
                self._safe_pairs,
            )
            if len(split_points) > 1:
                yield split_points
                start = split_points[-1]

    def _cuts(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        start: int,
        end: int,
        safe_pairs: np.ndarray,
    ) -> np.ndarray:
        """Return `start` plus every safe split point and text boundary between `start` and `end`."""
        positions = start + np.flatnonzero(data[start:end] <= ord(max(_SPLIT_RULES)))
        prev = data.take(positions - 1, mode="clip")
        prev2 = data.take(positions - 2, mode="clip")
        is_split = np.zeros(end - start + 1, bool)
        is_split[positions - start] = (
            safe_pairs[_byte_pair_codes(prev, data[positions])]
            & ~self._ends_space[_byte_pair_codes(prev2, prev)]
        )
        is_split[offsets[(offsets >= start) & (offsets <= end)] - start] = True
        is_split[0] = True
        return start + np.flatnonzero(is_split)

    def _find_safe_pairs(self) -> np.ndarray:
        """Return a boolean lookup table of the byte pairs that are safe to split for this tokenizer."""
        splittable = ~_build_byte_pair_table(
            token.encode() for token in self._library.unbreakable
        )
        data, offsets = utf8_buffer(pa.array([_PROBE_TEXT]))
        expected_ids, _ = self._library.encode([_PROBE_TEXT])
        safe_pairs = _build_byte_pair_table([])
        for character, preceding in _SPLIT_RULES.items():
            rule_pairs = splittable & _build_byte_pair_table(
                bytes([byte, ord(character)]) for byte in preceding
            )
            words = binary_array(
                data, self._cuts(data, offsets, 0, len(data), rule_pairs)
            )
            if (
                b"".join(self._encode_words(words).to_pylist())
                == expected_ids.astype(self._narrow_type).tobytes()
            ):
                safe_pairs |= rule_pairs
        return safe_pairs

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, packed in the smallest dtype that fits the vocabulary."""
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        chunks = (
            texts[start : start + WORDS_PER_CALL]
            for start in range(0, len(texts), WORDS_PER_CALL)
        )
        ids, lengths = zip(*map(self._library.encode, chunks))
        downcast_ids = np.concatenate(ids).astype(self._narrow_type)
        return binary_array(
            downcast_ids,
            lengths_to_offsets(np.concatenate(lengths)) * downcast_ids.itemsize,
        )


@cached_for_stage
def worker_encoder(path: str) -> Encoder:
    """Return this Python worker's encoder, cached per stage. It is single-threaded because each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def _load_tokenizers(path: str) -> _TokenizerBackend:
    """Load a Hugging Face tokenizer.

    Text between added tokens is encoded independently, so many short texts can be joined and encoded in one call.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = tokenizer.get_added_tokens_decoder()

    def encode_each(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(
            [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )

    def is_valid_separator(token_id: int) -> bool:
        texts = [_PROBE_TEXT, _PROBE_TEXT.strip(), f" {_PROBE_TEXT}"]
        ids, lengths = encode_each(texts)
        joined_ids, _ = encode_each([added_tokens[token_id].content.join(texts)])
        return np.array_equal(
            joined_ids, np.insert(ids, np.cumsum(lengths)[:-1], token_id)
        )

    separator_id = next(filter(is_valid_separator, added_tokens), None)

    def encode_joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = encode_each([added_tokens[separator_id].content.join(texts)])
        boundaries = np.flatnonzero(ids == separator_id)
        if len(boundaries) != len(texts) - 1:
            return encode_each(texts)
        return (
            ids[ids != separator_id],
            np.diff(np.concatenate([[-1], boundaries, [len(ids)]])) - 1,
        )

    added_strings = [token.content for token in added_tokens.values()]
    max_id = max(
        [*tokenizer.get_vocab(with_added_tokens=False).values(), *added_tokens]
    )
    return _TokenizerBackend(
        encode_each if separator_id is None else encode_joined,
        "",
        added_strings,
        max_id,
    )


def _load_sentencepiece(path: str) -> _TokenizerBackend:
    """Load a SentencePiece model.

    These models may prepend a space to their input, which should happen once per text rather than once per word.
    In that case each word is encoded after a newline sentinel, whose token ids are then dropped.
    """
    processor = SentencePieceProcessor(model_file=path)

    def encode_with_sentinel(
        sentinel: str, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        n_sentinel_ids = len(processor.encode(sentinel))
        encoded = processor.encode([sentinel + text for text in texts], num_threads=1)
        return _flatten_token_ids([ids[n_sentinel_ids:] for ids in encoded])

    adds_prefix_space = encode_with_sentinel("\n", [f" {_PROBE_TEXT}"])[
        0
    ].tolist() == processor.encode(_PROBE_TEXT)
    sentinel, text_prefix = ("\n", " ") if adds_prefix_space else ("", "")
    pieces = [
        processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
        for token_id in range(len(processor))
    ]
    return _TokenizerBackend(
        lambda texts: encode_with_sentinel(sentinel, texts),
        text_prefix,
        pieces,
        len(pieces) - 1,
    )


def _flatten_token_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(encoded), ID_TYPE), np.fromiter(
        map(len, encoded), np.int64
    )


def _byte_pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.intp) << 8 | second


def _build_byte_pair_table(strings: Iterable[bytes]) -> np.ndarray:
    """Build a boolean lookup table of the adjacent byte pairs that occur in `strings`."""
    table = np.zeros(1 << 16, bool)
    table[
        [first << 8 | second for text in strings for first, second in pairwise(text)]
    ] = True
    return table
