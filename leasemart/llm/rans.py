"""A static range asymmetric numeral system (rANS) codec for token ids.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). Token i is assigned to
lane i mod n. Each lane has a 64-bit state, and all lanes share one stream of 32-bit words, so a single NumPy operation
advances them all. Decoding a block requires only the frequency table. Block layout (little-endian):

    header     magic, CRC-32 of the table, token count, lane count, steps per segment, CRC-32 of these fields
    segments   CRC-32 of the segment's ids, word count, a checkpoint of every lane's state, the words

The checkpoints allow each segment to be decoded independently.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import cached_property
from typing import Self

import numpy as np

SCALE_BITS = 20
MAX_LANES = 2048
SEGMENT_STEPS = 512

_MAGIC = b"rAN1"
_STATE_LOWER_BOUND = 1 << 31
_HEADER = struct.Struct("<4sIQII")
_CHECKSUM = struct.Struct("<I")
_SEGMENT_HEADER = struct.Struct("<II")


class CorruptBlockError(ValueError):
    """A block fails a checksum, is cut off, or was written with another frequency table."""


class FrequencyTable:
    """Token id frequencies, normalized to sum to 2^20."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        self.frequencies = np.zeros(ids.max(initial=0) + 1, "<u8")
        self.frequencies[ids] = frequencies
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.checksum = zlib.crc32(self.frequencies)

    @classmethod
    def from_counts(cls, ids: np.ndarray, counts: np.ndarray) -> Self:
        """Build a table from occurrence counts. Every id gets a frequency of at least 1."""
        free_slots = (1 << SCALE_BITS) - len(ids)
        if free_slots < 0:
            raise ValueError(
                f"a table holds at most 2^{SCALE_BITS} distinct ids, not {len(ids)}"
            )
        cumulative = np.cumsum(counts)
        return cls(
            ids,
            1
            + np.diff(
                np.round(cumulative / cumulative.max(initial=1) * free_slots), prepend=0
            ),
        )

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        """Lookup table mapping each of the 2^20 slots to its token id."""
        return np.repeat(
            np.arange(len(self.frequencies), dtype="<u4"),
            self.frequencies.astype(np.intp),
        )


def encode_block(
    ids: np.ndarray, table: FrequencyTable, steps: int = SEGMENT_STEPS
) -> bytes:
    """Encode the ids as one block. Short blocks use fewer lanes to keep checkpoint overhead near 1%."""
    if ids.max(initial=0) >= len(table.frequencies) or not table.frequencies[ids].all():
        raise ValueError("the frequency table lacks one of the ids")
    n_segments = max(2, -(-len(ids) // (MAX_LANES * steps)))
    n_lanes = max(1, -(-len(ids) // (n_segments * steps)))
    states = np.full(n_lanes, _STATE_LOWER_BOUND, "<u8")
    offsets = range(0, len(ids), n_lanes * steps)
    reversed_segments = [
        _encode_segment(ids[i : i + offsets.step], table, states)
        for i in reversed(offsets)
    ]
    header = _HEADER.pack(_MAGIC, table.checksum, len(ids), n_lanes, steps)
    return b"".join(
        [header, _CHECKSUM.pack(zlib.crc32(header)), *reversed(reversed_segments)]
    )


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Decode the ids from `start` to `end`. Only segments that overlap this range are decoded and verified."""
    decoded = [np.zeros(0, "<u4")]
    for token_offset, n_ids, checksum, states, words in _iter_segments(block, table):
        if token_offset + n_ids > start and (end is None or token_offset < end):
            ids = _decode_segment(n_ids, states.copy(), words, table)
            if zlib.crc32(ids) != checksum:
                raise CorruptBlockError(
                    f"the segment at token {token_offset} fails its checksum"
                )
            decoded.append(
                ids[
                    max(start - token_offset, 0) : (
                        None if end is None else end - token_offset
                    )
                ]
            )
    return np.concatenate(decoded)


def _encode_segment(
    ids: np.ndarray, table: FrequencyTable, states: np.ndarray
) -> bytes:
    """Encode the ids into the lane states in reverse order, since rANS decoding is last-in, first-out."""
    frequencies = table.frequencies[ids]
    starts = table.starts[ids]
    emitted = []
    for offset in reversed(range(0, len(ids), len(states))):
        step = slice(offset, offset + len(states))
        frequency = frequencies[step]
        state = states[: len(frequency)]
        (overflow_lanes,) = (state >= frequency << (63 - SCALE_BITS)).nonzero()
        emitted.append(state[overflow_lanes])
        state[overflow_lanes] = emitted[-1] >> 32
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (quotient << SCALE_BITS) + remainder + starts[step]
    words = np.concatenate(emitted[::-1]).astype("<u4")
    return (
        _SEGMENT_HEADER.pack(zlib.crc32(ids.astype("<u4")), len(words))
        + states.tobytes()
        + words.tobytes()
    )


def _decode_segment(
    n_ids: int, states: np.ndarray, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    ids = np.empty(n_ids, "<u4")
    for offset in range(0, n_ids, len(states)):
        state = states[: n_ids - offset]
        slots = state & ((1 << SCALE_BITS) - 1)
        ids[offset : offset + len(state)] = symbols = table.id_of_slot.take(
            slots.view(np.int64)
        )
        state[:] = (
            table.frequencies.take(symbols) * (state >> SCALE_BITS)
            + slots
            - table.starts.take(symbols)
        )
        (underflow_lanes,) = (state < _STATE_LOWER_BOUND).nonzero()
        if len(underflow_lanes) > len(words):
            raise CorruptBlockError("a segment runs out of words")
        state[underflow_lanes] = (
            state[underflow_lanes] << 32 | words[: len(underflow_lanes)]
        )
        words = words[len(underflow_lanes) :]
    return ids


def _iter_segments(
    block: bytes, table: FrequencyTable
) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Yield each segment's token offset, token count, checksum, state checkpoint and words."""
    offset = _HEADER.size + _CHECKSUM.size
    if block[_HEADER.size : offset] != _CHECKSUM.pack(
        zlib.crc32(block[: _HEADER.size])
    ):
        raise CorruptBlockError("the header fails its checksum")
    magic, table_checksum, n_ids, n_lanes, steps = _HEADER.unpack_from(block)
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptBlockError("the block has another format or frequency table")
    for token_offset in range(0, n_ids, n_lanes * steps):
        try:
            checksum, n_words = _SEGMENT_HEADER.unpack_from(block, offset)
            states = np.frombuffer(block, "<u8", n_lanes, offset + _SEGMENT_HEADER.size)
            words = np.frombuffer(
                block, "<u4", n_words, offset + _SEGMENT_HEADER.size + states.nbytes
            )
        except (struct.error, ValueError) as error:
            raise CorruptBlockError("the block is cut off") from error
        offset += _SEGMENT_HEADER.size + states.nbytes + words.nbytes
        yield token_offset, min(
            n_lanes * steps, n_ids - token_offset
        ), checksum, states, words
