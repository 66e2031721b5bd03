"""Static range asymmetric numeral system (rANS) codec for blocks of token ids (Duda, 2013; Giesen, 2014).

Ids are interleaved across lanes, whose coders run in lockstep and share one stream of 32-bit words.
Decoding a block requires only the frequency table, and each segment starts with a checkpoint of the
lane states, so blocks and segments can be decoded in any order. Binary layout (little-endian):

    block    magic, table checksum, lane count, segment count, body checksum (u32 each), segments
    segment  id count, word count, checksum of the ids (u32 each), states (u64 per lane), words (u32 each)
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from worksledger.errors import ChecksumMismatchError

MAGIC = b"ANS1"
BLOCK_HEADER = struct.Struct("<4sIIII")
SEGMENT_HEADER = struct.Struct("<III")

PRECISION_BITS = 20
WORD_BITS = 32
# Between steps, every state is in the range [STATE_LOWER_BOUND, 2 ** 63).
STATE_LOWER_BOUND = 1 << 31
MAX_LANES = 2048
SEGMENT_STEPS = 512


class FrequencyTable:
    """Token frequencies normalised to ``2 ** PRECISION_BITS`` slots, with derived lookup tables."""

    def __init__(self, frequencies: Sequence[int]):
        self.frequencies = np.asarray(frequencies, "<u8")
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), self.frequencies.astype(np.int64)
        )
        self.checksum = zlib.crc32(self.frequencies)


def normalise_frequencies(counts: np.ndarray) -> list[int]:
    """Scale counts to sum to ``2 ** PRECISION_BITS``, giving every observed id a frequency of at least one."""
    remaining_slots = (1 << PRECISION_BITS) - np.count_nonzero(counts)
    if remaining_slots < 0:
        raise ValueError(f"at most {1 << PRECISION_BITS} different ids can be coded")
    frequencies = np.floor(counts / max(counts.sum(), 1) * remaining_slots).astype(
        np.int64
    ) + (counts > 0)
    frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
    return frequencies.tolist()


def encode(ids: np.ndarray, table: FrequencyTable, max_lanes: int = MAX_LANES) -> bytes:
    """Encode token ids as one block. Short blocks use fewer lanes to limit the overhead of storing states."""
    ids = np.ascontiguousarray(ids, "<u4")
    n_lanes = min(max(-(-len(ids) // SEGMENT_STEPS), 1), max_lanes)
    states = np.full(n_lanes, STATE_LOWER_BOUND, "<u8")
    segments = []
    segment_length = n_lanes * SEGMENT_STEPS
    # rANS is last-in, first-out, so encode in reverse order.
    for start in reversed(range(0, len(ids), segment_length)):
        segment = ids[start : start + segment_length]
        words = _encode_segment(segment, states, table)
        header = SEGMENT_HEADER.pack(len(segment), len(words), zlib.crc32(segment))
        segments.append(header + states.tobytes() + words.tobytes())
    body = b"".join(reversed(segments))
    return (
        BLOCK_HEADER.pack(
            MAGIC, table.checksum, n_lanes, len(segments), zlib.crc32(body)
        )
        + body
    )


def decode(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the block's token ids in ``[start, stop)``, decoding only the segments that overlap that range."""
    if len(block) < BLOCK_HEADER.size:
        raise ChecksumMismatchError("a token block is cut short")
    magic, table_checksum, n_lanes, n_segments, body_checksum = (
        BLOCK_HEADER.unpack_from(block)
    )
    if (magic, table_checksum, body_checksum) != (
        MAGIC,
        table.checksum,
        zlib.crc32(block[BLOCK_HEADER.size :]),
    ):
        raise ChecksumMismatchError(
            "a token block is damaged, or belongs to another frequency table"
        )
    decoded = [np.empty(0, "<u4")]
    offset = BLOCK_HEADER.size
    segment_start = 0
    for _ in range(n_segments):
        n_ids, n_words, ids_checksum = SEGMENT_HEADER.unpack_from(block, offset)
        states = np.frombuffer(block, "<u8", n_lanes, offset + SEGMENT_HEADER.size)
        words = np.frombuffer(
            block, "<u4", n_words, offset + SEGMENT_HEADER.size + states.nbytes
        )
        overlap = slice(
            max(start - segment_start, 0),
            n_ids if stop is None else min(stop - segment_start, n_ids),
        )
        if overlap.start < overlap.stop:
            ids = _decode_segment(n_ids, states.copy(), words, table)
            if zlib.crc32(ids) != ids_checksum:
                raise ChecksumMismatchError(
                    "a token block does not decode to what was written"
                )
            decoded.append(ids[overlap])
        offset = offset + SEGMENT_HEADER.size + states.nbytes + words.nbytes
        segment_start = segment_start + n_ids
    return np.concatenate(decoded)


def _encode_segment(
    ids: np.ndarray, states: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Encode ids, updating ``states`` in place, and return the words emitted during renormalisation."""
    frequencies = table.frequencies[ids]
    starts = table.starts[ids]
    emitted_words = []
    if not frequencies.all():
        raise ValueError("an id has no share of the frequency table")
    for step_start in reversed(range(0, len(ids), len(states))):
        step = slice(step_start, step_start + len(states))
        frequency = frequencies[step]
        state = states[: len(frequency)]
        overflow_lanes = np.flatnonzero(state >> (63 - PRECISION_BITS) >= frequency)
        emitted_words.append(state[overflow_lanes].astype("<u4"))
        state[overflow_lanes] >>= WORD_BITS
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (quotient << PRECISION_BITS) + remainder + starts[step]
    return np.concatenate(emitted_words[::-1])


def _decode_segment(
    n_ids: int, states: np.ndarray, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    ids, word_offset = np.empty(n_ids, "<u4"), 0
    for step_start in range(0, n_ids, len(states)):
        state = states[: n_ids - step_start]
        slot = state & ((1 << PRECISION_BITS) - 1)
        ids[step_start : step_start + len(state)] = step_ids = table.id_of_slot[slot]
        state[:] = (
            table.frequencies[step_ids] * (state >> PRECISION_BITS)
            + slot
            - table.starts[step_ids]
        )
        underflow_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
        state[underflow_lanes] = (
            state[underflow_lanes] << WORD_BITS
            | words[word_offset : word_offset + len(underflow_lanes)]
        )
        word_offset += len(underflow_lanes)
    return ids
