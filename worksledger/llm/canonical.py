"""Text canonicalisation into templates, with typed placeholders for numbers, names and units.

Case and punctuation are ignored: "Ann walks 3 miles" and "Raj walks twelve km" both become
NAME walks NUMBER UNIT. Each token is encoded as an integer: the hash of the case-folded word, with its
``TokenKind`` in the lowest bits.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from worksledger.llm.workers import WordCache, map_blocks


class TokenKind(IntEnum):
    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


KIND_BITS = 2
KIND_MASK = (1 << KIND_BITS) - 1

NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
# Units of length, weight, volume, time, money and temperature. Full unit names also match with a plural "s".
UNIT_NAMES = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre pint gallon second minute hour
    day week month year cent dollar euro peso rupee degree""".split()
UNIT_ABBREVIATIONS = """mm cm m km inch inches foot feet ft mi mg g kg oz lb lbs ml l sec min h hr hrs mph kph
    usd eur gbp yen $ € £ ¥ percent % ° celsius fahrenheit""".split()
# Words that are capitalised at the start of a sentence but should not be classified as names.
SENTENCE_OPENERS = """a after all an and are as at before but by calculate can compute did do does each every find
    for from given he her his how i if in is it its let no of on or our she so suppose that the their then there
    these they this to was we what when where which while who why with you""".split()
KIND_BY_WORD = {
    **dict.fromkeys(SENTENCE_OPENERS, TokenKind.WORD),
    **dict.fromkeys(NUMBER_WORDS, TokenKind.NUMBER),
    **dict.fromkeys(
        [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_ABBREVIATIONS],
        TokenKind.UNIT,
    ),
}

# Kana and Han are written without spaces, so each character is a token.
CJK_RANGES = r"\u3040-\u30ff\u4e00-\u9fff"
TOKEN_PATTERN = re.compile(
    rf"[^\W\d_{CJK_RANGES}]+|\d+(?:[.,]\d+)*|[$€£¥](?=\d)|(?<=\d)[%°€]|[{CJK_RANGES}]"
)

ROLLING_HASH_BASE = 0x2545F4914F6CDD1D
WINDOW_TYPE = pa.struct(
    [
        ("n_tokens", pa.int64()),
        ("position", pa.int64()),
        ("hash", pa.int64()),
        ("tokens", pa.list_(pa.int64())),
    ]
)


def tokens_of(text: str) -> list[int]:
    """Tokenize text, classifying capitalised words as names and tokens that start with a digit as numbers."""
    tokens = []
    for word in TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", text)):
        casefolded = word.casefold()
        kind = KIND_BY_WORD.get(casefolded)
        if kind is None:
            kind = (
                TokenKind.NAME
                if word[0].isupper()
                else TokenKind.NUMBER if word[0].isdigit() else TokenKind.WORD
            )
        tokens.append((xxh64_intdigest(casefolded.encode()) >> 1) & ~KIND_MASK | kind)
    return tokens


def windows(
    texts: Column,
    sizes: Sequence[int],
    predicate: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Column:
    """Return each text's sliding windows of the given sizes as an array of ``WINDOW_TYPE`` structs.

    Every window is hashed on its case-folded words. Windows with placeholders are also hashed as templates.
    A placeholder-only template would match any sequence of numbers, so it is hashed with the nearest word
    on either side as context. If ``predicate`` is given, only windows whose hashes satisfy it are returned.
    """

    def transform(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenize = WordCache(tokens_of, pa.list_(pa.int64()))
        for block in blocks:
            words = pc.ascii_split_whitespace(block)
            tokens = tokenize(words.flatten())
            bounds = tokens.offsets.to_numpy()[words.offsets.to_numpy()].astype(
                np.int64
            )
            yield _build_block_windows(
                tokens.values.to_numpy(), bounds, sizes, predicate
            )

    return map_blocks(texts, transform, pa.list_(WINDOW_TYPE))


def _build_block_windows(
    tokens: np.ndarray,
    bounds: np.ndarray,
    sizes: Sequence[int],
    predicate: Callable[[np.ndarray], np.ndarray] | None,
) -> pa.Array:
    """Build each document's windows from a flattened token array, where ``bounds`` holds the document offsets."""
    doc_idx_chunks = [np.empty(0, np.int64)]
    window_chunks = [pa.array([], WINDOW_TYPE)]
    for size in sizes:
        for starts, hashes in _hash_windows(tokens, bounds, size):
            if predicate is not None:
                mask = predicate(hashes)
                starts, hashes = starts[mask], hashes[mask]
            doc_idx = np.searchsorted(bounds, starts, side="right") - 1
            in_bounds = starts + size <= bounds[doc_idx + 1]
            starts = starts[in_bounds]
            hashes = hashes[in_bounds]
            doc_idx = doc_idx[in_bounds]
            window_tokens = tokens[(starts[:, None] + np.arange(size)).ravel()]
            fields = [
                np.diff(bounds)[doc_idx],
                starts - bounds[doc_idx],
                hashes,
                pa.ListArray.from_arrays(
                    np.arange(len(starts) + 1) * size, window_tokens
                ),
            ]
            doc_idx_chunks.append(doc_idx)
            window_chunks.append(
                pa.StructArray.from_arrays(fields, fields=WINDOW_TYPE.fields)
            )
    doc_idx = np.concatenate(doc_idx_chunks)
    order = np.argsort(doc_idx, kind="stable")
    offsets = np.searchsorted(doc_idx[order], np.arange(len(bounds)))
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(window_chunks).take(order)
    )


def _hash_windows(
    tokens: np.ndarray, bounds: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield window start positions and hashes: word hashes for all windows first, then template hashes."""
    word_hashes = tokens >> KIND_BITS
    kinds = tokens & KIND_MASK
    hashes = _compute_rolling_hashes(word_hashes, size, ROLLING_HASH_BASE)
    yield np.arange(len(hashes)), hashes
    placeholder_counts = _compute_rolling_hashes(
        (kinds != TokenKind.WORD).astype(np.int8), size, 1
    )
    template_hashes = _compute_rolling_hashes(
        np.where(kinds == TokenKind.WORD, word_hashes, kinds), size, ROLLING_HASH_BASE
    )
    starts = np.flatnonzero((placeholder_counts > 0) & (placeholder_counts < size))
    yield starts, template_hashes[starts]
    for starts, nearest in _find_nearest_words(
        kinds, bounds, np.flatnonzero(placeholder_counts == size)
    ):
        context_hashes = word_hashes[nearest] * ROLLING_HASH_BASE + (nearest - starts)
        yield starts, (
            template_hashes[starts] * ROLLING_HASH_BASE ^ context_hashes
        ) * ROLLING_HASH_BASE


def _find_nearest_words(
    kinds: np.ndarray, bounds: np.ndarray, positions: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield placeholder positions with the positions of the nearest preceding words, then the nearest following.

    Placeholders with no such word in the same document are omitted.
    """
    word_positions = np.concatenate(
        [[-1], np.flatnonzero(kinds == TokenKind.WORD), [len(kinds)]]
    )
    next_idx = np.searchsorted(word_positions, positions)
    doc_idx = np.searchsorted(bounds, positions, side="right") - 1
    for nearest in (word_positions[next_idx - 1], word_positions[next_idx]):
        in_bounds = (bounds[doc_idx] <= nearest) & (nearest < bounds[doc_idx + 1])
        yield positions[in_bounds], nearest[in_bounds]


def _compute_rolling_hashes(values: np.ndarray, size: int, base: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``size`` values, wrapping around on overflow."""
    result = np.zeros(max(len(values) - size + 1, 0), values.dtype)
    for offset in range(size):
        result *= base
        result += values[offset : offset + len(result)]
    return result
