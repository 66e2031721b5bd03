"""Tokenize documents with the ``tokenizers`` library, caching results to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from worksledger.llm.documents import sanitise_text
from worksledger.llm.workers import WordCache, map_blocks

MAX_TOKENIZER_BYTES = 128 << 20
# The Latin, Greek and Cyrillic letters.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))


@dataclass(frozen=True)
class Tokens:
    """Tokenized rows of ``doc_id`` and ``ids``. Token ids are below ``vocabulary_size`` and packed as ``id_type``."""

    rows: DataFrame
    vocabulary_size: int

    @property
    def id_type(self) -> np.dtype:
        return _id_type(self.vocabulary_size)


def tokenize(docs_df: DataFrame, tokenizer_path: str, end_id: int = 0) -> Tokens:
    """Encode each text in full using a local tokenizer file, appending ``end_id`` as the only special token.

    A null or empty text encodes to just ``end_id``.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    definition = tokenizer.to_str()
    vocab_size = max(end_id, *tokenizer.get_vocab().values()) + 1
    if end_id < 0 or len(definition) > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"the end id must not be negative, nor the tokenizer exceed {MAX_TOKENIZER_BYTES} bytes"
        )
    broadcast_definition = docs_df.sparkSession.sparkContext.broadcast(definition)
    by_word = _supports_word_level_encoding(json.loads(definition))
    id_type = _id_type(vocab_size)
    end_bytes = np.array([end_id], id_type).tobytes()

    def encode_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _get_worker_cache(broadcast_definition, by_word, id_type)
        for block in blocks:
            segments, text_offsets = (
                _split_at_word_boundaries(block)
                if by_word
                else (block, np.arange(len(block) + 1))
            )
            encoded = encode(segments)
            ids_per_text = np.split(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_offsets]
            )[1:-1]
            yield pa.array(
                [ids.tobytes() + end_bytes for ids in ids_per_text], pa.binary()
            )

    return Tokens(
        docs_df.select(
            "doc_id",
            map_blocks(sanitise_text(), encode_blocks, pa.binary()).alias("ids"),
        ),
        vocab_size,
    )


def _id_type(vocabulary_size: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


@lru_cache(maxsize=1)
def _get_worker_cache(
    definition: Broadcast, by_word: bool, id_type: np.dtype
) -> WordCache:
    """Return the cache shared by all of a job's tasks on this Python worker."""
    return WordCache(
        _make_encoder(Tokenizer.from_str(definition.value), by_word),
        pa.list_(pa.from_numpy_dtype(id_type)),
    )


def _make_encoder(tokenizer: Tokenizer, by_word: bool) -> Callable[[str], list[int]]:
    """Build a text-to-ids function. With ``by_word``, alphabetic words skip the pre-tokenizer, which never splits them."""

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not by_word:
        return encode_text
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize_word = tokenizer.model.tokenize
    byte_level_map = {
        ord(character): pre_tokenize(character)[0][0] for character in f" {LETTERS}"
    }
    is_word = re.compile(f" ?[{LETTERS}]+").fullmatch

    def encode(text: str) -> list[int]:
        return (
            [token.id for token in tokenize_word(text.translate(byte_level_map))]
            if is_word(text)
            else encode_text(text)
        )

    return encode


def _supports_word_level_encoding(definition: dict) -> bool:
    """Check for a plain byte-level tokenizer, which also splits wherever ``_split_at_word_boundaries`` does."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            token["content"].isalpha() or re.search(r"[\s,.]", token["content"])
            for token in added_tokens
        )
    )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the text segments and their offsets: each text's first segment index, then the total segment count.

    Splits occur between a visible character and a space or line feed, or between a letter and a comma or
    full stop. Ambiguous byte sequences are left unsplit, which only affects performance.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    lead = data[:-2]
    before = data[1:-1]
    after = data[2:]
    # A two-byte UTF-8 character with a lead byte above 0xC2 is never whitespace.
    is_visible = ((before > 0x20) & (before < 0x7F)) | ((lead > 0xC2) & (lead < 0xE0))
    is_letter = (before >= ord("a")) & (before <= ord("z"))
    is_space = (after == ord(" ")) | (after == ord("\n"))
    is_punctuation = (after == ord(",")) | (after == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (is_visible & is_space) | (is_letter & is_punctuation)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, offsets)
