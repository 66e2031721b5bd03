"""Round-trip tests for tokenization, rANS entropy coding and token file storage."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from worksledger.errors import ChecksumMismatchError, MissingInputError
from worksledger.llm import rans, token_files, tokenizing, workers
from worksledger.llm.queries import TOKENIZER_FILE, stored_token_ids


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")


@pytest.fixture(scope="module")
def encode_word(tokenizer):
    return tokenizing._make_encoder(tokenizer, by_word=True)


def encode_token_bytes(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


def build_frequency_table(ids):
    return rans.FrequencyTable(
        rans.normalise_frequencies(np.bincount(ids, minlength=1))
    )


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 2048, 2049, 30_001])
@pytest.mark.parametrize("symbols", [1, 2, 70_000])
def test_block_round_trips_with_full_and_range_decoding(length, symbols):
    ids = np.random.default_rng(length).zipf(1.2, length) % symbols
    table = build_frequency_table(ids)
    block = rans.encode(ids, table, max_lanes=4)
    assert rans.decode(block, table).tolist() == ids.tolist()
    assert (
        rans.decode(block, table, length // 3, length // 2).tolist()
        == ids[length // 3 : length // 2].tolist()
    )


def test_encoded_size_is_close_to_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.2, 2_000_000) % 50_000
    probabilities = np.unique_counts(ids).counts / len(ids)
    assert (
        len(rans.encode(ids, build_frequency_table(ids))) * 8
        < 1.03 * len(ids) * -(probabilities * np.log2(probabilities)).sum()
    )


def test_decode_rejects_corrupted_block_and_mismatched_table():
    ids = np.arange(3000) % 7
    table = build_frequency_table(ids)
    block = rans.encode(ids, table)
    for corrupted in (
        block[:-1],
        block[:9],
        block[:200] + bytes([block[200] ^ 1]) + block[201:],
    ):
        with pytest.raises(ChecksumMismatchError):
            rans.decode(corrupted, table)
    with pytest.raises(ChecksumMismatchError):
        rans.decode(block, build_frequency_table(ids[:10]))


FRAGMENTS = [
    *" \n\t\r,.'sAé漢1!\x1c\x85\xa0",
    "  ",
    "the",
    "'ll",
    "\N{EM SPACE}",
    "\N{GRINNING FACE}",
    "<|endoftext|>",
]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=3
    )
)
def test_splitting_at_word_boundaries_preserves_token_ids(
    tokenizer, encode_word, texts
):
    pieces, offsets = tokenizing._split_at_word_boundaries(
        pa.array(["skipped", *texts])[1:]
    )
    for text, start, stop in zip(texts, offsets[:-1], offsets[1:], strict=True):
        actual_ids = [
            token
            for piece in pieces[start:stop].to_pylist()
            for token in encode_word(piece)
        ]
        assert actual_ids == tokenizer.encode(text).ids


def test_fast_path_matches_tokenizer_for_every_letter(tokenizer, encode_word):
    for word in (f" the{letter}s{letter}" for letter in tokenizing.LETTERS):
        assert len(tokenizer.pre_tokenizer.pre_tokenize_str(word)) == 1
        assert encode_word(word) == tokenizer.encode(word).ids


def test_word_cache_recomputes_after_eviction(monkeypatch):
    cache_misses = []
    cache = workers.WordCache(
        lambda word: cache_misses.append(word) or len(word), pa.int64()
    )
    assert cache(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
    assert cache(pa.array(["ccc", "bb"])).to_pylist() == [3, 2]
    monkeypatch.setattr(workers, "MEMO_BYTES", 0)
    assert cache(pa.array(["bb"])).to_pylist() == [2]
    assert cache_misses == ["a", "bb", "ccc", "bb"]


def test_stored_token_ids_match_tokenizers_library(spark, tmp_path, tokenizer):
    rows = [
        (50 - 7 * i, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "a <|endoftext|>b, it's."])
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected, start = [], 0
    for doc_id, text in sorted(rows):
        token_bytes = encode_token_bytes(tokenizer, text)
        expected.append((doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes)))
        start += len(token_bytes) // 4
    assert (
        sorted(map(tuple, stored_token_ids(spark, str(tmp_path)).collect())) == expected
    )


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_multipart_store_ordering_range_reads_and_integrity_checks(
    spark, tmp_path, tokenizer_dir, file
):
    store_dir = tmp_path / "store"
    tokenizer_path = f"{tokenizer_dir}/{file}"
    rows = [
        (None, "no id"),
        *((doc_id, prose(doc_id, 30)) for doc_id in range(90)),
        (89, prose(89, 30)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).repartition(3)
    token_files.write_tokens(
        tokenizing.tokenize(docs_df, tokenizer_path),
        str(store_dir),
        block_ids=500,
        part_ids=2500,
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)

    actual = token_files.read_tokens(spark, str(store_dir)).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in actual] == [
        (doc_id, encode_token_bytes(tokenizer, text)) for doc_id, text in rows
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual[:-1])]
    ).tolist()
    assert (
        sorted(
            token_files.read_tokens(spark, str(store_dir), between=(0, 41)).collect()
        )
        == actual[1:43]
    )

    part_files = sorted((store_dir / "blocks").glob("part-*"))
    assert len(part_files) > 2
    part_files[1].unlink()
    with pytest.raises(ChecksumMismatchError):
        token_files.read_tokens(spark, str(store_dir))
    with pytest.raises(MissingInputError):
        token_files.read_tokens(spark, str(tmp_path))
