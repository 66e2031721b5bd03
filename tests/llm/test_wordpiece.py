"""Tests for the WordPiece counting automaton against a greedy longest-match reference."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.compare import assert_same_rows, collect_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from worksledger.llm import wordpiece
from worksledger.llm.queries import WORD_PIECE_FILE, token_counts


def count_pieces_greedily(word, vocabulary):
    start = piece_count = 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if prefix + word[start:end] in vocabulary
        ]
        if not ends:
            return None
        start, piece_count = ends[-1], piece_count + 1
    return piece_count


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.sets(
        st.builds(
            str.__add__,
            st.sampled_from(["", "##"]),
            st.text("ab", min_size=1, max_size=5),
        ),
        max_size=25,
    ),
    st.lists(st.text("ab", min_size=1, max_size=14), max_size=8),
)
def test_piece_counter_matches_greedy_reference(vocabulary, words):
    counter = wordpiece.PieceCounter(vocabulary)
    assert [counter.count(word) for word in words] == [
        count_pieces_greedily(word, vocabulary) for word in words
    ]


def test_counts_tokens_for_edge_case_rows(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##believ\n##able\n!\nx\n##x\n##xxx\n")
    vocabulary = wordpiece.read_vocabulary(tmp_path / "vocab.txt")
    rows = [
        (1, "unbelievable! unable, no"),
        (1, "unbelievable! unable, no"),
        (None, "x" * 70_000),
        (2, None),
        (3, " "),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = [
        (1, 5, 8, 2),
        (1, 5, 8, 2),
        (None, 1, 1 + 69_999 // 3, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
    ]
    assert_same_rows(wordpiece.count_tokens(docs_df, vocabulary).collect(), expected)
    assert_same_rows(
        wordpiece.total_tokens(docs_df, vocabulary).collect(),
        [("web", 5, 11, 23_350, 4)],
    )


def test_count_tokens_matches_piece_counter(spark):
    counter = wordpiece.PieceCounter(["ab", "c", "##d", "same"])
    counts_df = wordpiece.count_tokens(
        documents(spark, EDGE_CASE_TEXTS), ["ab", "c", "##d", "same"]
    )
    expected = {
        doc_id: counter.count_text(text or "")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    assert collect_by_key(counts_df, "doc_id", *wordpiece.COUNT_COLUMNS) == expected


def test_token_counts_match_tokenizers_library(spark, sample_dir, tokenizer_dir):
    pieces = ["[UNK]", *wordpiece.read_vocabulary(f"{tokenizer_dir}/{WORD_PIECE_FILE}")]
    piece_to_id = {piece: token_id for token_id, piece in enumerate(pieces)}
    reference_tokenizer = Tokenizer(
        models.WordPiece(piece_to_id, max_input_chars_per_word=10**6)
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = {row.doc_id: len(reference_tokenizer.encode(row.text)) for row in docs}
    assert (
        collect_by_key(token_counts(spark, sample_dir), "doc_id", "n_tokens")
        == expected
    )


def test_rejects_oversized_vocabulary(monkeypatch):
    monkeypatch.setattr(wordpiece, "MAX_NODES", 5)
    with pytest.raises(ValueError, match="nodes"):
        wordpiece.PieceCounter(["abcdef"])
