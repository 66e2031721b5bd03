"""Count WordPiece tokens in linear time, without materializing the tokens.

Greedy longest-match tokenisation normally backtracks after every piece. Here each node of the vocabulary
trie stores a failure link and the number of pieces emitted when matching fails there, so every character
is read once (Song et al., "Fast WordPiece Tokenization", 2021).
"""

from __future__ import annotations

import re
import string
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from sentencepiece import SentencePieceProcessor

from worksledger.llm.documents import sanitise_text
from worksledger.llm.workers import WordCache, map_blocks

CONTINUATION_MARK = "##"
SENTENCEPIECE_WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
PUNCTUATION = re.escape(string.punctuation)
WORD = re.compile(rf"[{PUNCTUATION}]|[^\s{PUNCTUATION}]+")
# The automaton is broadcast to every executor and has at most one node per character in the vocabulary.
MAX_NODES = 5_000_000

WORD_START, WORD_INSIDE, NOWHERE = 0, 1, -1
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


class PieceCounter:
    """A token-counting automaton for a vocabulary whose continuation pieces are prefixed with ``##``."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        if len(self._edges) > MAX_NODES:
            raise ValueError(f"a vocabulary's trie may have {MAX_NODES} nodes")
        self._failure, self._popped = [NOWHERE] * len(self._edges), [0] * len(
            self._edges
        )
        queue = deque([WORD_START, WORD_INSIDE])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = WORD_INSIDE, 1
                else:
                    self._failure[node], num_popped = self._walk(
                        self._failure[parent], character
                    )
                    self._popped[node] = self._popped[parent] + num_popped

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_MARK) and piece != CONTINUATION_MARK
        )
        node = WORD_INSIDE if is_continuation else WORD_START
        for character in piece[len(CONTINUATION_MARK) * is_continuation :]:
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _walk(self, node: int, characters: str) -> tuple[int, int]:
        """Consume characters starting at ``node``, and return the final node and the number of pieces emitted."""
        edges, num_popped = self._edges, 0
        for character in characters:
            while node != NOWHERE and character not in edges[node]:
                num_popped += self._popped[node]
                node = self._failure[node]
            if node == NOWHERE:
                break
            node = edges[node][character]
        return node, num_popped

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a word, or ``None`` if greedy matching cannot tokenize it."""
        node, num_pieces = self._walk(WORD_START, word)
        while node not in (WORD_INSIDE, NOWHERE):
            num_pieces += self._popped[node]
            node = self._failure[node]
        return num_pieces if node == WORD_INSIDE else None

    def count_text(self, text: str) -> tuple[int, int, int]:
        """Return the ``COUNT_COLUMNS`` values for a text."""
        counts = [self.count(word) for word in WORD.findall(text)]
        num_unknown = counts.count(None)
        return len(counts), sum(filter(None, counts)) + num_unknown, num_unknown


def read_vocabulary(path: str) -> list[str]:
    """Read a local vocabulary file: a WordPiece list with one piece per line, or a SentencePiece ``.model``.

    SentencePiece pieces with the word-boundary marker are word-initial, and the rest are continuations.
    Single characters serve as both, as they do in WordPiece lists.
    """
    if not str(path).endswith(".model"):
        return [
            piece
            for piece in Path(path).read_text(encoding="utf-8").split("\n")
            if piece
        ]
    model = SentencePieceProcessor(model_file=str(path))
    vocabulary = set()
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        subword = piece.removeprefix(SENTENCEPIECE_WORD_MARK)
        if (
            not subword
            or model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        if subword != piece or len(subword) == 1:
            vocabulary.add(subword)
        if subword == piece:
            vocabulary.add(CONTINUATION_MARK + subword)
    return sorted(vocabulary)


def count_tokens(
    docs_df: DataFrame, vocabulary: Iterable[str], key_cols: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Return ``key_cols``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each input row, without a shuffle.

    Words are split on whitespace, and each ASCII punctuation mark is a separate word. Case is preserved.
    There is no word length limit, and a word that cannot be tokenized counts as one unknown token. Null
    and empty texts have zero counts.
    """
    broadcast_counter = docs_df.sparkSession.sparkContext.broadcast(
        PieceCounter(vocabulary)
    )

    def count_block_tokens(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_cached = WordCache(
            broadcast_counter.value.count_text, pa.list_(pa.int32(), len(COUNT_COLUMNS))
        )
        for block in blocks:
            chunks = pc.ascii_split_whitespace(block)
            counts = (
                count_cached(chunks.flatten())
                .values.to_numpy()
                .reshape(-1, len(COUNT_COLUMNS))
            )
            prefix_sums = np.cumulative_sum(
                counts, axis=0, dtype=np.int64, include_initial=True
            )
            yield pa.StructArray.from_arrays(
                list(np.diff(prefix_sums[chunks.offsets.to_numpy()], axis=0).T),
                COUNT_COLUMNS,
            )

    counts = map_blocks(
        sanitise_text(),
        count_block_tokens,
        pa.struct([(name, pa.int64()) for name in COUNT_COLUMNS]),
    )
    return docs_df.select(
        struct(*key_cols).alias("row"), counts.alias("counts")
    ).select("row.*", "counts.*")


def total_tokens(
    docs_df: DataFrame,
    vocabulary: Iterable[str],
    group_cols: Iterable[str] = ("source",),
) -> DataFrame:
    """Return the ``documents`` count and ``count_tokens`` totals per group. Null keys form their own group."""
    group_cols = list(group_cols)
    totals = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    return (
        count_tokens(docs_df, vocabulary, group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("documents"), *totals)
    )
