"""Store a corpus's token ids as entropy-coded files, sorted by ascending ``doc_id``.

A token store is a directory. ``blocks`` contains numbered partitions, each a sequence of ``rans`` blocks of
whole documents. Parquet is used only so that Spark handles commits, splitting and pruning. ``manifest.json``
is written last and holds the frequency table shared by all blocks and the token count of each partition.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from worksledger.errors import ChecksumMismatchError, MissingInputError
from worksledger.llm import rans
from worksledger.llm.tokenizing import Tokens
from worksledger.llm.workers import prepare_workers
from worksledger.sources.files import HadoopFileSystem
from worksledger.sources.scratch import create_scratch_folder

BLOCK_IDS = 2_000_000
PART_IDS = 32_000_000

BLOCKS = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_ids": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "block": pa.binary(),
    }
)
DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
# Blocks are large and already compressed, so Parquet must flush a row group after only a few rows.
BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": 1,
}


def write_tokens(
    tokens: Tokens, path: str, block_ids: int = BLOCK_IDS, part_ids: int = PART_IDS
) -> None:
    """Write a new token store. Null document ids sort first, and duplicates are kept in a deterministic order.

    The tokens are computed once and staged, counted across the corpus, and range-partitioned in a single
    shuffle. A document longer than ``block_ids`` is not split; its block grows to fit it.
    """
    spark = tokens.rows.sparkSession
    prepare_workers(spark)
    staging_dir = create_scratch_folder(spark, "tokens")
    try:
        # The hash and row id break ties, so even a heavily skewed doc_id is spread across partitions.
        sort_keys = {
            "doc_id": col("doc_id").cast("long"),
            "hash": xxhash64("ids"),
            "number": monotonically_increasing_id(),
        }
        keyed_df = tokens.rows.withColumns(sort_keys)
        keyed_df.write.parquet(staging_dir.path, compression="zstd")
        staged_df = spark.read.schema(keyed_df.schema).parquet(staging_dir.path)
        counts = _count_ids(staged_df, tokens.id_type, tokens.vocabulary_size)
        frequencies = rans.normalise_frequencies(counts)
        total_ids = int(counts.sum())
        num_partitions = max(
            total_ids // part_ids + 1,
            min(spark.sparkContext.defaultParallelism, total_ids // block_ids),
        )
        sorted_df = staged_df.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        encode = partial(_encode_part, frequencies, tokens.id_type, block_ids)
        blocks_df = sorted_df.mapInArrow(encode, from_arrow_schema(BLOCKS))
        blocks_df.write.options(**BLOCK_FILE_OPTIONS).parquet(_blocks_path(path))
    finally:
        staging_dir.discard()
    manifest = {
        "format": rans.MAGIC.decode(),
        "part_ids": _count_ids_by_part(spark, path),
        "frequencies": frequencies,
    }
    HadoopFileSystem(spark, path).create_text(
        _manifest_path(path), json.dumps(manifest)
    )


def read_tokens(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids`` (little-endian u32).

    ``between`` is an inclusive ``doc_id`` range. Blocks outside it are pruned, and decoding starts at the
    nearest checkpoint. A missing partition or a corrupt block raises an error.
    """
    prepare_workers(spark)
    fs = HadoopFileSystem(spark, path)
    if not fs.exists(_manifest_path(path)):
        raise MissingInputError(f"there is no finished token store at {path}")
    manifest = json.loads(fs.read_text(_manifest_path(path)))
    if _count_ids_by_part(spark, path) != manifest["part_ids"]:
        raise ChecksumMismatchError(
            f"the parts of {path} are not those that its manifest lists"
        )
    blocks_df = _read_blocks(spark, path)
    if between is not None:
        first_id = col("first_doc_id")
        last_id = col("last_doc_id")
        blocks_df = blocks_df.where(
            (last_id >= between[0]) & (first_id.isNull() | (first_id <= between[1]))
        )
    part_starts = list(accumulate(manifest["part_ids"], initial=0))
    decode = partial(_decode_blocks, manifest["frequencies"], part_starts, between)
    return blocks_df.mapInArrow(decode, from_arrow_schema(DOCUMENTS))


def _blocks_path(path: str) -> str:
    return f"{path}/blocks"


def _manifest_path(path: str) -> str:
    return f"{path}/manifest.json"


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(BLOCKS)).parquet(_blocks_path(path))


def _count_ids_by_part(spark: SparkSession, path: str) -> list[int]:
    """Return the token count of each partition, indexed by the write task's partition id."""
    counts = dict(
        _read_blocks(spark, path).groupBy("part").agg(F.sum("n_ids")).collect()
    )
    return [
        counts.get(partition_id, 0)
        for partition_id in range(max(counts, default=-1) + 1)
    ]


def _count_ids(
    staged_df: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for _, _, ids in _iter_document_chunks(batches, id_type, BLOCK_IDS):
            counts += np.bincount(ids, minlength=vocabulary_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        staged_df.mapInArrow(count_partition, "id bigint, count bigint")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _iter_document_chunks(
    batches: Iterable[pa.RecordBatch], id_type: np.dtype, min_ids: int
) -> Iterator[tuple[list[int | None], list[int], np.ndarray]]:
    """Yield the document ids, lengths and concatenated token ids of consecutive chunks of whole documents."""

    def concat_chunk(
        chunk: list[tuple[int | None, bytes]],
    ) -> tuple[list[int | None], list[int], np.ndarray]:
        doc_ids, packed = zip(*chunk)
        return (
            list(doc_ids),
            [len(ids) // id_type.itemsize for ids in packed],
            np.frombuffer(b"".join(packed), id_type),
        )

    chunk, chunk_bytes = [], 0
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
            chunk.append((doc_id, ids.as_py()))
            chunk_bytes += len(chunk[-1][1])
            if chunk_bytes >= min_ids * id_type.itemsize:
                yield concat_chunk(chunk)
                chunk, chunk_bytes = [], 0
    if chunk:
        yield concat_chunk(chunk)


def _encode_part(
    frequencies: list[int],
    id_type: np.dtype,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    table = rans.FrequencyTable(frequencies)
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for doc_ids, lengths, ids in _iter_document_chunks(batches, id_type, block_ids):
        row = (
            partition_id,
            offset,
            len(ids),
            doc_ids[0],
            doc_ids[-1],
            doc_ids,
            lengths,
            rans.encode(ids, table),
        )
        yield pa.record_batch([[value] for value in row], schema=BLOCKS)
        offset += len(ids)


def _decode_blocks(
    frequencies: list[int],
    part_starts: list[int],
    between: tuple[int, int] | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    table = rans.FrequencyTable(frequencies)
    for row in (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    ):
        doc_ids, offsets = row["doc_ids"], np.cumsum([0, *row["lengths"]])
        if offsets[-1] != row["n_ids"]:
            raise ChecksumMismatchError(
                "the documents of a token block do not add up to it"
            )
        if between is not None:
            start = sum(doc_id is None or doc_id < between[0] for doc_id in doc_ids)
            stop = max(
                start, sum(doc_id is None or doc_id <= between[1] for doc_id in doc_ids)
            )
            doc_ids, offsets = doc_ids[start:stop], offsets[start : stop + 1]
        ids = rans.decode(row["block"], table, offsets[0], offsets[-1])
        global_offsets = part_starts[row["part"]] + row["start_in_part"] + offsets[:-1]
        packed = [
            doc_tokens.tobytes()
            for doc_tokens in np.split(ids, offsets - offsets[0])[1:-1]
        ]
        yield pa.record_batch(
            [doc_ids, global_offsets, np.diff(offsets), packed], schema=DOCUMENTS
        )
