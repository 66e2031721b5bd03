"""Apply Python functions to text columns on the executors, in size-bounded blocks."""

from __future__ import annotations

import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from worksledger.sources.scratch import folder_of_this_process

BLOCK_BYTES = 4 << 20
MEMO_BYTES = 32 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PACKAGE = Path(__file__).resolve().parents[1]

_supplied_applications: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Prepare a session for Python tasks, limiting Arrow batches to one block unless a size is already configured.

    Spark's default 64 MB batch is held in multiple off-heap copies, in both the JVM and the Python worker.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BLOCK_BYTES)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was loaded from an archive they already have."""
    app_id = spark.sparkContext.applicationId
    if app_id in _supplied_applications or not PACKAGE.is_dir():
        return
    # Spark distributes the file, including to executors that start later, so no shared storage is needed.
    path = Path(
        folder_of_this_process().name, f"library-{uuid.uuid4().hex}.zip"
    ).resolve()
    with zipfile.ZipFile(
        path, "x", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in PACKAGE.rglob("*.py"):
            archive.write(source, source.relative_to(PACKAGE.parent))
    spark.sparkContext.addPyFile(str(path))
    _supplied_applications.add(app_id)


def map_blocks(
    texts: Column,
    transform: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: pa.DataType,
) -> Column:
    """Apply a generator to each task's text blocks as an Arrow UDF. It must produce one value per input text."""
    prepare_workers(SparkSession.active())

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from transform(
            block for batch in batches for block in _iter_blocks(batch)
        )
        # Python workers are reused and would otherwise retain this task's unused memory.
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic; marking it nondeterministic only stops Spark from re-evaluating it in a filter.
    return arrow_udf(
        transform_batches, from_arrow_type(return_type)
    ).asNondeterministic()(texts)


def map_texts(
    texts: Column, function: Callable[[Any], Any], return_type: pa.DataType
) -> Column:
    """Apply a function to each text in a column."""

    def transform(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in blocks:
            yield pa.array([function(text) for text in block.to_pylist()], return_type)

    return map_blocks(texts, transform, return_type)


def _iter_blocks(batch: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts, each exceeding ``BLOCK_BYTES`` by at most one text."""
    lengths = pc.binary_length(batch).to_numpy()
    block_indices = (np.cumsum(lengths, dtype=np.int64) - lengths) // BLOCK_BYTES
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(block_indices)) + 1), len(batch)]
    ):
        yield batch[start:stop]


class WordCache:
    """Memoizes an expensive function so that it runs once per distinct word.

    Words and results are stored in Arrow arrays. The cache is cleared when they exceed ``MEMO_BYTES``.
    """

    def __init__(self, function: Callable[[str], Any], return_type: pa.DataType):
        self._function = function
        self._words = pa.array([], pa.string())
        self._results = pa.array([], return_type)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing only the cache misses."""
        if self._words.nbytes + self._results.nbytes > MEMO_BYTES:
            self._words, self._results = self._words[:0], self._results[:0]
        num_cached = len(self._words)
        # Dictionary encoding assigns indices in order of first appearance, so cached words keep theirs.
        encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        new_results = [
            self._function(word) for word in encoded.dictionary[num_cached:].to_pylist()
        ]
        self._words = encoded.dictionary
        self._results = pa.concat_arrays(
            [self._results, pa.array(new_results, self._results.type)]
        )
        return self._results.take(encoded.indices[num_cached:])
