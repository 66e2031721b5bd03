"""Atomically publish multiple Parquet tables and a report as a single version.

A job writes its tables into a new folder and then adds a numbered commit record that lists them
with their row counts and checksums::

    <layer>/_commits/00000002.json
    <layer>/data-<unique>/<table>/part-*.parquet

Readers use the latest commit. Nothing is overwritten, so an interrupted job leaves the previous version
readable, a rebuild never picks up stale files, and a task can always reread its input.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnull, when
from pyspark.sql.types import StructType

from worksledger.errors import (
    ChecksumMismatchError,
    CommitConflictError,
    MissingInputError,
    SchemaMismatchError,
)
from worksledger.functions.hashing import checksum, row_hash
from worksledger.session import run_in_parallel
from worksledger.sources.buckets import BucketSpec
from worksledger.sources.files import HadoopFileSystem, OwnedFolder
from worksledger.sources.scratch import create_scratch_folder

Report = dict[str, Any]

# Spark error conditions for missing or corrupt files.
CORRUPTION_ERROR_CONDITIONS = ("PATH_NOT_FOUND", "FAILED_READ_FILE")
# Limit the segments per appended table to keep commit records small and scans fast.
MAX_SEGMENTS = 64
DATA_FOLDER = "data"
QUARANTINE = "set_aside"


class Fingerprint(NamedTuple):
    """A table's row count and checksum, independent of row order and file layout."""

    rows: int
    checksum: int

    @classmethod
    def of(cls, metrics: Mapping[str, Any]) -> Fingerprint:
        """Build a fingerprint from the results of the ``fingerprint_columns`` aggregates."""
        return cls(metrics["rows"], int(metrics["checksum"]))

    def __str__(self) -> str:
        return f"{self.rows}:{self.checksum}"


def fingerprint_columns(
    schema: StructType, where: Column | None = None
) -> tuple[Column, Column]:
    """Return the ``rows`` and ``checksum`` aggregate expressions, optionally filtered by ``where``."""
    if where is None:
        return expr("count(*) AS rows"), checksum(row_hash(schema)).alias("checksum")
    return count_if(where).alias("rows"), checksum(when(where, row_hash(schema))).alias(
        "checksum"
    )


def compute_fingerprint(df: DataFrame) -> Fingerprint:
    """Scan a DataFrame to compute its row count and checksum."""
    return Fingerprint.of(df.agg(*fingerprint_columns(df.schema)).first())


@contextmanager
def _reraise_corruption_as_mismatch() -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        for line in str(error).splitlines():
            if any(condition in line for condition in CORRUPTION_ERROR_CONDITIONS):
                raise ChecksumMismatchError(
                    f"an input changed after it was written: {line}"
                ) from error
        raise


class ExternalTable:
    """A step input from outside the warehouse, with a lazily computed fingerprint."""

    def __init__(self, df: DataFrame):
        self._frame = df
        self.schema = df.schema

    @cached_property
    def rows(self) -> int:
        return self._frame.count()

    @cached_property
    def fingerprint(self) -> Fingerprint:
        return compute_fingerprint(self._frame)

    def read(self) -> DataFrame:
        return self._frame

    def verified(self) -> DataFrame:
        """Return the DataFrame as is, since there is no recorded fingerprint to verify against."""
        return self._frame

    def confirm(self, observed: Fingerprint | None) -> None:
        """Cache the observed fingerprint if its row count matches the table's."""
        if observed is not None and observed.rows == self.rows:
            self.fingerprint = observed


@dataclass(frozen=True)
class Segment:
    """The files produced by a single write. ``folder`` is relative to the layer."""

    folder: str
    rows: int
    checksum: int


@dataclass(frozen=True)
class StoredTable:
    """A table stored in a layer, with the fingerprint recorded at write time."""

    layer: Layer
    schema: StructType
    segments: tuple[Segment, ...]
    buckets: int = 0

    @property
    def rows(self) -> int:
        return sum(segment.rows for segment in self.segments)

    @property
    def fingerprint(self) -> Fingerprint:
        return Fingerprint(
            self.rows, sum(segment.checksum for segment in self.segments)
        )

    @property
    def paths(self) -> list[str]:
        return [f"{self.layer.path}/{segment.folder}" for segment in self.segments]

    def read(self, **options: Any) -> DataFrame:
        df = (
            self.layer.spark.read.schema(self.schema)
            .options(**options)
            .parquet(*self.paths)
        )
        return df if df.columns == self.schema.names else df.select(self.schema.names)

    def salvage(self) -> DataFrame:
        """Read the table, skipping missing and corrupt files, for row-level integrity checks."""
        existing_segments = tuple(
            segment
            for segment, path in zip(self.segments, self.paths)
            if self.layer.files.exists(path)
        )
        return replace(self, segments=existing_segments).read(
            ignoreCorruptFiles=True, ignoreMissingFiles=True
        )

    def is_intact(self) -> bool:
        """Return whether the files are readable and match the recorded fingerprint."""
        try:
            with _reraise_corruption_as_mismatch():
                return compute_fingerprint(self.read()) == self.fingerprint
        except ChecksumMismatchError:
            return False

    def verified(self) -> DataFrame:
        """Read the table after verifying its recorded fingerprint with a full scan."""
        if not self.is_intact():
            raise ChecksumMismatchError(
                f"{', '.join(self.paths)} changed after it was written"
            )
        return self.read()

    def confirm(self, observed: Fingerprint | None) -> None:
        """Check the observed fingerprint against the recorded one.

        A retried stage may double-count rows, so a mismatch raises only if a full scan confirms it.
        """
        if observed != self.fingerprint:
            self.verified()

    def require_same_columns(self, df: DataFrame) -> None:
        expected = self.schema.simpleString()
        actual = df.schema.simpleString()
        if expected != actual:
            raise SchemaMismatchError(
                f"{self.paths[-1]} holds {expected}, not {actual}"
            )


Table = ExternalTable | StoredTable
Observer = Callable[[DataFrame], DataFrame]


@contextmanager
def checking(table: Table) -> Iterator[Observer]:
    """Verify a table during an existing read to avoid a separate scan.

    Inside the block, pass the yielded function a DataFrame with all the table's rows and columns, then run
    an action on the result. If the table is corrupt, exiting the block raises before the job commits.
    """
    observation = Observation()
    with _reraise_corruption_as_mismatch():
        yield lambda df: df.observe(observation, *fingerprint_columns(table.schema))
    table.confirm(Fingerprint.of(observation.get) if observation.get else None)


def fingerprints(spark: SparkSession, tables: Mapping[str, Table]) -> dict[str, str]:
    """Return the fingerprints of a step's inputs, serialized for its commit record."""
    serialized = run_in_parallel(
        spark,
        *(lambda table=table: str(table.fingerprint) for table in tables.values()),
    )
    return dict(zip(tables, serialized))


@dataclass(frozen=True)
class Version:
    """A single commit of a layer. Version 0 means nothing has been published yet.

    ``inputs`` records what it was built from. ``reused`` is true if a job found it already up to date.
    """

    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    report: Report = field(default_factory=dict)
    inputs: Mapping[str, str] = field(default_factory=dict)
    reused: bool = False

    @property
    def exists(self) -> bool:
        return self.number > 0

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``like`` if it does not exist."""
        return self.read(name) if name in self.tables else like.limit(0)

    def as_reused(self) -> Version:
        return replace(self, reused=True)


class Layer:
    """A folder of versioned tables. Assumes a single writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.files = HadoopFileSystem(spark, path)

    def commit_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number:08d}.json"

    def current(self) -> Version:
        """Return the latest version. Commit numbers are contiguous, which allows a binary search."""
        low, high = 0, 1
        while self.files.exists(self.commit_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self.files.exists(self.commit_path(mid)) else (low, mid)
            )
        return self.version(low)

    def require(self) -> Version:
        """Return the latest version, or raise ``MissingInputError`` if no upstream step has published one."""
        version = self.current()
        if not version.exists:
            raise MissingInputError(f"nothing has been published to {self.path}")
        return version

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the latest version, including any running job's draft."""
        current = self.current()
        referenced = {
            segment.folder.partition("/")[0]
            for table in current.tables.values()
            for segment in table.segments
        }
        names = (
            name
            for name in self.files.names(self.path)
            if name.startswith(f"{DATA_FOLDER}-")
        )
        return [f"{self.path}/{name}" for name in names if name not in referenced]

    def version(self, number: int) -> Version:
        if number == 0:
            return Version()
        commit = json.loads(self.files.read_text(self.commit_path(number)))
        tables = {
            name: StoredTable(
                self,
                StructType.fromJson(table["schema"]),
                tuple(Segment(**segment) for segment in table["segments"]),
                table.get("buckets", 0),
            )
            for name, table in commit["tables"].items()
        }
        return Version(number, tables, commit["report"], commit["inputs"])

    def publish(
        self,
        write_fn: Callable[[Draft], Report],
        inputs: Mapping[str, str] | None = None,
        base: Version | None = None,
    ) -> Version:
        """Call ``write_fn`` to populate a draft and return a report, then commit both as the next version.

        Callers that have already read the layer should pass that version as ``base``, so that a
        concurrent commit is detected as a conflict.
        """
        draft = Draft(self, base or self.current(), inputs)
        with _discard_on_error(draft.folder):
            report = write_fn(draft)
        tables = {
            name: {
                "schema": table.schema.jsonValue(),
                "segments": [asdict(segment) for segment in table.segments],
                "buckets": table.buckets,
            }
            for name, table in draft.tables.items()
        }
        commit = json.dumps(
            {"report": report, "inputs": draft.inputs, "tables": tables}, default=str
        )
        number = draft.base.number + 1
        try:
            self.files.create_text(self.commit_path(number), commit)
        except FileExistsError as error:
            draft.folder.discard()
            raise CommitConflictError(
                f"version {number} of {self.path} was published by another job"
            ) from error
        return self.version(number)

    def create(self, write_fn: Callable[[Draft], Report]) -> Version:
        """Publish the first version if the layer is empty; otherwise reuse the latest version."""
        current = self.current()
        return current.as_reused() if current.exists else self.publish(write_fn)

    def build(
        self,
        write_fn: Callable[[Draft], Report],
        inputs: Callable[[], Mapping[str, str]],
        rebuild: bool = False,
    ) -> Version:
        """Like ``publish``, but reuse the latest version if it was built from the same inputs.

        The first build calls ``inputs`` only after writing, when the fingerprints need no extra scan.
        """
        current = self.current()
        if current.exists and not rebuild and current.inputs == inputs():
            return current.as_reused()

        def write_and_record_inputs(draft: Draft) -> Report:
            report = write_fn(draft)
            draft.inputs.update(inputs())
            return report

        return self.publish(write_and_record_inputs)


@contextmanager
def _discard_on_error(folder: OwnedFolder) -> Iterator[None]:
    try:
        yield
    except Exception:
        folder.discard()
        raise


class Draft:
    """The uncommitted next version of a layer, not yet visible to readers."""

    def __init__(
        self, layer: Layer, base: Version, inputs: Mapping[str, str] | None = None
    ):
        self.layer = layer
        self.base = base
        self.inputs = dict(inputs or {})
        self.folder = OwnedFolder(layer.spark, layer.path, DATA_FOLDER)
        self.tables: dict[str, StoredTable] = {}

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> StoredTable:
        """Write a DataFrame as a table's full contents, computing its fingerprint in the same pass."""
        folder = f"{self.folder.name}/{name}{'-merged' if name in self.tables else ''}"
        observation = Observation()
        observed_df = df.observe(observation, *fingerprint_columns(df.schema))
        if buckets:
            buckets.write(observed_df, f"{self.layer.path}/{folder}")
        else:
            observed_df.write.partitionBy(*partition_by).parquet(
                f"{self.layer.path}/{folder}"
            )
        segment = Segment(folder, *Fingerprint.of(observation.get))
        self.tables[name] = StoredTable(
            self.layer, df.schema, (segment,), buckets.count if buckets else 0
        )
        return self.tables[name]

    def sieve(
        self, name: str, df: DataFrame, order: Sequence[str]
    ) -> tuple[StoredTable, DataFrame]:
        """Write valid and quarantined rows to separate partitions in one pass.

        A row is valid if its ``QUARANTINE`` struct is null. Returns the table of valid rows, with each
        file sorted by ``order``, and a DataFrame of the quarantined rows' struct fields.
        """
        folder = f"{self.folder.name}/{name}"
        schema = df.drop(QUARANTINE).schema
        observation = Observation()
        is_valid = col("passes")
        flagged_df = df.withColumn("passes", isnull(QUARANTINE)).sortWithinPartitions(
            is_valid, *order
        )
        observed_df = flagged_df.observe(
            observation, *fingerprint_columns(schema, where=is_valid)
        )
        observed_df.write.partitionBy("passes").parquet(f"{self.layer.path}/{folder}")
        segment = Segment(f"{folder}/passes=true", *Fingerprint.of(observation.get))
        table = self.tables[name] = StoredTable(self.layer, schema, (segment,))
        if not table.rows:
            df.drop(QUARANTINE).limit(0).write.parquet(*table.paths)
        written_df = self.layer.spark.read.schema(flagged_df.schema).parquet(
            f"{self.layer.path}/{folder}"
        )
        return table, written_df.filter(~is_valid).select(f"{QUARANTINE}.*")

    def keep(self, name: str) -> None:
        """Carry a table over from the base version without rewriting its files."""
        self.tables[name] = self.base.tables[name]

    def write_all(self, dataframes: Mapping[str, DataFrame]) -> dict[str, StoredTable]:
        """Write multiple tables in parallel."""
        writes = (partial(self.write, name, df) for name, df in dataframes.items())
        return dict(zip(dataframes, run_in_parallel(self.layer.spark, *writes)))

    def append(self, name: str, df: DataFrame) -> StoredTable:
        """Append rows to a table and return a table containing only the new segment."""
        existing = self.base.tables.get(name)
        if existing:
            existing.require_same_columns(df)
        appended = self.write(name, df)
        base_segments = existing.segments if existing else ()
        if len(base_segments) >= MAX_SEGMENTS:
            by_size = sorted(base_segments, key=lambda segment: segment.rows)
            to_compact = replace(existing, segments=tuple(by_size[: MAX_SEGMENTS // 2]))
            base_segments = (
                *by_size[MAX_SEGMENTS // 2 :],
                *self.write(name, to_compact.verified()).segments,
            )
        non_empty_segments = tuple(
            segment for segment in base_segments + appended.segments if segment.rows
        )
        self.tables[name] = replace(
            appended, segments=non_empty_segments or appended.segments
        )
        return appended

    def write_text(self, name: str, text: str) -> str:
        """Write a small text file alongside the tables and return its path relative to the layer."""
        self.layer.files.create_text(f"{self.folder.path}/{name}", text)
        return f"{self.folder.name}/{name}"


class Warehouse:
    """The root folder of all layers. A layer is either global or scoped to a single release."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def layer(self, name: str, run_id: str | None = None) -> Layer:
        run_folder = "" if run_id is None else f"/run-{quote(run_id, safe='')}"
        return Layer(self.spark, f"{self.root}/{name}{run_folder}")

    def latest_run_id(self, name: str) -> str:
        """Return the lexicographically greatest run ID for which the layer has been published."""
        folders = HadoopFileSystem(self.spark, self.root).names(f"{self.root}/{name}")
        run_ids = (
            unquote(folder.removeprefix("run-"))
            for folder in folders
            if folder.startswith("run-")
        )
        for run_id in sorted(run_ids, reverse=True):
            if self.layer(name, run_id).current().exists:
                return run_id
        raise MissingInputError(f"no release has been published to {self.root}/{name}")
