"""Tables with one row per key, stored using Spark's native bucketing.

A join on the key shuffles only the other side, so comparing or upserting a batch does not shuffle
the stored rows. Each version is a full snapshot that any Parquet reader can read directly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, nvl2, struct

from worksledger.sources.buckets import BucketSpec
from worksledger.sources.layers import Draft, StoredTable, Version

MAX_BUCKET_ROWS = 2_000_000
# Smaller tables still get one bucket per core, unless each bucket would have fewer rows than this.
MIN_BUCKET_ROWS = 25_000


@dataclass(frozen=True)
class KeyedTable:
    """A table defined by its name within a layer and its non-null primary key columns."""

    name: str
    keys: tuple[str, ...]

    def read(self, version: Version, against: int = 0) -> DataFrame:
        """Read the table as of a version.

        ``against`` is the row count of the other side of a join. Bucketing is ignored if the table has
        too few buckets for that many rows, since it would limit the join's parallelism.
        """
        table = version.tables[self.name]
        spark = table.layer.spark
        if table.buckets < self._buckets(spark, against).count:
            return table.read()
        return BucketSpec(table.buckets, self.keys).read(
            spark, *table.paths, table.schema
        )

    def read_or_empty(
        self, version: Version, like: DataFrame, against: int = 0
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame with the schema of ``like`` before the first upsert."""
        return (
            self.read(version, against)
            if self.name in version.tables
            else like.limit(0)
        )

    def rows_for(self, version: Version, incoming_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``incoming_df``, which must have the table's schema."""
        existing_df = self.read_or_empty(
            version, like=incoming_df, against=incoming_df.count()
        )
        return existing_df.join(
            incoming_df.select(*self.keys), list(self.keys), "left_semi"
        )

    def upsert(
        self, draft: Draft, updates_df: DataFrame, count: int | None = None
    ) -> int:
        """Upsert rows, which must be unique by key, and return their count. Pass ``count`` if already known."""
        count = updates_df.count() if count is None else count
        existing = draft.base.tables.get(self.name)
        if existing is None:
            self._write(draft, updates_df, count, arranged_in=0)
        elif count == 0:
            draft.keep(self.name)
        else:
            existing.require_same_columns(updates_df)
            self._write(
                draft,
                self._overlaid(self.read(draft.base, count), updates_df),
                existing.rows + count,
                existing.buckets,
            )
        return count

    def _overlaid(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        joined_df = existing_df.join(
            updates_df.select(*self.keys, struct("*").alias("new")),
            list(self.keys),
            "full",
        )
        new_row = col("new")
        return joined_df.select(
            *(
                nvl2(new_row, new_row[name], name).alias(name)
                for name in existing_df.columns
            )
        )

    def _write(
        self, draft: Draft, df: DataFrame, max_rows: int, arranged_in: int
    ) -> StoredTable:
        """Write with the current bucket count (``arranged_in``) if it is large enough; otherwise repartition."""
        required_spec = self._buckets(df.sparkSession, max_rows)
        if arranged_in >= required_spec.count:
            return draft.write(
                self.name, df, buckets=BucketSpec(arranged_in, self.keys)
            )
        return draft.write(
            self.name,
            df.repartition(required_spec.count, *self.keys),
            buckets=required_spec,
        )

    def _buckets(self, spark: SparkSession, num_rows: int) -> BucketSpec:
        """Choose a power-of-two bucket count, so a growing table is rebucketed only when it doubles in size."""
        min_buckets = max(
            num_rows // MAX_BUCKET_ROWS + 1,
            min(num_rows // MIN_BUCKET_ROWS, spark.sparkContext.defaultParallelism),
        )
        return BucketSpec(1 << (min_buckets - 1).bit_length(), self.keys)
