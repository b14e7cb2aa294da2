"""A persistent table keyed by date and security, with upsert support."""

import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from panelrank.columns import CODE, DATE, KEY
from panelrank.operators.bars import union_all
from panelrank.operators.groups import deduplicate_by_key
from panelrank.session import create_local_dataframe
from panelrank.sizes import fits_broadcast_threshold
from panelrank.storage import OwnedTables, list_partition_values, list_committed_tables

_BUCKET = "code_bucket"
# Revision types: a snapshot replaces the whole table, a fold (compaction) replaces the buckets it
# contains, and changes replace only the rows with matching keys.
_SNAPSHOT = "snapshot"
_FOLD = "fold"
_CHANGES = "changes"
# Securities are hashed into at most this many changed-date ranges, to bound the broadcast size.
_SPANS = 1 << 20


class _BucketRevisions(NamedTuple):
    """A bucket's base revision, if any, and the change revisions written after it."""

    base: str | None = None
    changes: tuple[str, ...] = ()


class BarTable:
    """A merge-on-read table with one Parquet folder per revision, bucketed by security.

    A stock split restates one security on every date, so overwriting date partitions would rewrite
    the whole table. Instead, an upsert writes only its own rows, which are merged with older rows
    on read. A bucket is compacted into one folder after ``max_changes`` upserts to keep reads
    cheap. Files are immutable and uncommitted folders are ignored, so a job can be interrupted at
    any point and rerun. Concurrent writers are not supported.

    A revision is deleted once none of the last ``kept_versions`` table versions references it, but
    only by the instance that wrote it. :meth:`superseded` lists those left by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        buckets: int = 8,
        max_changes: int = 8,
        kept_versions: int = 4,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._max_changes = max_changes
        self._kept_versions = max(kept_versions, 2)
        self._own = OwnedTables(spark, folder)
        revisions = list_committed_tables(spark, folder)
        self._buckets = int(revisions[-1].split("-")[2]) if revisions else buckets

    def exists(self) -> bool:
        """Return whether the table has any committed revisions."""
        return bool(list_committed_tables(self._spark, self._folder))

    def read(self, securities_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, or only those for ``securities_df``, pruning the other buckets.

        Later writes do not affect the returned DataFrame as long as its version is retained.
        """
        if not self.exists():
            raise FileNotFoundError(f"no table is stored in {self._folder}")
        if securities_df is None:
            return self._read(range(self._buckets))
        bucket_ids = [
            row[0] for row in securities_df.select(self._bucket()).distinct().collect()
        ]
        return self._read(bucket_ids).join(securities_df, CODE, "left_semi")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(df, _SNAPSHOT)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert rows with new keys, update rows with existing keys and return the written rows."""
        written_df = self._write(df, _CHANGES if self.exists() else _SNAPSHOT)
        current_version = self._versions()[-1]
        buckets_to_compact = [
            n
            for n, bucket in current_version.items()
            if len(bucket.changes) >= self._max_changes
        ]
        if buckets_to_compact:
            self._write(self._read(buckets_to_compact), _FOLD)
        return written_df

    def superseded(self) -> list[str]:
        """Return the names of the revision folders that no retained version references."""
        retained_buckets = [
            bucket
            for v in self._versions()[-self._kept_versions :]
            for bucket in v.values()
        ]
        referenced = {
            name
            for bucket in retained_buckets
            for name in (bucket.base, *bucket.changes)
        }
        revisions = list_committed_tables(self._spark, self._folder)
        # Retain the latest snapshot even if it is empty, because it masks all earlier revisions.
        referenced.update([name for name in revisions if name.endswith(_SNAPSHOT)][-1:])
        return [
            name for name in revisions[: -self._kept_versions] if name not in referenced
        ]

    def _bucket(self) -> Column:
        # Match Spark's shuffle hash, so data partitioned by security touches few buckets per task.
        return pmod(F.hash(CODE), lit(self._buckets))

    def _versions(self) -> list[dict[int, _BucketRevisions]]:
        """Return the state of the buckets as of each revision, oldest first."""
        buckets_by_revision = list_partition_values(self._spark, self._folder, _BUCKET)
        versions: list[dict[int, _BucketRevisions]] = [{}]
        for name in list_committed_tables(self._spark, self._folder):
            buckets = {} if name.endswith(_SNAPSHOT) else dict(versions[-1])
            for n in map(int, buckets_by_revision[name]):
                base, changes = buckets.get(n, _BucketRevisions())
                is_change = name.endswith(_CHANGES)
                buckets[n] = (
                    _BucketRevisions(base, (*changes, name))
                    if is_change
                    else _BucketRevisions(name)
                )
            versions.append(buckets)
        return versions

    def _read(self, bucket_ids: Collection[int]) -> DataFrame:
        buckets = {
            n: bucket for n, bucket in self._versions()[-1].items() if n in bucket_ids
        }
        base_df = self._scan(
            [(bucket.base, n) for n, bucket in buckets.items() if bucket.base]
        )
        revisions = sorted(
            {name for bucket in buckets.values() for name in bucket.changes}
        )
        change_dfs = [
            self._scan(
                [(name, n) for n, bucket in buckets.items() if name in bucket.changes]
            )
            for name in revisions
        ]
        if not change_dfs:
            return base_df
        updates_df = (
            _get_latest_per_key(change_dfs) if len(change_dfs) > 1 else change_dfs[0]
        )
        return updates_df.unionByName(_get_unchanged_rows(base_df, updates_df))

    def _scan(self, partitions: list[tuple[str, int]]) -> DataFrame:
        if not partitions:
            return create_local_dataframe(self._spark, [], self._schema)
        paths = [f"{self._folder}/{name}/{_BUCKET}={n}" for name, n in partitions]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, revision_type: str) -> DataFrame:
        revisions = list_committed_tables(self._spark, self._folder)
        revision_number = int(revisions[-1].split("-")[0]) + 1 if revisions else 0
        name = f"{revision_number:08d}-{uuid.uuid4().hex[:8]}-{self._buckets}-{revision_type}"
        written_df = self._own.write(
            df.withColumn(_BUCKET, self._bucket()), name, _BUCKET
        )
        for expired_revision in self.superseded():
            self._own.discard(expired_revision)
        return written_df.drop(_BUCKET)


def _get_unchanged_rows(base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the rows of ``base_df`` whose key is not in ``updates_df``.

    If the updates are too large to broadcast, a plain anti join would shuffle and sort the whole
    table. Instead, only rows within their security's changed-date range go through the anti join.
    """
    if fits_broadcast_threshold(updates_df):
        return base_df.join(updates_df, [*KEY], "left_anti")
    range_key = pmod(xxhash64(CODE), lit(_SPANS)).alias("_span")
    ranges_df = updates_df.groupBy(range_key).agg(
        F.min(DATE).alias("_first"), F.max(DATE).alias("_last")
    )
    joined_df = base_df.select("*", range_key).join(
        broadcast(ranges_df), "_span", "left"
    )
    is_in_range = expr(f"({DATE} >= _first AND {DATE} <= _last) IS TRUE")
    in_range_df, out_of_range_df = (
        joined_df.filter(cond).select(*base_df.columns)
        for cond in (is_in_range, ~is_in_range)
    )
    return in_range_df.join(updates_df, [*KEY], "left_anti").unionByName(
        out_of_range_df
    )


def _get_latest_per_key(change_dfs: list[DataFrame]) -> DataFrame:
    dfs_with_age = (
        df.selectExpr("*", f"{age} AS _age")
        for age, df in enumerate(reversed(change_dfs))
    )
    return deduplicate_by_key(union_all(dfs_with_age), KEY, "_age").drop("_age")
