"""Output tables stored as plain partitioned Parquet, with atomic copy-on-write updates.

    ledger/write=0000000001-<id>/bucket=0/part-*.parquet
    ledger/write=0000000001-<id>/bucket=1/part-*.parquet    superseded
    ledger/write=0000000002-<id>/bucket=1/part-*.parquet
    ledger/write=0000000002-<id>/_contents.json             lists the two active folders

An upsert is an anti-join and a union over the affected buckets. Spark writes these to a new folder,
which is committed by writing its manifest. A job that fails midway therefore leaves the table
unchanged, and a read is a single scan with no merge step. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from pennytrail.functions.relational import semi_or_anti_join, skew_aware_join
from pennytrail.schema import empty_table
from pennytrail.sources import files
from pennytrail.sources.scratch import materialize, scratch_scope

BUCKET_BYTES_SETTING = "spark.pennytrail.bucketBytes"
DEFAULT_BUCKET_BYTES = 128 << 20
MAX_BUCKETS = 1 << 16

# Below this fraction of the bucket size, shuffling a table is faster than sizing the join keys.
_SMALL_SIZE_RATIO = 1 / 64

_MANIFEST_FILE = "_contents.json"

# Folders written by this process, including partial writes. Only these are ever deleted.
_own_writes: dict[str, files.ExclusiveFolder] = {}


@dataclass(frozen=True)
class _Manifest:
    """The table snapshot committed by `write`. `folders` maps active folders to sizes in bytes."""

    write: str = ""
    folders: dict[str, int] = field(default_factory=dict)
    tags: dict[str, str] = field(default_factory=dict)
    schema: dict | None = None
    buckets: int = 1


class Store:
    """A table stored at `path`. Large tables with a `key` are bucketed by the first key column.

    A tag, `<name>.<value>`, identifies the batch or inputs that produced a write, which makes the
    write idempotent. The manifest records the latest value for each tag name.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the number of the latest committed write, or 0 if there is none."""
        return _parse_write_number(self._contents().write)

    def holds(self, *tags: str) -> bool:
        """Return whether all `tags` are committed, or False if none are given.

        A tag is committed if it equals the latest value for its name, or is numerically lower.
        """
        committed_tags = self._contents().tags

        def is_committed(name: str, value: str) -> bool:
            last = committed_tags.get(name, "never")
            return (
                int(value) <= int(last)
                if value.isdigit() and last.isdigit()
                else value == last
            )

        return bool(tags) and all(
            is_committed(*tag.partition(".")[::2]) for tag in tags
        )

    def folders(self) -> list[str]:
        """Return the paths of the table's active folders."""
        return [f"{self.path}/{name}" for name in self._contents().folders]

    def size(self) -> int:
        """Return the current table size in bytes."""
        return sum(self._contents().folders.values())

    def buckets_for(self, n_bytes: int | None) -> int:
        """Return the target bucket count for `n_bytes`, or for the current table size if None."""
        return self._fitting_buckets(self._contents(), n_bytes)

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Read the Parquet table, optionally semi-joined to `filter_df` on the first key column."""
        manifest = self._contents()
        if filter_df is None:
            return self._scan(manifest)
        keys = filter_df.select(self.key[0])
        df = self._scan(manifest, self._buckets_of(keys, manifest))
        return self._filtered(df, keys, "semi", manifest)

    def replace(
        self,
        df: DataFrame,
        *tags: str,
        partition_by: Sequence[str] = (),
        expected_bytes: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the result read back from storage.

        The bucket count is based on `expected_bytes`, defaulting to the current table size.
        """
        n_buckets = self.buckets_for(expected_bytes)
        writer = self._writer(df, n_buckets, partition_by)
        self._write(
            writer, _Manifest(schema=df.schema.jsonValue(), buckets=n_buckets), tags
        )
        return self.read()

    def replace_with(self, writer: DataFrameWriter, *tags: str) -> str:
        """Overwrite the table using a writer of any format, and return the new folder's path."""
        return self._write(writer, _Manifest(), tags)

    def append(self, df: DataFrame, *tags: str) -> None:
        """Append `df` to a table without a key, unless the tags are already committed."""
        if not self.holds(*tags):
            manifest = replace(self._contents(), schema=df.schema.jsonValue())
            self._write(self._writer(df, manifest.buckets), manifest, tags)

    def upsert(
        self, df: DataFrame, *tags: str, replacing: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key, unless the tags are already committed.

        If `replacing` is given, the stored rows that match it on the first key column are replaced
        instead. Every row of `df` must also match `replacing` on that column.
        """
        if self.holds(*tags):
            return
        if not (manifest := self._contents()).write:
            self.replace(df, *tags)
            return
        with scratch_scope(self.spark):
            if replacing is None:
                df = materialize(df, "changes")
            keys = (
                df.select(self.key)
                if replacing is None
                else replacing.select(self.key[0])
            )
            is_layout_current = self._fitting_buckets(manifest) == manifest.buckets
            affected_buckets = (
                self._buckets_of(keys, manifest) if is_layout_current else None
            )
            existing = self._scan(manifest, affected_buckets)
            unchanged = self._filtered(existing, keys, "anti", manifest)
            merged = unchanged.unionByName(df)
            if affected_buckets is None:
                self.replace(merged, *tags)
                return
            stale = {f"bucket={bucket}" for bucket in affected_buckets}
            active = {
                f: size
                for f, size in manifest.folders.items()
                if f.split("/")[1] not in stale
            }
            writer = self._writer(merged, manifest.buckets)
            self._write(writer, replace(manifest, folders=active), tags)

    def lay_out(self) -> None:
        """Rebucket the table if its bucket count does not fit its size, as an upsert would."""
        manifest = self._contents()
        if self._fitting_buckets(manifest) != manifest.buckets:
            self.replace(self.read())

    def superseded(self) -> list[str]:
        """List the folders, relative to `path`, that contain superseded or uncommitted data."""
        manifest, stale_folders = self._contents(), []
        active_writes = {
            manifest.write,
            *(folder.split("/")[0] for folder in manifest.folders),
        }
        for write in self._writes():
            if write not in active_writes:
                stale_folders.append(write)
            elif write not in manifest.folders:
                buckets = files.list_subfolders(self.spark, f"{self.path}/{write}")
                paths = (f"{write}/{bucket}" for bucket in buckets)
                stale_folders += [
                    path for path in paths if path not in manifest.folders
                ]
        return stale_folders

    def purge(self) -> None:
        """Delete `superseded` folders written by this process. May invalidate earlier reads."""
        for folder in self.superseded():
            write, *bucket = folder.split("/")
            if owned := _own_writes.get(
                files.resolve_uri(self.spark, f"{self.path}/{write}")
            ):
                owned.remove(*bucket)

    def read_all_files(self) -> DataFrame:
        """Read all files under `path`, including superseded ones and skipping corrupt ones."""
        reader = self.spark.read.schema(self.read().schema)
        return reader.options(
            recursiveFileLookup=True, ignoreCorruptFiles=True
        ).parquet(self.path)

    def _scan(
        self, manifest: _Manifest, bucket_ids: list[int] | None = None
    ) -> DataFrame:
        if not manifest.schema:
            raise FileNotFoundError(f"No Parquet table has been stored at {self.path}")
        schema = StructType.fromJson(manifest.schema)
        if not manifest.folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{name}" for name in manifest.folders))
        if bucket_ids is not None:
            df = df.where(f"bucket IN ({', '.join(map(str, bucket_ids)) or 'NULL'})")
        return df.select(*(f"`{name}`" for name in schema.names))

    def _filtered(
        self, df: DataFrame, keys: DataFrame, how: str, manifest: _Manifest
    ) -> DataFrame:
        """Filter `df` with a `semi` or `anti` join against `keys`."""
        if sum(manifest.folders.values()) < _SMALL_SIZE_RATIO * self._bucket_bytes():
            return skew_aware_join(df, keys.distinct(), keys.columns, how)
        return semi_or_anti_join(df, keys, how)

    def _bucket_bytes(self) -> int:
        return int(self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))

    def _bucket(self, count: int) -> Column:
        return pmod(xxhash64(col(self.key[0]).cast("string")), lit(count)).alias(
            "bucket"
        )

    def _buckets_of(self, df: DataFrame, manifest: _Manifest) -> list[int] | None:
        """Return the bucket ids that the rows of `df` hash to, or None for an unbucketed table."""
        if manifest.buckets == 1:
            return None
        return [
            row[0]
            for row in df.select(self._bucket(manifest.buckets)).distinct().collect()
        ]

    def _fitting_buckets(self, manifest: _Manifest, n_bytes: int | None = None) -> int:
        """Return the bucket count for this size, keeping the current one until it is off by 3x."""
        n_bytes = sum(manifest.folders.values()) if n_bytes is None else n_bytes
        target_buckets = min(
            math.ceil(n_bytes / self._bucket_bytes()) or 1, MAX_BUCKETS
        )
        is_within_tolerance = (
            manifest.buckets / 3 < target_buckets < manifest.buckets * 3
        )
        return (
            1
            if not self.key
            else manifest.buckets if is_within_tolerance else target_buckets
        )

    def _writer(
        self, df: DataFrame, n_buckets: int, partition_by: Sequence[str] = ()
    ) -> DataFrameWriter:
        if n_buckets > 1:
            # Rebalance so that a bucket skewed by a large account is split across tasks.
            df = df.select("*", self._bucket(n_buckets)).hint("rebalance", "bucket")
            df = df.sortWithinPartitions("bucket", self.key[0])
            partition_by = ["bucket"]
        return df.write.format("parquet").partitionBy(*partition_by)

    def _write(
        self, writer: DataFrameWriter, base: _Manifest, tags: Sequence[str]
    ) -> str:
        """Write to a new folder, then commit a manifest that adds it to the folders in `base`."""
        version = 1 + max(map(_parse_write_number, self._writes()), default=0)
        write = f"write={version:010d}-{uuid.uuid4().hex[:8]}"
        folder = files.ExclusiveFolder(self.spark, f"{self.path}/{write}")
        try:
            writer.save(folder.path)
            paths = [write]
            if base.buckets > 1:
                paths = [
                    f"{write}/{name}"
                    for name in files.list_subfolders(self.spark, folder.path)
                ]
            sizes = {
                path: files.size(self.spark, f"{self.path}/{path}") for path in paths
            }
            merged_tags = self._contents().tags | dict(
                tag.partition(".")[::2] for tag in tags
            )
            manifest = replace(
                base, write=write, folders=base.folders | sizes, tags=merged_tags
            )
            folder.write_text(_MANIFEST_FILE, json.dumps(asdict(manifest)))
        finally:
            _own_writes[files.resolve_uri(self.spark, folder.path)] = folder
        return folder.path

    def _writes(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("write=")
        ]

    def _contents(self) -> _Manifest:
        for write in reversed(self._writes()):
            if files.exists(
                self.spark, path := f"{self.path}/{write}/{_MANIFEST_FILE}"
            ):
                return _read_manifest(self.spark, path)
        return _Manifest()


@lru_cache(maxsize=64)
def _read_manifest(spark: SparkSession, path: str) -> _Manifest:
    """Read a manifest. Safe to cache because manifests are immutable and paths are never reused."""
    return _Manifest(**json.loads(files.read_text(spark, path)))


def _parse_write_number(write: str) -> int:
    return int(write.removeprefix("write=").partition("-")[0] or 0)
