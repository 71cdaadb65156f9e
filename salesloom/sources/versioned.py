"""A versioned Parquet table with atomic commits that are idempotent by change name.

Overwriting Parquet in place loses rows if the job fails midway, and appending duplicates them on a
retry. Instead, each change writes its rows to a new folder under `data/` and then publishes a
small manifest, `commits/<version>.json`, that lists the active folders. A change is visible only
once its manifest is published, and only one concurrent writer can commit a given version.

The table never deletes files; `unused_folders` lists the folders that can be cleaned up.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Collection
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesloom.errors import SalesloomError
from salesloom.sources import storage

# Small folders are compacted when a commit leaves a partition with more folders than this.
MAX_FOLDERS = 8

# Maximum number of clustering column values to push down as an IN list.
MAX_PUSHDOWN_VALUES = 200

# Parquet skips pages using min/max statistics, so clustered tables use small pages.
_CLUSTERED_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _Commit(NamedTuple):
    version: int
    change: str | None
    folders: list[str]


class VersionedTable:
    """A table at `path`, optionally partitioned by a low-cardinality column such as yyyy-MM.

    If `cluster_by` names an integer column, every file is sorted by that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self.cluster_by = cluster_by
        self._layout = [column for column in (partition_by, cluster_by) if column]

    def has_applied(self, change: str) -> bool:
        """Return whether a change with this name has been committed."""
        marker = self._marker_path(change)
        return self._current().change == change or storage.exists(self.spark, marker)

    def is_empty(self) -> bool:
        """Return whether the table has no active data folders."""
        return not self._current().folders

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        return self._read(self._within(self._current().folders, partitions))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of `df`. They are date-based, so there are few."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def clusters_of(self, df: DataFrame) -> Column:
        """Build a pushdown predicate that skips most rows whose clustering value is not in `df`."""
        distinct_keys = df.select(self.cluster_by).dropna().distinct()
        values = [value for (value,) in distinct_keys.take(MAX_PUSHDOWN_VALUES + 1)]
        column = F.col(self.cluster_by)
        if len(values) <= MAX_PUSHDOWN_VALUES:
            in_list = ", ".join(f"{value}L" for value in values) or "NULL"
            return F.expr(f"{self.cluster_by} IN ({in_list})") | column.isNull()
        return (
            column.between(*distinct_keys.agg(F.min(column), F.max(column)).first())
            | column.isNull()
        )

    def append(self, df: DataFrame, change: str | None = None) -> None:
        """Append rows to the table."""
        self.replace(df, partitions=(), change=change)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        change: str | None = None,
    ) -> None:
        """Atomically drop the given partitions (all by default) and add the rows of `df`.

        `df` may be derived from this table. This is a no-op if `change` was already applied.
        """
        base = self._current()
        if not (change and self.has_applied(change)):
            self._commit(base, self._within(base.folders, partitions), df, change)
            self._merge_small_folders()

    def compact(self, partitions: Collection[str] | None = None) -> None:
        """Rewrite whole partitions into fewer files without changing the data."""
        base = self._current()
        self._rewrite(base, self._within(base.folders, partitions))

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted data folders. Delete them only while no job is running."""
        active_folders = set(self._current().folders)
        write_dirs = storage.list_matching_names(
            self.spark, f"{self.path}/data/write=*"
        )
        all_folders = (
            folder for name in write_dirs for folder in self._folders_of(f"data/{name}")
        )
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _merge_small_folders(self) -> None:
        """Compact folders, skipping any larger than all smaller ones combined to limit rewrites."""
        base = self._current()
        folders_by_partition = defaultdict(list)
        small_folders = []
        for folder in base.folders:
            folders_by_partition[
                self.partition_by and folder.rpartition("=")[2]
            ].append(folder)
        for folders in (
            group for group in folders_by_partition.values() if len(group) > MAX_FOLDERS
        ):
            sizes = {
                name: storage.get_file_count_and_size(
                    self.spark, f"{self.path}/{name}"
                )[1]
                for name in folders
            }
            while len(sizes) > 2 and 2 * max(sizes.values()) > sum(sizes.values()):
                del sizes[max(sizes, key=sizes.get)]
            small_folders += sizes
        if small_folders:
            self._rewrite(base, small_folders)

    def _rewrite(self, base: _Commit, folders: list[str]) -> None:
        df = self._read(folders)
        if self.cluster_by:
            repartitioned = df.repartitionByRange(
                *self._layout, F.xxhash64(*df.columns)
            )
        else:
            repartitioned = df.hint("rebalance", *self._layout)
        self._commit(base, folders, repartitioned, None)

    def _commit(
        self,
        base: _Commit,
        dropped_folders: list[str],
        df: DataFrame,
        change: str | None,
    ) -> None:
        folders = sorted(set(base.folders) - set(dropped_folders)) + self._write(df)
        # Only the latest manifest is read, so write a marker for its change before superseding it.
        if base.change:
            with suppress(FileExistsError):
                storage.publish_text(self.spark, self._marker_path(base.change), "")
        manifest = json.dumps({"change": change, "folders": folders}, indent=0)
        try:
            storage.publish_text(
                self.spark, self._manifest_path(base.version + 1), manifest
            )
        except FileExistsError as exc:
            raise SalesloomError(
                f"Another job changed {self.path}; run this one again."
            ) from exc

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df.select(*self.schema.names)

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"data/write=w{uuid.uuid4().hex}"
        typed = df.to(self.schema)
        path = f"{self.path}/{write_dir}"
        if self.cluster_by:
            writer = typed.sortWithinPartitions(*self._layout).write.options(
                **_CLUSTERED_PAGE_OPTIONS
            )
            writer.parquet(path, partitionBy=self.partition_by)
        else:
            with storage.without_sorting(df.sparkSession, self.partition_by):
                typed.write.parquet(path, partitionBy=self.partition_by)
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [write_dir]
        partitions = storage.list_matching_names(
            self.spark, f"{self.path}/{write_dir}/{self.partition_by}=*"
        )
        return [f"{write_dir}/{partition}" for partition in partitions]

    def _current(self) -> _Commit:
        """Find the latest commit by exponential search, which relies on contiguous versions."""
        version, step, doubling = 0, 1, True
        while step:
            found = storage.exists(self.spark, self._manifest_path(version + step))
            version = version + step * found
            doubling = doubling and found
            step = step * 2 if doubling else step // 2
        if not version:
            if storage.exists(self.spark, f"{self.path}/commits/*.*.json"):
                raise SalesloomError(
                    f"{self.path} has an older layout; load it anew elsewhere."
                )
            return _Commit(0, None, [])
        manifest = storage.read_text(self.spark, self._manifest_path(version))
        return _Commit(version, **json.loads(manifest))

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _marker_path(self, change: str) -> str:
        if not re.fullmatch(r"[\w-]+", change):
            raise ValueError(
                f"A change is named with letters, digits, '_' and '-': {change!r}"
            )
        return f"{self.path}/changes/{change}"

    @staticmethod
    def _within(folders: list[str], partitions: Collection[str] | None) -> list[str]:
        if partitions is None:
            return folders
        partition_values = {partition or _NULL_PARTITION for partition in partitions}
        return [
            folder
            for folder in folders
            if folder.rpartition("=")[2] in partition_values
        ]
