"""Versioned Parquet tables with atomic commits.

Overwriting a directory deletes the old rows before the new ones exist. Instead, every write goes to a
new directory under `data/`, followed by a small numbered commit file under `commits/` that lists the
table's directories. Readers use the latest commit, so they never see a failed or in-progress write. A
table supports one writer at a time. Earlier versions stay readable until `clean` expires them.

Each task writes one file per table partition it holds, so rebalance unclustered rows with `group_for_folders`.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketmill.operators.joins import join_lookup
from ticketmill.schema import no_rows
from ticketmill.sources import paths
from ticketmill.sources.partition_folders import (
    PLACEHOLDER_PREFIX,
    stored_schema,
    encode_partition_values,
    decode_partition_values,
)
from ticketmill.sources.sinks import group_for_folders
from ticketmill.workspace import StagedDataset

# A table with more change sets than this is compacted to keep reads fast.
MOST_CHANGE_SETS = 30

# Metadata columns of a keyed table: the table version at write time, and a key hash by which each file is sorted.
VERSION, _BUCKET = "_version", "_bucket"
_NUM_BUCKETS = 4096

# Readers skip Parquet pages that hold none of the requested buckets, so pages are kept small.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}

# A filter on more buckets than this would skip almost no pages.
_MAX_FILTER_BUCKETS = 256

# Data directories that this process has started writing. It never deletes any others.
_own_folders: set[str] = set()


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table.

    Attributes:
        schema: The table's schema, as JSON.
        folders: Maps each data directory to its active partitions, or to None if all its rows are active.
        partition_by: The partition column, if any.
        label: Identifies the input of this version, so that a restarted job can detect completed work.
        keys: The upsert key columns, if any. Rows in later directories replace earlier rows with the same key.
    """

    version: int
    schema: dict
    folders: dict[str, list[str] | None]
    partition_by: str | None = None
    label: str | None = None
    keys: list[str] | None = None


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table stored at `path`. If `keep_versions` is set, `clean` runs after every commit."""

    spark: SparkSession
    path: str
    keep_versions: int | None = None

    def head(self) -> Commit | None:
        """Return the latest commit, or None if the table was never written.

        Uses exponential search because a live table has too many commits to list.
        """
        upper_bound = 1
        while not self._lacks_commit(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=self._lacks_commit,
            )
            - 1
        )
        return self._read_commit(latest_version) if latest_version else None

    def exists(self) -> bool:
        return not self._lacks_commit(1)

    def has_label(self, label: str) -> bool:
        """Return whether the latest commit has the given label."""
        head = self.head()
        return head is not None and head.label == label

    def locations(self) -> list[str]:
        """Return the data directories of the latest commit."""
        return [self._location(data_dir) for data_dir in self._existing_head().folders]

    def partitions(self) -> dict[str, list[str] | None]:
        """Map each data directory of the latest commit to its active partitions; None means all."""
        return {
            self._location(data_dir): partitions
            for data_dir, partitions in self._existing_head().folders.items()
        }

    def versions(self) -> range:
        """Return the range of unexpired versions."""
        head = self.head()
        expiry_markers = paths.list_names(self.spark, paths.join(self.path, "expired"))
        last_expired = max(
            (int(name) for name in expiry_markers if name.isdigit()), default=0
        )
        return range(last_expired + 1, head.version + 1 if head else 1)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """Return the data and partition directories that no retained version references, including failed writes.

        An in-progress write also looks unreferenced, so call this only while no job is writing. Commit files must
        never be deleted.
        """
        commits = [
            self._read_commit(version) for version in self.versions()[-keep_versions:]
        ]
        unused_paths = []
        for data_dir in paths.list_names(self.spark, paths.join(self.path, "data")):
            location, references = self._location(data_dir), [
                c.folders[data_dir] for c in commits if data_dir in c.folders
            ]
            if not references:
                unused_paths.append(location)
            elif None not in references:
                partition_dirs = self._partitions_in(data_dir).items()
                unused_paths += [
                    paths.join(location, name)
                    for value, name in partition_dirs
                    if not any(value in partitions for partitions in references)
                ]
        return unused_paths

    def clean(self, keep_versions: int = 1) -> list[str]:
        """Expire all but the latest `keep_versions` versions and delete `unused_folders`. Safe to interrupt and rerun.

        Only directories written by this process are deleted, so a mistyped path can't destroy unrelated data.

        Returns:
            The unused directories from earlier runs. They are no longer read and can be deleted by their owner.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        if versions_to_expire := self.versions()[:-keep_versions]:
            paths.create_text(
                self.spark,
                paths.join(self.path, "expired", f"{versions_to_expire[-1]:010d}"),
                "",
            )
        skipped_paths = []
        for unused_path in self.unused_folders(keep_versions):
            if _own_folders.isdisjoint([unused_path, unused_path.rpartition("/")[0]]):
                skipped_paths.append(unused_path)
            else:
                fs, hadoop_path = paths.get_fs_and_path(self.spark, unused_path)
                fs.delete(hadoop_path, True)
                _own_folders.discard(unused_path)
        return skipped_paths

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version of the table, by default the latest. Later commits don't affect the returned DataFrame."""
        if version is not None and version not in self.versions():
            raise FileNotFoundError(
                f"{self.path} has no version {version}, or it has expired"
            )
        commit = (
            self._existing_head() if version is None else self._read_commit(version)
        )
        schema = StructType.fromJson(commit.schema)
        if not commit.folders:
            return no_rows(self.spark, schema)
        if commit.keys and len(commit.folders) > 1:
            return _get_latest_changes(self._change_sets(commit), commit.keys)
        if commit.partition_by is None:
            locations = map(self._location, commit.folders)
            return self.spark.read.schema(schema).parquet(
                *locations, recursiveFileLookup=True
            )
        partition_cols, dfs = [commit.partition_by], []
        for data_dir, partitions in commit.folders.items():
            df = self.spark.read.schema(stored_schema(schema, partition_cols)).parquet(
                self._location(data_dir)
            )
            if partitions is not None:
                df = df.where(F.col(commit.partition_by).isin(partitions))
            if any(
                value.startswith(PLACEHOLDER_PREFIX)
                for value in partitions or self._partitions_in(data_dir)
            ):
                df = decode_partition_values(df, partition_cols)
            dfs.append(df.to(schema))
        return reduce(DataFrame.union, dfs)

    def read_keys(self, keys: StagedDataset) -> DataFrame:
        """Return the latest rows upserted by `supersede` for the distinct `keys`. Small lookups skip most pages."""
        head = self._existing_head()
        key_cols = keys.rows.columns
        changes = self._change_sets(head)
        buckets = [
            bucket
            for (bucket,) in keys.rows.select(_bucket(key_cols)).distinct().collect()
        ]
        if head.keys == key_cols and len(buckets) <= _MAX_FILTER_BUCKETS:
            changes = changes.where(F.col(_BUCKET).isin(buckets))
        return _get_latest_changes(
            join_lookup(changes, keys, key_cols, "left_semi").select(*changes.columns),
            key_cols,
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        label: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the new snapshot.

        `check` receives the written rows before they are visible to readers, and can abort the commit by raising.
        """
        head = self.head()
        data_dir = self._write(rows, partition_by)
        if check:
            check(self.spark.read.schema(rows.schema).parquet(self._location(data_dir)))
        self._commit(head, rows.schema, {data_dir: None}, partition_by, label)
        return self.read()

    def append(self, rows: DataFrame, separate_by: Column | None = None) -> None:
        """Append rows to an unpartitioned table, in separate files for each value of `separate_by`."""
        head = self.head()
        if head and (head.partition_by or head.keys):
            raise ValueError(
                f"{self.path} has partitions or keys; use replace_partitions or supersede"
            )
        if separate_by is None:
            data_dir = self._write(rows, None)
        else:
            rebalanced = group_for_folders(
                rows.withColumn("file_group", separate_by), ["file_group"]
            )
            data_dir = self._write(rebalanced, "file_group")
        self._commit(
            head, rows.schema, {**(head.folders if head else {}), data_dir: None}
        )

    def supersede(
        self, rows: DataFrame, key_cols: list[str], label: str | None = None
    ) -> None:
        """Upsert rows into an unpartitioned table, replacing all existing rows with the same keys.

        Uses merge-on-read: readers select the latest rows per key, and files are only rewritten during compaction
        (see `MOST_CHANGE_SETS`).
        """
        head = self.head()
        existing_dirs = head.folders if head else {}
        self._commit(
            head,
            rows.schema,
            {**existing_dirs, self._write_changes(rows, key_cols, head): None},
            None,
            label,
            key_cols,
        )
        if len(existing_dirs) > MOST_CHANGE_SETS:
            head = self.head()
            self._commit(
                head,
                rows.schema,
                {self._write_changes(self.read(), key_cols, head): None},
                None,
                label,
                key_cols,
            )

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], label: str | None = None
    ) -> None:
        """Overwrite the given partitions with `rows`, leaving the files of all other partitions untouched.

        A listed partition with no rows is dropped. Partition values must not need escaping (months, for example).
        """
        head = self._existing_head()
        partitions_by_dir = {}
        for data_dir, active_partitions in head.folders.items():
            active_partitions = (
                self._partitions_in(data_dir)
                if active_partitions is None
                else active_partitions
            )
            partitions_by_dir[data_dir] = sorted(
                set(active_partitions) - set(partitions)
            )
        new_dir = self._write(rows, head.partition_by)
        partitions_by_dir[new_dir] = list(self._partitions_in(new_dir))
        unexpected_partitions = set(partitions_by_dir[new_dir]) - set(partitions)
        if unexpected_partitions:
            raise ValueError(
                f"rows belong to partitions that aren't being replaced: {sorted(unexpected_partitions)}"
            )
        active_dirs = {
            data_dir: active_partitions
            for data_dir, active_partitions in partitions_by_dir.items()
            if active_partitions
        }
        self._commit(head, rows.schema, active_dirs, head.partition_by, label)

    def _existing_head(self) -> Commit:
        head = self.head()
        if head is None:
            raise FileNotFoundError(f"no snapshot has been committed at {self.path}")
        return head

    def _commit_path(self, version: int) -> str:
        return paths.join(self.path, "commits", f"{version:010d}.json")

    def _lacks_commit(self, version: int) -> bool:
        return not paths.exists(self.spark, self._commit_path(version))

    def _location(self, data_dir: str) -> str:
        return paths.join(self.path, "data", data_dir)

    def _read_commit(self, version: int) -> Commit:
        return Commit(
            **json.loads(paths.read_text(self.spark, self._commit_path(version)))
        )

    def _partitions_in(self, data_dir: str) -> dict[str, str]:
        """Map each partition value in a data directory to its subdirectory name."""
        names = paths.list_names(self.spark, self._location(data_dir))
        return {name.partition("=")[2]: name for name in names if "=" in name}

    def _change_sets(self, commit: Commit) -> DataFrame:
        schema = (
            StructType.fromJson(commit.schema)
            .add(VERSION, "integer")
            .add(_BUCKET, "integer")
        )
        return self.spark.read.schema(schema).parquet(
            *map(self._location, commit.folders)
        )

    def _write_changes(
        self, rows: DataFrame, key_cols: list[str], head: Commit | None
    ) -> str:
        changes = rows.withColumns(
            {VERSION: F.lit(head.version if head else 0), _BUCKET: _bucket(key_cols)}
        )
        return self._write(
            changes.sortWithinPartitions(_BUCKET), None, **_SMALL_PAGE_OPTIONS
        )

    def _write(self, rows: DataFrame, partition_by: str | None, **options) -> str:
        data_dir = uuid.uuid4().hex
        _own_folders.add(self._location(data_dir))
        encoded = (
            encode_partition_values(rows, [partition_by]) if partition_by else rows
        )
        encoded.write.options(**options).parquet(
            self._location(data_dir), partitionBy=partition_by
        )
        return data_dir

    def _commit(
        self,
        previous: Commit | None,
        schema: StructType,
        folders: dict[str, list[str] | None],
        partition_by: str | None = None,
        label: str | None = None,
        key_cols: list[str] | None = None,
    ) -> None:
        """Commit the version after `previous`. Fails if a concurrent writer has already committed that version."""
        version = previous.version + 1 if previous else 1
        commit = Commit(
            version,
            schema.toNullable().jsonValue(),
            folders,
            partition_by,
            label,
            key_cols,
        )
        paths.create_text(
            self.spark, self._commit_path(version), json.dumps(asdict(commit))
        )
        if self.keep_versions:
            self.clean(self.keep_versions)


def _bucket(key_cols: list[str]) -> Column:
    return F.pmod(F.xxhash64(*key_cols), _NUM_BUCKETS).cast("int")


def _get_latest_changes(change_sets: DataFrame, key_cols: list[str]) -> DataFrame:
    rank = F.rank().over(Window.partitionBy(*key_cols).orderBy(F.desc(VERSION)))
    return (
        change_sets.withColumn(VERSION, rank)
        .where(F.col(VERSION) == 1)
        .drop(VERSION, _BUCKET)
    )
