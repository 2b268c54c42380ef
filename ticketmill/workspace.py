"""Staging of intermediate results in the cluster's shared directory.

Intermediate results are written as Parquet under `spark.checkpoint.dir`. Unlike cached blocks, they
survive executor loss and give downstream steps accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ticketmill.session import settings_applied
from ticketmill.sources import paths

# Files up to this multiple of a memory limit are worth measuring, as a projection or filter of them may still fit.
_MEASUREMENT_THRESHOLD = 8

# Shuffle files are not needed after staging, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Hadoop (FileSystem, Path) pairs for the directories staged in the innermost `releasing_stages` block.
_pending_cleanup: ContextVar[list | None] = ContextVar("to_release", default=None)


@dataclass(frozen=True)
class StagedDataset:
    """A DataFrame materialized in `folder` for cheap reuse. Its row count and size are computed lazily."""

    rows: DataFrame
    folder: str

    @cached_property
    def count(self) -> int:
        return self.rows.count()

    def fits(self, max_bytes: int) -> bool:
        """Return whether the rows are known to fit in `max_bytes` of memory, rejecting large datasets without a scan."""
        return (
            self._file_bytes <= _MEASUREMENT_THRESHOLD * max_bytes
            and self._memory_bytes <= max_bytes
        )

    def select(self, *columns: Column | str) -> Self:
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column | str) -> Self:
        return replace(self, rows=self.rows.where(condition))

    @cached_property
    def _file_bytes(self) -> int:
        return paths.total_bytes(self.rows.sparkSession, self.folder)

    @cached_property
    def _memory_bytes(self) -> int:
        """Estimated uncompressed size of the rows, for which compressed file size is a poor proxy."""
        row_size_sql = " + ".join(
            _build_size_sql(f"`{field.name}`", field.dataType)
            for field in self.rows.schema
        )
        return self.rows.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without the setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ticketmill-"))
    return context.getCheckpointDir()


def generate_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return paths.join(
        get_shared_folder(spark), "ticketmill", f"{prefix}-{uuid.uuid4().hex}"
    )


def stage(df: DataFrame) -> StagedDataset:
    """Materialize `df` and truncate its lineage.

    The files are deleted when the enclosing `releasing_stages` block exits, or on application exit if there is none.
    """
    return stage_result(df.sparkSession, lambda: df)


def stage_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> StagedDataset:
    """Stage the result of `compute`, then delete any intermediate datasets it staged."""
    staging_path = generate_staging_path(spark, "stage")
    file_system, hadoop_path = paths.get_fs_and_path(spark, staging_path)
    if (outer_staged_paths := _pending_cleanup.get()) is not None:
        outer_staged_paths.append((file_system, hadoop_path))
    with releasing_stages():
        df = compute()
        with settings_applied(spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(staging_path)
    file_system.deleteOnExit(hadoop_path)
    return StagedDataset(
        spark.read.schema(df.schema).parquet(staging_path), staging_path
    )


@contextmanager
def releasing_stages() -> Iterator[None]:
    """Delete the directories staged inside the block on exit, so they don't accumulate in long-running jobs."""
    staged_paths = []
    token = _pending_cleanup.set(staged_paths)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for file_system, hadoop_path in staged_paths:
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


def _build_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL to estimate a value's size, counting 8 bytes per fixed-width field, offset and null mask."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _build_size_sql(f"{value_sql}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_size_sql = _build_size_sql("item", data_type.elementType)
        return f"24 + coalesce(aggregate({value_sql}, 0L, (total, item) -> total + {item_size_sql}), 0)"
    return "8"
