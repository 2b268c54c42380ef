"""Run NumPy code inside Spark tasks, on slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketmill.llm.relations import text_or_empty, unpack_row
from ticketmill.sources import paths
from ticketmill.workspace import generate_staging_path

# Spark sizes Arrow batches by row count, and ten thousand long documents would not fit in a Python worker's memory.
_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))

# The temporary arrays for this much text fit in the CPU cache.
SLICE_BYTES = 1 << 17

Batches = Iterator[pa.RecordBatch]
ColumnValues = Sequence[pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterator[ColumnValues]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields column values in `schema` order."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)
        # Python workers are reused, and any memory they retain counts against the executor.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def add_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], ColumnValues], schema: str
) -> DataFrame:
    """Add the columns that `func` computes from slices of `text`. No other column leaves the JVM."""
    _prepare_session(docs.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def compute(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts[row_slice]), arrow_schema)
            for row_slice in slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    compute_udf = F.arrow_udf(compute, struct).asNondeterministic()
    computed = docs.select(
        F.struct("*").alias("row"), compute_udf(text_or_empty()).alias("added")
    )
    return unpack_row(computed, {name: F.col("added")[name] for name in struct.names})


def slices(
    values: pa.Array, target_bytes: int = SLICE_BYTES, row_bytes: int = 64
) -> Iterator[slice]:
    """Split a string or binary array into slices of about `target_bytes`.

    Each row counts an additional `row_bytes` of overhead. Individual values are never split.
    """
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def slice_batches(
    batches: Batches, column: str, target_bytes: int = SLICE_BYTES, row_bytes: int = 64
) -> Batches:
    """Split batches so that each holds about `target_bytes` of `column`."""
    for batch in batches:
        for row_slice in slices(batch[column], target_bytes, row_bytes):
            yield batch[row_slice]


def distributed_bincount(
    df: DataFrame, get_bins: Callable[[Batches], Iterator[np.ndarray]], n_bins: int
) -> np.ndarray:
    """Count how often `get_bins` yields each bin index below `n_bins`, across all rows.

    Each task computes partial counts and Spark sums them, so at most `n_bins` rows leave a task or reach the driver.
    """

    def count_partition(batches: Batches) -> Iterator[ColumnValues]:
        counts = np.zeros(n_bins, np.int64)
        for bins in get_bins(batches):
            np.add.at(counts, bins, 1)
        nonzero_bins = np.flatnonzero(counts)
        yield nonzero_bins, counts[nonzero_bins]

    summed = (
        map_batches(df, count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(n_bins, np.int64)
    totals[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    return totals


def _to_record_batch(columns: ColumnValues, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_session(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*_BATCH_BYTES_CONF)
    _ship_package(spark.sparkContext)


@lru_cache(maxsize=1)
def _ship_package(sc: SparkContext) -> None:
    """Make this package importable on the executors via a zip archive in the shared staging directory."""
    spark = SparkSession.active()
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = paths.qualified(spark, generate_staging_path(spark, "code") + ".zip")
    paths.create_file_atomically(spark, path, buffer.getvalue())
    sc.addPyFile(path)
