"""Spark session configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Always applied, because results or their layout depend on these settings.
REQUIRED_CONF = {
    # Ticket timestamps have no time zone and are implicitly UTC, as are all days, hours and months in the reports.
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Without ICU, title-casing maps an initial letter to a single letter and is several times faster on ASCII.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A notification with duplicate keys is still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Partitioned writes and regular joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Applied unless already set on the session.
TUNING_CONF = {
    # Ticket text compresses so well that even a few megabytes of Parquet are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Files are about a third smaller than with the default codec, with the same write time.
    "spark.sql.parquet.compression.codec": "zstd",
    # The JVM does not JIT-compile methods above this size, and projections over all ticket columns can exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Static settings that can only be set when the session is created.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid recompiling generated code in jobs that repeat the same steps per batch or iteration.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply `REQUIRED_CONF` and `TUNING_CONF` to an existing session and return it."""
    tuning = TUNING_CONF | {
        "spark.sql.shuffle.partitions": str(_choose_shuffle_partitions(spark))
    }
    unset = {
        key: value for key, value in tuning.items() if spark.conf.get(key, None) is None
    }
    for key, value in (REQUIRED_CONF | unset).items():
        spark.conf.set(key, value)
    return spark


def _choose_shuffle_partitions(spark: SparkSession) -> int:
    """Choose a shuffle partition count based on the available cores.

    Spark's default of 200 underutilizes a large cluster and creates 200 state stores for a local stream.
    """
    context = spark.sparkContext
    cores = context.defaultParallelism
    return cores if context.master.startswith("local") else max(200, 2 * cores)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, `spark-submit` supplies it."""
    builder = SparkSession.builder.appName("ticketmill").config(
        map={**_STARTUP_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
