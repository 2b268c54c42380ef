"""Data skew detection: find hot keys that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config: the minimum row count for a key to be considered hot.
HOT_KEY_ROWS_CONF = "spark.ticketmill.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 10_000

# Keys smaller than this fraction of an average shuffle partition are never split, regardless of row count.
_HOT_KEY_PARTITION_FRACTION = 0.25

# Cap on the number of hot keys. Any key ranked lower holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000

# Expected sample count for a key at the threshold, enough to estimate its size to within about 10%.
_SAMPLES_PER_HOT_KEY = 100


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on `keys` that matches hot keys, which may be null, or None if there are none.

    Detection is sample-based and only affects how work is partitioned, never the result.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    min_samples = min(threshold, _SAMPLES_PER_HOT_KEY)
    key_hash = F.xxhash64(*keys)
    sample_counts = (
        df.select(key_hash.alias("key"))
        .sample(min_samples / threshold, seed=0)
        .rollup("key")
        .count()
    )
    counts = dict(
        sample_counts.where(F.col("count") >= min_samples)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS + 1)
        .collect()
    )
    samples_per_partition = counts.pop(None, 0) / get_shuffle_partitions(
        df.sparkSession
    )
    hot_keys = [
        key
        for key, count in counts.items()
        if count >= _HOT_KEY_PARTITION_FRACTION * samples_per_partition
    ]
    return key_hash.isin(hot_keys) if hot_keys else None
