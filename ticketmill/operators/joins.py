"""Many-to-one joins that tolerate skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.operators.skew import detect_hot_keys, get_shuffle_partitions
from ticketmill.workspace import StagedDataset, stage

# Maximum Bloom filter size in 64-bit words. Beyond it, more keys only raise the false positive rate.
_BLOOM_FILTER_WORDS = 1 << 19


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | StagedDataset,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup`, handling key skew. `lookup` must have at most one row per key.

    The lookup is staged first to measure its size. If it fits the session's broadcast threshold, it is broadcast
    and `df` is not shuffled. Otherwise both sides are shuffled, and the hot keys of `df` are salted.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
    """
    staged = lookup if isinstance(lookup, StagedDataset) else stage(lookup)
    if can_broadcast(staged):
        return df.join(F.broadcast(staged.rows), list(keys), how)
    return salted_join(df, staged.rows, keys, how)


def with_may_match(
    df: DataFrame, other: StagedDataset, keys: Sequence[str]
) -> DataFrame:
    """Add `may_match`, which is true for every row whose key is in `other`, plus a few false positives.

    Only a Bloom filter of bounded size is broadcast, so `df` is not shuffled.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 12) % min(
        other.count // 4 + 1, _BLOOM_FILTER_WORDS
    )
    one = F.lit(1).cast("long")
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, n).bitwiseAND(63).cast("int")
        )
        for n in (0, 6)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom = other.rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
    return joined.withColumn(
        "may_match", F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")


def can_broadcast(staged: StagedDataset) -> bool:
    return staged.fits(broadcast_limit(staged.rows.sparkSession))


def broadcast_limit(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasting is switched off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def salted_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join by salting the hot keys of `df` and replicating the matching rows of `other` for every salt value.

    The salt is derived from the input partition ID. It can separate exact duplicates and, unlike a random
    salt, is stable across task retries. The merge hint prevents Spark from broadcasting a side
    that is only small when compressed.
    """
    is_hot = detect_hot_keys(df, keys)
    if is_hot is None:
        return df.join(other.hint("merge"), list(keys), how)
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.spark_partition_id(), num_salts)).otherwise(0)
    )
    replicated = other.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")
