"""Stratified ticket sampling for quality control."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.operators.versions import drop_missing_ticket_ids, top_per_group


def sample_resolved(
    processed: DataFrame,
    strata: Sequence[str] = ("channel", "priority"),
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `size` resolved tickets per stratum and return them with their sampling `weight`.

    Tickets are selected by a hash of their id and stratum, so duplicates do not affect the selection
    probability, and the sample depends on `seed` but not on row order or partitioning.
    """
    resolved = drop_missing_ticket_ids(processed).where(F.col("is_resolved") == 1)
    deduplicated = resolved.select(*strata, "ticket_id").distinct()
    candidates = deduplicated.select(F.struct(*strata).alias("stratum"), "ticket_id")
    sample_hash = F.xxhash64(F.lit(seed), "stratum", "ticket_id")
    sampled = top_per_group(candidates, ["stratum"], [sample_hash, "ticket_id"], size)
    counts = candidates.groupBy("stratum").agg(F.count("ticket_id").alias("candidates"))
    weight = F.col("candidates") / F.least("candidates", F.lit(size))
    return sampled.join(counts, "stratum").select(
        "stratum.*", "ticket_id", "candidates", weight.alias("weight")
    )
