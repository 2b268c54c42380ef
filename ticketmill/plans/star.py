"""Export processed tickets as a star schema for BI tools."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.plans.steps import CheckFailed
from ticketmill.sources import paths
from ticketmill.sources.sinks import write_parquet
from ticketmill.workspace import stage

DIMENSIONS = {
    "account": ("customer_segment", "sla_plan", "region"),
    "topic": ("product_area", "issue_type", "platform"),
    "handling": ("priority", "status", "channel"),
}


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its dimensions by name. The join key for dimension `x` is `x_key`."""

    facts: DataFrame
    dimensions: dict[str, DataFrame]

    def joined(self) -> DataFrame:
        """Join the fact table to all of its dimensions."""
        df = self.facts
        for name, dimension in self.dimensions.items():
            df = df.join(dimension, f"{name}_key")
        return df

    def check_keys(self) -> None:
        """Raise `CheckFailed` unless every key has exactly one row in its dimension."""
        key_names = [f"{name}_key" for name in self.dimensions]
        fact_keys = self.facts.unpivot([], key_names, "key_name", "key").withColumn(
            "rows", F.lit(0)
        )
        dim_keys = (
            dimension.select(F.lit(key_name), key_name, F.lit(1))
            for key_name, dimension in zip(key_names, self.dimensions.values())
        )
        keys = (
            reduce(DataFrame.union, dim_keys, fact_keys)
            .groupBy("key_name", "key")
            .agg(F.sum("rows").alias("rows"))
        )
        if violation := keys.where(F.col("rows") != 1).first():
            raise CheckFailed(
                f"{violation.key_name} {violation.key} has {violation.rows} dimension rows"
            )


def export_star(processed: DataFrame, target: str) -> StarSchema:
    """Overwrite `fact_tickets` and one `dim_<name>` per dimension under `target`, and validate their keys.

    Each surrogate key is a hash of the dimension's attributes, so the fact table is written without a join and
    keys are stable across exports. A hash collision would fail validation.
    """
    keys = {f"{name}_key": _key(columns) for name, columns in DIMENSIONS.items()}
    dim_columns = [column for columns in DIMENSIONS.values() for column in columns]
    combinations = stage(processed.select(*dim_columns).distinct()).rows
    dimensions = {
        name: write_parquet(
            combinations.select(*columns)
            .distinct()
            .select(keys[f"{name}_key"].alias(f"{name}_key"), *columns),
            paths.join(target, f"dim_{name}"),
        )
        for name, columns in DIMENSIONS.items()
    }
    facts = processed.withColumns(keys).drop(*dim_columns)
    star = StarSchema(
        write_parquet(facts, paths.join(target, "fact_tickets")), dimensions
    )
    star.check_keys()
    return star


def _key(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so include null flags to keep (null, x) and (x, null) from colliding.
    return F.xxhash64(*columns, *map(F.isnull, columns))
