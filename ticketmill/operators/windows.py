"""Skew-tolerant ordered windows over groups that may be too large for a single task.

A standard window sorts a whole group in one task. `OrderedGroups` does that only for non-skewed groups.
It range-partitions hot groups into consecutive blocks, evaluates the window within each block, and merges in
the other blocks' partial aggregates from a table with one row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.operators.skew import detect_hot_keys, get_shuffle_partitions
from ticketmill.workspace import stage

# Blocks are hash-partitioned, which only balances the load if there are several per task.
_BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding or all following rows in a group, excluding the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool

    def over(
        self, value: Column | str, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        # Express a following frame as a preceding frame in reverse order, which Spark computes in linear time.
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if self.looks_ahead else F.asc, order)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum `value` over the preceding rows; 0 for the first row."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=False)


def sum_after(value: Column | str) -> RunningAggregate:
    """Sum `value` over the following rows; 0 for the last row."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum over preceding rows. Equivalent to `lag` for a struct that starts with the ordering columns."""
    return RunningAggregate(value, F.max, F.greatest, looks_ahead=False)


def min_after(value: Column | str) -> RunningAggregate:
    """Take the minimum over following rows. Equivalent to `lead` for a struct that starts with the ordering columns."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`, on which successive windows share one shuffle.

    Null keys form a group. Ties in `order` are ordered nondeterministically, so aggregate them first if that matters.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    in_blocks: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Split hot groups into blocks. `rows` is read more than once, so stage it if it is expensive to compute."""
        is_hot = detect_hot_keys(rows, keys)
        if is_hot is None:
            return cls(keys, order, rows)
        num_blocks = _BLOCKS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
        hot_rows = rows.where(is_hot).withColumn("_tie", F.spark_partition_id())
        partitioned = hot_rows.repartitionByRange(
            num_blocks, *keys, *order, "_tie"
        ).drop("_tie")
        # Range boundaries come from a sample. Staging keeps them stable across later reads.
        in_blocks = stage(
            partitioned.withColumn(
                "_block", F.struct(*keys, F.spark_partition_id().alias("_no"))
            )
        ).rows
        return cls(keys, order, rows.where(~is_hot), in_blocks)

    def with_running(self, **measures: RunningAggregate) -> Self:
        """Add one column per measure, with the same result as a window over the whole group."""
        window_cols = {
            name: m.merge(F.lit(None), m.over(m.value, self.keys, self.order))
            for name, m in measures.items()
        }
        in_blocks = None if self.in_blocks is None else self._across_blocks(measures)
        return replace(
            self, ordinary=self.ordinary.withColumns(window_cols), in_blocks=in_blocks
        )

    def where(self, condition: Column) -> Self:
        in_blocks = None if self.in_blocks is None else self.in_blocks.where(condition)
        return replace(
            self, ordinary=self.ordinary.where(condition), in_blocks=in_blocks
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.in_blocks is None
            else self.ordinary.unionByName(self.in_blocks.drop("_block"))
        )

    def _across_blocks(self, measures: Mapping[str, RunningAggregate]) -> DataFrame:
        carry_measures = {
            f"_carry_{name}": measure for name, measure in measures.items()
        }
        block_aggs = self.in_blocks.groupBy("_block").agg(
            *(m.aggregate(m.value).alias(c) for c, m in carry_measures.items())
        )
        group_keys = [f"_block.{key}" for key in self.keys]
        cross_block_aggs = block_aggs.withColumns(
            {
                c: m.over(c, group_keys, ["_block._no"])
                for c, m in carry_measures.items()
            }
        )
        merged_cols = {
            name: m.merge(F.col(carry_col), m.over(m.value, ["_block"], self.order))
            for name, (carry_col, m) in zip(measures, carry_measures.items())
        }
        # Repartition explicitly: a hot group compresses so well that Spark would coalesce its blocks into one task.
        repartitioned = self.in_blocks.repartition(
            get_shuffle_partitions(block_aggs.sparkSession), "_block"
        )
        return (
            repartitioned.join(cross_block_aggs, "_block")
            .withColumns(merged_cols)
            .drop(*carry_measures)
        )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Stage `rows` to avoid recomputation, then add one column per measure using `OrderedGroups`."""
    return (
        OrderedGroups.of(stage(rows).rows, keys, order).with_running(**measures).rows()
    )
