"""Tables maintained from a streaming aggregation, with one commit per batch at a cost proportional to the batch.

Spark's file sink is append-only, and it emits an aggregate only after a watermark has finalized it, which
drops late rows. Aggregates are therefore kept in Spark's state store, where a batch touches only its own keys
and late data is never dropped. The state store's change feed identifies the rows that each batch changed.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ticketmill.lake import Lake
from ticketmill.operators.versions import last_per_key
from ticketmill.schema import no_rows
from ticketmill.sources.snapshots import SnapshotTable
from ticketmill.streaming.runner import get_last_committed_batch_id, run_streams
from ticketmill.workspace import releasing_stages, stage

# Receives the target table, the rows of the affected groups before and after a batch, and the commit label.
SummaryUpdateFn = Callable[[SnapshotTable, DataFrame, DataFrame, str], None]


@dataclass(frozen=True)
class AggregateSpec:
    """An aggregation of the stream `rows` by `keys`: integer sums (`totals`), minima (`least`) and maxima (`greatest`).

    Only these three kinds are supported, because their stored state in Spark equals their result and does not depend
    on arrival order.
    """

    rows: DataFrame
    keys: Sequence[str]
    totals: Mapping[str, Column] = field(default_factory=dict)
    least: Mapping[str, Column] = field(default_factory=dict)
    greatest: Mapping[str, Column] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        return self.rows.groupBy(*self.keys).agg(
            *(
                F.sum(column.cast("long")).alias(name)
                for name, column in self.totals.items()
            ),
            *(F.min(column).alias(name) for name, column in self.least.items()),
            *(F.max(column).alias(name) for name, column in self.greatest.items()),
        )


def maintain_aggregate(
    lake: Lake,
    name: str,
    spec: AggregateSpec,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    extra_writers: Mapping[str, DataStreamWriter] | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the aggregate in table `name` and return its contents. Each batch upserts only the rows it changed.

    Args:
        transform: Maps changed rows to output rows. It must preserve the key columns, and may permanently exclude
            some keys.
        extra_writers: Additional streams to run concurrently.
    """
    table = lake.table(name)

    def publish_batch(changes: DataFrame, batch_id: int) -> None:
        table.supersede(transform(changes), list(spec.keys), str(batch_id))

    _run_aggregation_stream(
        lake, name, spec, table, publish_batch, extra_writers or {}, every
    )
    return table.read()


def maintain_summary(
    lake: Lake,
    name: str,
    spec: AggregateSpec,
    group_keys: list[str],
    update: SummaryUpdateFn,
    every: str | None = None,
) -> DataFrame:
    """Like `maintain_aggregate`, but for a table that `update` derives from the groups affected by each batch.

    A group is all rows with the same `group_keys` values. The state store does not support key lookups, so its rows
    are mirrored in a table that does.
    """
    table = lake.table(name)
    groups_table = lake.table(f"{name}_groups", "checkpoints")

    def publish_batch(changes: DataFrame, batch_id: int) -> None:
        after = stage(changes).rows
        before = after.limit(0)
        if groups_table.exists():
            before = stage(
                groups_table.read_keys(stage(after.select(*group_keys).distinct()))
            ).rows
            combined = before.withColumn("is_new", F.lit(False)).unionByName(
                after.withColumn("is_new", F.lit(True))
            )
            after = last_per_key(combined, spec.keys, ["is_new"]).drop("is_new")
        # Commit the summary first. If the job stops between the two commits, only the groups table has to catch up.
        if not table.has_label(str(batch_id)):
            update(table, before, after, str(batch_id))
        groups_table.supersede(after, group_keys, str(batch_id))

    _run_aggregation_stream(lake, name, spec, groups_table, publish_batch, {}, every)
    return table.read()


def _run_aggregation_stream(
    lake: Lake,
    name: str,
    spec: AggregateSpec,
    progress_table: SnapshotTable,
    publish_batch: Callable[[DataFrame, int], None],
    extra_writers: Mapping[str, DataStreamWriter],
    every: str | None,
) -> None:
    """Run the aggregation and publish the changed rows of every batch after the last one in `progress_table`."""
    spark, stream = lake.spark, spec.stream()
    schema = stream.schema.toNullable()
    num_keys = len(spec.keys)
    max_batch_lag = int(spark.conf.get("spark.sql.streaming.minBatchesToRetain")) // 2

    def read_state(**options) -> DataFrame:
        state_df = spark.read.load(
            lake.path("checkpoints", name), "statestore", **options
        )
        renamed_df = state_df.select(
            F.col("key").cast(schema[:num_keys]), F.col("value").cast(schema[num_keys:])
        )
        return renamed_df.select("key.*", "value.*")

    def catch_up() -> None:
        published_id = _get_last_published_batch_id(progress_table)
        started_id = _get_last_published_batch_id(lake.table(name))
        while published_id < (latest_id := get_last_committed_batch_id(lake, name)):
            # Spark purges old changes, so a table that lags too far behind loads a full state snapshot instead.
            batch_id = (
                latest_id
                if latest_id - published_id > max_batch_lag
                else published_id + 1
            )
            batch_id = started_id if started_id > published_id else batch_id
            if batch_id == published_id + 1:
                changes = read_state(
                    readChangeFeed=True,
                    changeStartBatchId=batch_id,
                    changeEndBatchId=batch_id,
                )
            else:
                changes = read_state(batchId=batch_id)
            with releasing_stages():
                publish_batch(changes, batch_id)
            published_id = batch_id
        if not progress_table.exists():
            publish_batch(no_rows(spark, schema), published_id)

    run_streams(
        lake,
        {name: stream.writeStream.outputMode("update").format("noop"), **extra_writers},
        catch_up,
        every,
    )


def _get_last_published_batch_id(table: SnapshotTable) -> int:
    head = table.head()
    return int(head.label) if head else -1
