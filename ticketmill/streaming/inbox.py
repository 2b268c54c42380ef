"""A landing directory that receives batches of rows and serves as a streaming file source."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketmill.sources import paths
from ticketmill.workspace import generate_staging_path


@dataclass(frozen=True)
class Inbox:
    """A landing directory. Batches are staged and then moved into place, so a stream never reads a partial batch."""

    spark: SparkSession
    path: str
    schema: StructType

    def __post_init__(self):
        paths.make_folder(self.spark, self._delivered)

    @property
    def _delivered(self) -> str:
        return paths.join(self.path, "delivered")

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(
            self._delivered, recursiveFileLookup=True
        )

    def read(self) -> DataFrame:
        """Read all rows delivered so far."""
        return self.spark.read.schema(self.schema).parquet(
            self._delivered, recursiveFileLookup=True
        )

    def deliver(self, df: DataFrame) -> None:
        staging_dir = self._new_pending()
        df.select(*self.schema.names).write.parquet(staging_dir)
        self._admit(staging_dir)

    def deliver_in_batches(
        self, df: DataFrame, batch_id_col: Column, num_batches: int
    ) -> Iterator[int]:
        """Deliver the batches in order from 0, yielding the batch ID after each. The input is read only once."""
        staging_dir = self._new_pending()
        df.select(*self.schema.names, batch_id_col.alias("batch")).write.partitionBy(
            "batch"
        ).parquet(staging_dir)
        for batch_id in range(num_batches):
            if paths.exists(
                self.spark, batch_dir := paths.join(staging_dir, f"batch={batch_id}")
            ):
                self._admit(batch_dir)
            yield batch_id

    def _new_pending(self) -> str:
        return paths.join(self.path, "pending", uuid.uuid4().hex)

    def _admit(self, batch_dir: str) -> None:
        paths.move(self.spark, batch_dir, paths.join(self._delivered, uuid.uuid4().hex))


def replay(
    df: DataFrame, batch_id_col: Column, num_batches: int
) -> Iterator[DataFrame]:
    """Replay a stored table as a stream, e.g. for a backfill. Yield the same stream after delivering each batch."""
    inbox = Inbox(
        df.sparkSession, generate_staging_path(df.sparkSession, "inbox"), df.schema
    )
    stream = inbox.stream()
    return (stream for _ in inbox.deliver_in_batches(df, batch_id_col, num_batches))
