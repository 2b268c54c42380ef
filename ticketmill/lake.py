"""Data lake layout: zones under one storage root, and the catalog database where their tables are registered."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ticketmill.session import configure
from ticketmill.sources import paths
from ticketmill.sources.catalog import DEFAULT_DATABASE, Catalog
from ticketmill.sources.snapshots import SnapshotTable
from ticketmill.workspace import generate_staging_path

# Folders under the root that the jobs write to. Uploads are never read from them.
OUTPUT_ZONES = ("parsed", "processed", "quarantine", "results", "models", "checkpoints")


@dataclass(frozen=True)
class Lake:
    """A storage root and its catalog database.

    ```
    raw/          uploaded CSV files
    parsed/       parsed CSV records as Parquet, backing the raw_ tables
    processed/    cleaned tickets and the tables derived from them
    quarantine/   rejected input, with rejection reasons
    results/      saved query results
    models/       fitted models
    checkpoints/  progress and state of the streams and incremental loads
    ```

    If `keep_versions` is set, older versions are expired whenever a table changes; see `SnapshotTable.clean`.
    Retain at least two if there are concurrent readers, which are still on the previous version at commit time.
    """

    spark: SparkSession
    root: str
    database: str = DEFAULT_DATABASE
    keep_versions: int | None = None

    def __post_init__(self):
        configure(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared staging folder, with its own database, for a one-off run."""
        return cls(
            spark,
            generate_staging_path(spark, "lake"),
            f"ticketmill_{uuid.uuid4().hex[:12]}",
        )

    @property
    def catalog(self) -> Catalog:
        return Catalog(self.spark, self.database)

    def path(self, zone: str, *parts: str) -> str:
        """Build a path inside one of the `OUTPUT_ZONES`."""
        if zone not in OUTPUT_ZONES:
            raise ValueError(f"unknown zone {zone!r}; expected one of {OUTPUT_ZONES}")
        return paths.join(self.root, zone, *parts)

    def table(self, name: str, zone: str = "processed") -> SnapshotTable:
        """Return a handle to the named versioned table, which may not have been written yet."""
        return SnapshotTable(self.spark, self.path(zone, name), self.keep_versions)
