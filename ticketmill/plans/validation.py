"""The strict load: publish valid tickets, quarantine the rest, and reconcile row counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.text import names_where
from ticketmill.functions.tickets import has_valid_hours
from ticketmill.functions.times import parse_timestamp
from ticketmill.lake import Lake
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.transform import transform_tickets
from ticketmill.plans.publish import publish
from ticketmill.plans.steps import CheckFailed, step
from ticketmill.quality.repeats import find_conflicting_ids
from ticketmill.rules import AS_CODED, RATINGS, Rules
from ticketmill.schema import REQUIRED_COLUMNS, require_columns


@dataclass(frozen=True)
class StrictLoadResult:
    """The `published` processed rows, and the `quarantined` raw rows with their `reasons`."""

    published: DataFrame
    quarantined: DataFrame


def with_rejection_reasons(tickets: DataFrame) -> DataFrame:
    """Add `reasons` to raw tickets: the comma-separated names of failed checks, or an empty string if valid."""
    conflicts = find_conflicting_ids(tickets).withColumn("in_conflict", F.lit(True))
    rejection_conditions = {
        "no_id": F.col("ticket_id").isNull(),
        "id_conflict": F.col("in_conflict"),
        "bad_time": parse_timestamp(F.col("created_at")).isNull(),
        "bad_hours": ~has_valid_hours(),
        "bad_csat": ~F.col("csat_score").isin(*RATINGS),
    }
    flagged = join_lookup(tickets, conflicts, ["ticket_id"], "left")
    return flagged.select(
        *tickets.columns, names_where(rejection_conditions).alias("reasons")
    )


def validate_and_load(
    lake: Lake, tickets: DataFrame, name: str = "tickets", rules: Rules = AS_CODED
) -> StrictLoadResult:
    """Write invalid rows to `quarantine/<name>` and publish valid rows as `processed_<name>`.

    Nothing is published unless the combined row count of the two written tables matches the input.
    """
    require_columns(tickets, ("ticket_id", *REQUIRED_COLUMNS))
    checked = with_rejection_reasons(tickets)
    is_valid = F.col("reasons") == ""
    with step("quarantine"):
        quarantined = lake.table(name, "quarantine").replace(checked.where(~is_valid))

    def reconcile_row_counts(written: DataFrame) -> None:
        n_valid = written.count()
        n_invalid = quarantined.count()
        n_input = tickets.count()
        if n_valid + n_invalid != n_input:
            raise CheckFailed(
                f"{n_valid} sound and {n_invalid} faulty rows were written, but {n_input} were read"
            )

    processed = transform_tickets(checked.where(is_valid).drop("reasons"), rules)
    return StrictLoadResult(
        publish(lake, name, processed, check=reconcile_row_counts), quarantined
    )
