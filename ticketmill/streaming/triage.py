"""Streaming inference on incoming tickets using the saved models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.tickets import sla_limit_hours
from ticketmill.lake import Lake
from ticketmill.models.message_labels import IssueTypeModel
from ticketmill.models.outcomes import BreachRiskModel
from ticketmill.operators.cleaning import standardize
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.versions import drop_missing_ticket_ids
from ticketmill.schema import VERSION_ORDER
from ticketmill.streaming.live_tables import AggregateSpec, maintain_aggregate
from ticketmill.workspace import stage


def track_triage(
    lake: Lake,
    updates: DataFrame,
    known_tickets: DataFrame,
    issue_type_model_path: str,
    breach_risk_model_path: str,
    name: str = "triage",
    every: str | None = None,
) -> DataFrame:
    """Maintain a `predicted_type` and a breach `risk` for each streamed ticket whose ID is not in `known_tickets`.

    Both use the ticket's earliest version, even if it arrives late. `predicted_type` is null if that version has no
    message, and `risk` is null if its plan has no SLA limit. The models are reloaded each time the stream starts.
    """
    versions = standardize(drop_missing_ticket_ids(updates))
    scored = BreachRiskModel.load(breach_risk_model_path).predict(
        IssueTypeModel.load(issue_type_model_path).predict(versions)
    )
    prediction = F.struct(
        *VERSION_ORDER,
        "sla_plan",
        "issue_type",
        F.when(F.isnotnull("initial_message"), F.col("predicted_type")).alias(
            "predicted_type"
        ),
        F.when(sla_limit_hours().isNotNull(), F.col("risk")).alias("risk"),
    )

    def exclude_known_tickets(changed_df: DataFrame) -> DataFrame:
        """Drop known tickets from the batch, semi-joining first so that only matching known IDs are shuffled."""
        batch = stage(changed_df.select("ticket_id", "earliest.*").drop("exported_at"))
        matched_ids = join_lookup(
            known_tickets.select("ticket_id"),
            batch.select("ticket_id"),
            ["ticket_id"],
            "left_semi",
        )
        return batch.rows.join(matched_ids.distinct(), "ticket_id", "left_anti")

    earliest_version_spec = AggregateSpec(
        scored, ["ticket_id"], least={"earliest": prediction}
    )
    return maintain_aggregate(
        lake, name, earliest_version_spec, exclude_known_tickets, every=every
    )
