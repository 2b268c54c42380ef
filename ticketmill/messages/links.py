"""Group tickets into cases and threads based on the ticket mentions in customer messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.text import mentions
from ticketmill.operators.graph import connected_components, find_roots
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.versions import drop_missing_ticket_ids
from ticketmill.workspace import stage


def ticket_mentions(tickets: DataFrame) -> DataFrame:
    """Return `(ticket_id, mentioned)` for every mention of another existing ticket."""
    all_mentions = drop_missing_ticket_ids(tickets).select(
        "ticket_id", F.explode(mentions("initial_message")).alias("mentioned")
    )
    non_self_mentions = stage(
        all_mentions.where(F.col("ticket_id") != F.col("mentioned"))
    ).rows
    ticket_ids = tickets.select(F.col("ticket_id").alias("mentioned")).distinct()
    matched_ids = (
        non_self_mentions.select("mentioned")
        .distinct()
        .join(ticket_ids.hint("merge"), "mentioned", "left_semi")
    )
    return join_lookup(non_self_mentions, matched_ids, ["mentioned"], "left_semi")


def linked_groups(tickets: DataFrame) -> DataFrame:
    """Return each linked ticket with the smallest id and the size of its connected component."""
    edges = ticket_mentions(tickets).select(
        F.col("ticket_id").alias("a"), F.col("mentioned").alias("b")
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("root").agg(F.count("*").alias("group_size"))
    return join_lookup(components, component_sizes, ["root"]).select(
        F.col("node").alias("ticket_id"), F.col("root").alias("group_id"), "group_size"
    )


def resolve_threads(tickets: DataFrame) -> DataFrame:
    """Return each follow-up's parent (the latest earlier ticket it mentions), thread root and depth."""
    earlier_mentions = ticket_mentions(tickets).where(
        F.col("mentioned") < F.col("ticket_id")
    )
    parents = earlier_mentions.groupBy(F.col("ticket_id").alias("node")).agg(
        F.max("mentioned").alias("parent")
    )
    return find_roots(parents).withColumnsRenamed(
        {"node": "ticket_id", "parent": "parent_id", "root": "root_id"}
    )
