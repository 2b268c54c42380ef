"""Support-ticket data jobs on Spark: load CSV uploads, publish clean tables and report on them."""

from ticketmill.lake import Lake
from ticketmill.operators.transform import transform_tickets
from ticketmill.rules import AS_CODED, CORRECTED, Rules
from ticketmill.session import build_session, configure

__all__ = [
    "AS_CODED",
    "CORRECTED",
    "Lake",
    "Rules",
    "build_session",
    "configure",
    "transform_tickets",
]
