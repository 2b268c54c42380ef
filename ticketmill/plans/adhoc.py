"""Ad hoc SQL queries over the catalog tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ticketmill.lake import Lake
from ticketmill.sources.sinks import export_result

# Ticket, resolution and breach counts per SLA plan.
PLAN_BREACHES_SQL = """
SELECT sla_plan, count(*) AS tickets, sum(is_resolved) AS resolved, sum(sla_breached) AS breached,
       avg(sla_breached) AS breach_rate
FROM processed_tickets
GROUP BY sla_plan
"""

# Tickets on :plan whose resolution time exceeds :limit hours.
BREACH_LIST_SQL = """
SELECT ticket_id, customer_id, region, created_at, resolution_time_hours,
       resolution_time_hours - :limit AS hours_over, resolution_summary
FROM processed_tickets
WHERE sla_plan = :plan AND resolution_time_hours > :limit
"""

# Counts of published tickets, breaches and raw upload records per product area.
RAW_AND_PROCESSED_SQL = """
SELECT product_area, sum(processed) AS processed_tickets, sum(breached) AS breached, sum(uploaded) AS raw_records
FROM (
    SELECT product_area, 1 AS processed, sla_breached AS breached, 0 AS uploaded FROM processed_tickets
    UNION ALL
    SELECT initcap(product_area), 0, 0, 1 FROM raw_uploads
)
GROUP BY product_area
"""


def run_sql(
    lake: Lake,
    query: str,
    args: Mapping | Sequence | None = None,
    name: str = "adhoc",
    file_format: str = "csv",
) -> DataFrame:
    """Run SQL over the lake's tables, save the result under `results/<name>`, and read it back.

    `args` are bound to the statement's `:name` or `?` markers, never interpolated into the SQL. Each run writes
    to its own directory. A statement without a result, such as `CREATE VIEW`, saves nothing.
    """
    result = lake.catalog.sql(query, args)
    return (
        export_result(result, lake.path("results", name), file_format)
        if result.columns
        else result
    )
