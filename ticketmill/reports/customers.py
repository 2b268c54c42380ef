"""Customer reports. None collects a customer's rows, because of skew: one customer may file a third of all tickets."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.tickets import (
    INFINITY,
    map_lookup,
    valid_csat_score,
    sla_limit_hours,
    has_valid_hours,
    was_reopened,
)
from ticketmill.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_lit,
    month_start,
    open_seconds,
)
from ticketmill.operators.cleaning import drop_null_created_at
from ticketmill.operators.windows import (
    OrderedGroups,
    max_before,
    min_after,
    with_running_aggregates,
    sum_before,
)
from ticketmill.reports.service_levels import outcome_counts
from ticketmill.rules import SLA_HOURS
from ticketmill.workspace import stage


def drop_missing_customer_ids(tickets: DataFrame) -> DataFrame:
    """Drop tickets with a null `customer_id`."""
    return tickets.where(F.col("customer_id").isNotNull())


def _event(epoch_seconds: Column, delta: int) -> Column:
    return F.struct(epoch_seconds.alias("second"), F.lit(delta).alias("change"))


def scorecard(processed: DataFrame) -> DataFrame:
    """Return one row per customer with ticket counts, mean CSAT, first and last ticket times, and the latest plan."""
    dated_plan = F.when(
        F.isnotnull("created_at") & F.isnotnull("sla_plan"),
        F.struct("created_at", "sla_plan"),
    )
    return (
        drop_missing_customer_ids(processed)
        .groupBy("customer_id")
        .agg(
            *outcome_counts(),
            F.count_if(was_reopened()).alias("reopened"),
            F.avg(valid_csat_score()).alias("mean_csat"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.max(dated_plan)["sla_plan"].alias("latest_plan"),
        )
    )


def mark_repeat_contacts(processed: DataFrame, days: int = 7) -> DataFrame:
    """Return each distinct contact with the previous contact time and the number of prior contacts within `days`.

    Contacts are grouped by customer and product area. To avoid a self-join, each adds 1 to a running sum at its
    timestamp and subtracts 1 when its window expires. It reads the sum before any deltas at its own timestamp.
    """
    keys = ["customer_id", "product_area"]
    contacts = stage(
        processed.select("ticket_id", *keys, "created_at").distinct()
    ).rows.dropna()
    created = F.unix_seconds("created_at")
    delta = F.col("change")
    contact_events = F.array(
        _event(created, 0),
        _event(created, 1),
        _event(created + days * SECONDS_PER_DAY, -1),
    )
    events = contacts.select("ticket_id", *keys, F.inline(contact_events)).withColumn(
        "is_change", delta != 0
    )
    running_counts = (
        OrderedGroups.of(events, keys, ["second", "is_change", "ticket_id"])
        .with_running(
            previous=max_before(F.when(delta == 1, F.col("second"))),
            prior=sum_before(delta),
        )
        .rows()
    )
    return running_counts.where(~F.col("is_change")).select(
        "ticket_id",
        *keys,
        F.timestamp_seconds("second").alias("created_at"),
        F.timestamp_seconds("previous").alias("previous_at"),
        F.col("prior").alias(f"prior_{days}d"),
        (F.col("prior") > 0).alias("is_repeat"),
    )


def lasting_resolutions(
    processed: DataFrame, now: datetime | None = None, days: int = 7
) -> DataFrame:
    """Count distinct `resolved` tickets and first-contact resolutions (`held`) per product area and creation month.

    A ticket counts as `held` if it is not reopened and the customer files no other ticket for that area within `days`
    of its resolution. It is `unobserved` if its resolution time is unknown or that window has not ended by `now`,
    which defaults to the current time. `held_share` excludes unobserved tickets.
    """
    keys = ["customer_id", "product_area"]
    created = F.unix_seconds("created_at")
    event_time = F.col("second")
    valid_tickets = processed.dropna(subset=[*keys, "created_at"])
    contacts = valid_tickets.select(
        *keys, created.alias("second"), F.lit(False).alias("is_resolution")
    ).distinct()
    resolutions = (
        valid_tickets.where("is_resolved = 1")
        .groupBy(*keys, "ticket_id", "created_at", F.lit(True).alias("is_resolution"))
        .agg(
            F.max(created + open_seconds(F.col("resolution_time_hours"))).alias(
                "second"
            ),
            (F.count_if(was_reopened()) > 0).alias("reopened"),
        )
    )
    events = contacts.unionByName(
        resolutions.drop("ticket_id"), allowMissingColumns=True
    )
    next_contact = min_after(F.when(~F.col("is_resolution"), event_time))
    with_next_contact = with_running_aggregates(
        events, keys, ["second", "is_resolution"], came_back=next_contact
    ).where("is_resolution")

    window_end = event_time + days * SECONDS_PER_DAY
    is_observed = window_end <= F.unix_seconds(
        timestamp_lit(now) if now else F.current_timestamp()
    )
    no_repeat_contact = F.isnull("came_back") | (F.col("came_back") > window_end)
    fcr_count = F.count_if(is_observed & no_repeat_contact & ~F.col("reopened"))
    observed_count = F.count_if(is_observed)
    return with_next_contact.groupBy(
        "product_area", month_start("created_at").alias("month_start")
    ).agg(
        F.count("*").alias("resolved"),
        (F.count("*") - observed_count).alias("unobserved"),
        fcr_count.alias("held"),
        F.try_divide(fcr_count, observed_count).alias("held_share"),
    )


def plan_moves(processed: DataFrame) -> DataFrame:
    """Count plan transitions between a customer's consecutive tickets, by month and plan pair.

    Plan names are trimmed and blanks are ignored. `is_upgrade` is true if the new SLA limit is shorter, with a missing
    limit treated as infinite. `after_breach` counts transitions where the last ticket on the old plan breached its SLA
    and the deadline had already passed. Ties within the same second go to the last plan in alphabetical order.
    """
    created = F.unix_seconds("created_at")
    plan = F.nullif(F.trim("sla_plan"), F.lit(""))
    breached_at = F.when(
        F.col("sla_breached") == 1, created + sla_limit_hours() * SECONDS_PER_HOUR
    )
    state = F.max(
        F.struct("created_at", plan.alias("plan"), breached_at.alias("breached_at"))
    ).alias("state")
    plan_history = (
        drop_null_created_at(drop_missing_customer_ids(processed))
        .where(plan.isNotNull())
        .groupBy("customer_id", "created_at")
        .agg(state)
    )
    transitions = with_running_aggregates(
        plan_history, ["customer_id"], ["created_at"], before=max_before("state")
    ).select(
        month_start("created_at").alias("month_start"),
        F.col("before.plan").alias("from_plan"),
        F.col("state.plan").alias("to_plan"),
        (F.col("before.breached_at") < created).alias("after_breach"),
    )
    old_plan = F.col("from_plan")
    new_plan = F.col("to_plan")
    old_limit, new_limit = (
        F.coalesce(map_lookup(plan_col, SLA_HOURS), F.lit(INFINITY))
        for plan_col in (old_plan, new_plan)
    )
    return (
        transitions.where(old_plan != new_plan)
        .groupBy(
            "month_start",
            old_plan,
            new_plan,
            (new_limit < old_limit).alias("is_upgrade"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_if("after_breach").alias("after_breach"),
        )
    )


def cohorts(processed: DataFrame) -> DataFrame:
    """Count monthly active customers per cohort, defined by the month of the customer's first ticket."""
    activity = (
        drop_null_created_at(drop_missing_customer_ids(processed))
        .groupBy("customer_id", month_start("created_at").alias("month"))
        .count()
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_counts = (
        activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"), F.sum("count").alias("tickets"))
    )
    # Every customer is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_counts.withColumns(
        {
            "cohort_size": cohort_size,
            "active_share": F.col("active_customers") / cohort_size,
        }
    )


def peak_open_tickets(processed: DataFrame) -> DataFrame:
    """Return each customer's peak number of concurrently open tickets and when it was first reached."""
    open_time = F.unix_seconds("created_at")
    duration = open_seconds(F.col("resolution_time_hours"))
    close_time = open_time + F.when(duration == 0, 1).otherwise(duration)
    deltas = (
        drop_null_created_at(drop_missing_customer_ids(processed))
        .where(has_valid_hours())
        .select(
            "customer_id",
            F.inline(F.array(_event(open_time, 1), _event(close_time, -1))),
        )
        .dropna()
        .groupBy("customer_id", "second")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") == 1).alias("opened"),
        )
    )
    running_counts = with_running_aggregates(
        deltas, ["customer_id"], ["second"], open_before=sum_before("change")
    )
    open_count = F.col("open_before") + F.col("change")
    return running_counts.groupBy("customer_id").agg(
        F.sum("opened").alias("tickets"),
        F.max(open_count).alias("peak_open"),
        F.timestamp_seconds(F.min_by("second", F.struct(-open_count, "second"))).alias(
            "peak_at"
        ),
    )


def find_heavy_hitters(tickets: DataFrame, support_denominator: int = 200) -> DataFrame:
    """Return customers who file at least `1 / support_denominator` of the tickets, with exact counts.

    The first pass finds candidates using a fixed number of counters per task, with no false negatives. The
    second counts each candidate and groups all other customers under one key, so the long tail is never shuffled.
    """
    customer_ids = drop_missing_customer_ids(tickets).select("customer_id")
    candidates = customer_ids.stat.freqItems(
        ["customer_id"], 1 / (2 * support_denominator)
    ).first()[0]
    candidate_id = F.when(F.col("customer_id").isin(candidates), F.col("customer_id"))
    counts = customer_ids.groupBy(candidate_id.alias("customer_id")).agg(
        F.count("*").alias("tickets")
    )
    summary = counts.agg(
        F.collect_list(F.struct("*")).alias("counts"),
        F.sum("tickets").alias("total_tickets"),
    )
    is_heavy_hitter = F.col("tickets") * support_denominator >= F.col("total_tickets")
    return drop_missing_customer_ids(
        summary.select(F.inline("counts"), "total_tickets")
    ).where(is_heavy_hitter)
