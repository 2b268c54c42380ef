"""Tests for model accuracy on held-out tickets and robustness to low-quality input."""

import math
from datetime import date, timedelta
from itertools import cycle, islice, product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import ticket, tickets, values
from tests.compare import assert_same_rows, collect_rows
from ticketmill.functions.tickets import valid_resolution_hours
from ticketmill.models import queries
from ticketmill.models.base import NothingToLearn
from ticketmill.models.clusters import BEHAVIOUR_FEATURES
from ticketmill.models.forecast import forecast_volume
from ticketmill.models.message_labels import IssueTypeModel
from ticketmill.models.outcomes import BreachRiskModel
from ticketmill.models.topics import TopicModel
from ticketmill.operators.cleaning import standardize
from ticketmill.operators.versions import get_latest_versions
from ticketmill.sources.tables import read_processed, read_standardized, read_table
from ticketmill.streaming.queries import stream_ticket_triage

# For each query, a SQL predicate that every output row must satisfy.
VALID_PREDICTION_CONDITIONS = {
    queries.breach_risk_model: "risk BETWEEN 0 AND 1",
    queries.detractor_risk_model: "risk BETWEEN 0 AND 1",
    queries.resolution_hours_model: "predicted_hours > 0 AND predicted_hours < double('inf')",
    queries.issue_type_model: "predicted_type IS NOT NULL",
    queries.message_sentiment_model: "predicted_score BETWEEN -2 AND 2",
    queries.daily_volume_forecast: "forecast >= 0 AND forecast < double('inf')",
    queries.customer_clusters: "cluster_no BETWEEN 0 AND 4",
    queries.message_topics: "(topic_no IS NULL) = (topic_words IS NULL)",
}

# For each supervised model, the ground-truth expression and the predicate that selects the tickets to score.
SCORED_TICKETS = {
    queries.breach_risk_model: (
        "int(hours > decode(sla_plan, 'Standard', 48, 'Gold', 24, 'Platinum', 8))",
        "later AND sla_plan IN ('Standard', 'Gold', 'Platinum')",
    ),
    queries.detractor_risk_model: (
        "decode(csat_score, 1, 1, 2, 1, 3, 0, 4, 0, 5, 0)",
        "later OR truth IS NULL",
    ),
    queries.resolution_hours_model: ("hours", "later"),
    queries.issue_type_model: ("issue_type", "later AND initial_message IS NOT NULL"),
    queries.message_sentiment_model: (
        "decode(replace(lower(customer_sentiment), ' ', '_'), "
        "'very_negative', -2, 'negative', -1, 'neutral', 0, 'positive', 1, 'very_positive', 2)",
        "(later OR truth IS NULL) AND initial_message IS NOT NULL",
    ),
}


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


@pytest.mark.parametrize(
    ("query", "label", "least_area"),
    [
        (queries.breach_risk_model, "breached", 0.78),
        (queries.detractor_risk_model, "detractor", 0.75),
    ],
)
def test_risk_models_meet_min_auc_and_match_base_rate(
    spark, medium_tables, query, label, least_area
):
    scored = query(spark, medium_tables).select(label, "risk").dropna().toPandas()
    assert area_under_curve(scored[label], scored.risk) >= least_area
    assert scored.risk.mean() == pytest.approx(scored[label].mean(), abs=0.05)


def test_resolution_hours_model_beats_median_baseline(spark, medium_tables):
    train_df = read_standardized(spark, medium_tables).where(
        "created_at < '2025-01-01'"
    )
    (median,) = train_df.agg(F.median(valid_resolution_hours())).first()
    errors = (
        F.avg(F.abs(F.log(F.lit(pred) / F.col("actual_hours"))))
        for pred in (F.col("predicted_hours"), median)
    )
    model_error, median_error = (
        queries.resolution_hours_model(spark, medium_tables).agg(*errors).first()
    )
    assert model_error <= 0.8 * median_error


@pytest.mark.parametrize(
    ("query", "is_right", "least_share"),
    [
        (queries.issue_type_model, "issue_type = predicted_type", 0.75),
        (queries.message_sentiment_model, "actual_score = predicted_score", 0.6),
    ],
)
def test_message_classifiers_meet_min_accuracy(
    spark, medium_tables, query, is_right, least_share
):
    assert (
        query(spark, medium_tables).selectExpr(f"avg(int({is_right}))").first()[0]
        >= least_share
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, medium_tables):
    processed = read_processed(spark, medium_tables)
    cutoff = date(2025, 6, 1)
    daily = {
        row[:2]: row[2]
        for row in collect_rows(
            processed.groupBy("region", F.to_date("created_at")).count()
        )
    }
    forecast = queries.daily_volume_forecast(spark, medium_tables)
    error = naive_error = 0
    for region, day, actual, predicted in collect_rows(forecast):
        assert actual == daily.get((region, day), 0)
        error += abs(predicted - actual)
        naive_error += abs(
            daily.get((region, cutoff - timedelta(6 - day.weekday())), 0) - actual
        )
    assert 0 < error <= naive_error

    history_only_forecast = forecast_volume(
        processed.where(F.to_date("created_at") <= cutoff), date(2024, 1, 1), cutoff
    )
    assert_same_rows(history_only_forecast.drop("actual"), forecast.drop("actual"))


def test_five_clusters_explain_most_customer_variance(spark, medium_tables):
    customers = queries.customer_clusters(spark, medium_tables).toPandas()
    features = customers[list(BEHAVIOUR_FEATURES)]
    centroids = features.groupby(customers.cluster_no).transform("mean")
    assert sorted(set(customers.cluster_no)) == [0, 1, 2, 3, 4]
    assert customers.groupby(list(BEHAVIOUR_FEATURES)).cluster_no.nunique().max() == 1
    assert (
        np.square(features - centroids).to_numpy().sum()
        <= np.square(features - features.mean()).to_numpy().sum() / 2
    )


def test_behaviour_rates_use_all_customer_rows_as_denominator(spark, tmp_path):
    rows = [
        ticket(resolution_time_hours=hours) for hours in (None, 24.0, 24.5, math.nan)
    ] + [ticket(reopened=1)]
    tickets(spark, *rows, ticket(customer_id=None)).write.parquet(
        str(tmp_path / "tickets.parquet")
    )
    assert_same_rows(
        queries.customer_clusters(spark, str(tmp_path)),
        [("C1", math.log10(5), 0.2, 0.4, 0.2, 0)],
    )


def test_topics_use_only_message_text_and_ignore_boilerplate(spark, lake):
    subjects = [
        "invoice total",
        "refund form",
        "sign-in prompt",
        "pie chart",
        "dark mode",
        "tax receipt",
    ]
    sentences = [
        "The {} is broken.",
        "We cannot open the {} any more!",
        "Please look at the {}.",
        "Our {} lags badly.",
    ]
    greetings = ["Hi.", "Good morning to the whole team!", "Dear madam or sir:"]
    areas = cycle(["billing", "login", "reports", "calendar", None])
    rows = (
        ticket(
            subject,
            product_area=next(areas),
            initial_message=f"{greeting} {sentence.format(subject)} Kind regards",
        )
        for subject, sentence, greeting in product(subjects, sentences, greetings)
    )
    no_topic_rows = [
        ticket("silent", initial_message=None),
        *[ticket("vague", initial_message="It broke again")] * 50,
    ]
    all_tickets = tickets(spark, *rows, *no_topic_rows)
    TopicModel.fit(all_tickets.select("initial_message")).save(
        lake.table("themes", "models")
    )
    assigned = TopicModel.load(lake.table("themes", "models")).assign(all_tickets)
    actual = assigned.select("ticket_id", "topic_words").distinct()
    assert_same_rows(
        actual, [("silent", None), ("vague", None), *zip(subjects, subjects)]
    )
    assert values(assigned.select("topic_no").distinct(), "topic_no") == [
        *range(6),
        None,
    ]


def test_rarest_term_in_large_vocabulary_can_determine_prediction(spark):
    common_text = " ".join(
        map("".join, islice(product(ascii_lowercase, repeat=4), 25_000))
    )
    train_rows = [
        *[ticket(initial_message=common_text)] * 3,
        ticket(initial_message="xylophone", issue_type="how_to"),
    ]
    test_df = standardize(
        tickets(
            spark, *(ticket(initial_message=text) for text in ("xylophone", "unheard"))
        )
    )
    scored = IssueTypeModel.fit(standardize(tickets(spark, *train_rows))).predict(
        test_df
    )
    assert_same_rows(
        scored["initial_message", "predicted_type"],
        [("xylophone", "How_to"), ("unheard", "Defect")],
    )


def test_saved_models_stay_accurate_on_streaming_tickets(spark, medium_tables):
    triaged = stream_ticket_triage(spark, medium_tables)
    latest_df = standardize(
        get_latest_versions(read_table(spark, medium_tables, "ticket_updates"))
    )
    new_tickets = latest_df.join(
        read_table(spark, medium_tables, "tickets"), "ticket_id", "left_anti"
    )
    assert values(triaged) == values(new_tickets)
    assert (
        triaged.selectExpr("avg(int(issue_type = predicted_type))").first()[0] >= 0.75
    )
    outcomes = triaged.join(
        new_tickets.select("ticket_id", BreachRiskModel.truth().alias("breached")),
        "ticket_id",
    )
    scored = outcomes.select("breached", "risk").dropna().toPandas()
    assert area_under_curve(scored.breached, scored.risk) >= 0.7


@pytest.mark.parametrize("query", VALID_PREDICTION_CONDITIONS)
def test_edge_case_tickets_get_valid_predictions(spark, awkward_tables, query):
    result = query(spark, awkward_tables)
    assert set(collect_rows(result.selectExpr(VALID_PREDICTION_CONDITIONS[query]))) == {
        (True,)
    }
    if query in SCORED_TICKETS:
        label_expr, condition = SCORED_TICKETS[query]
        helper_columns = {
            "later": F.expr("created_at >= '2025-01-01'"),
            "hours": F.expr(
                "if(resolution_time_hours BETWEEN 1e-300 AND 1e300, resolution_time_hours, NULL)"
            ),
        }
        df = (
            read_standardized(spark, awkward_tables)
            .dropna(subset="created_at")
            .withColumns(helper_columns)
        )
        expected = (
            df.withColumn("truth", F.expr(label_expr))
            .where(condition)
            .select("ticket_id", "created_at", "truth")
        )
        assert_same_rows(
            result.select("ticket_id", "created_at", result.columns[-2]), expected
        )


@pytest.mark.parametrize("query", VALID_PREDICTION_CONDITIONS)
def test_predictions_are_valid_without_training_history(spark, tmp_path, query):
    tickets(spark, ticket(created_at="2025-03-01T00:00:00")).write.parquet(
        str(tmp_path / "tickets.parquet")
    )
    assert set(
        collect_rows(
            query(spark, str(tmp_path)).selectExpr(VALID_PREDICTION_CONDITIONS[query])
        )
    ) == {(True,)}


def test_fit_raises_without_training_data(spark):
    with pytest.raises(NothingToLearn):
        BreachRiskModel.fit(
            standardize(tickets(spark, ticket(resolution_time_hours=None)))
        )


def test_saved_model_scores_new_tickets(spark, tmp_path):
    train_rows = [
        ticket(initial_message="crash"),
        ticket(initial_message="crash"),
        ticket(issue_type="how_to"),
    ]
    IssueTypeModel.fit(standardize(tickets(spark, *train_rows))).save(
        str(tmp_path / "model")
    )
    test_df = tickets(
        spark,
        *(ticket(initial_message=text) for text in ("IT BROKE!", "unheard words", "")),
    )
    scored = IssueTypeModel.load(str(tmp_path / "model")).score(standardize(test_df))
    assert values(scored, "predicted_type") == ["Defect", "Defect", "How_to"]
