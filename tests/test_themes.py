"""Tests for theme discovery and assignment, using synthetic messages."""

from tests.builders import make_df
from tests.compare import assert_same_rows, get_executed_plan
from ticketmill.models.topics import _extract_bigrams


def test_bigram_extraction_avoids_higher_order_functions_and_drops_message(spark):
    messages = [("The tax receipt. Thank you",), ("alone",), ("",), (None,)]
    bigrams = _extract_bigrams(make_df(spark, messages, "initial_message string"))
    assert "lambdafunction" not in get_executed_plan(bigrams)
    expected = [(0, "the", "tax"), (1, "tax", "receipt"), (4, "thank", "you")]
    assert_same_rows(bigrams, expected)
