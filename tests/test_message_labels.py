"""Tests for the training examples of the message models, using synthetic messages."""

import random
from collections import Counter

from tests.builders import make_df
from tests.compare import collect_rows
from ticketmill.models.base import LABEL_COLUMN, WEIGHT_COLUMN
from ticketmill.models.message_labels import IssueTypeModel


def test_compact_weighted_examples_preserve_label_and_term_counts(spark):
    rng = random.Random(0)
    sizes = {"defect": 700, "access": 256, "billing": 255, "other": 1}
    vocabulary = "the page is slow locked broken wrong again".split()
    rows = [
        (label, " ".join(rng.choices(vocabulary, k=n % 12)))
        for label in sizes
        for n in range(sizes[label])
    ]
    messages = make_df(
        spark,
        [*rows, ("defect", None), ("silent", None)],
        f"{LABEL_COLUMN} string, initial_message string",
    )
    labelled = messages.select(
        LABEL_COLUMN, IssueTypeModel.inputs()["in_words"].alias("in_words")
    )

    examples = collect_rows(
        IssueTypeModel.examples(labelled)[LABEL_COLUMN, "in_words", WEIGHT_COLUMN]
    )
    label_counts, term_counts = Counter(), Counter()
    for label, terms, weight in examples:
        label_counts[label] += weight
        term_counts.update({(label, term): weight for term in terms})
    assert label_counts == sizes
    assert term_counts == Counter(
        (label, term) for label, terms in collect_rows(labelled) for term in terms
    )
    assert len(examples) == sum(size.bit_length() for size in sizes.values())
