"""Tests for how many target table rows a merge shuffles."""

from tests.builders import ticket, tickets, updates, values, version
from ticketmill.plans import merge


def test_batch_too_large_to_broadcast_shuffles_few_target_rows(
    spark, lake, as_if_large, monkeypatch
):
    merge.store_by_month(
        lake,
        tickets(
            spark, ticket(None), ticket("T0"), *(ticket(f"T{n}") for n in range(2000))
        ),
    )
    shuffled_row_counts = []

    def track_row_count(func):
        return lambda df, *args: shuffled_row_counts.append(df.count()) or func(
            df, *args
        )

    for name in ("join_lookup", "group_for_folders"):
        monkeypatch.setattr(merge, name, track_row_count(getattr(merge, name)))
    merge.merge_updates(
        lake, updates(spark, *(version(n, f"T{n}", 1) for n in range(40)))
    )

    merged_df = lake.table(merge.TABLE_NAME).read()
    assert values(merged_df) == [*sorted(f"T{n}" for n in range(2000)), None]
    assert values(merged_df.dropna(subset="update_id"), "update_id") == list(range(40))
    assert max(shuffled_row_counts) < 200
