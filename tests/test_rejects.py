"""Tests that the rejects report shuffles only rows that may have been dropped."""

from matchform.plans.log import match_log_rejects
from tests.support import add_row_numbers, make_log_row, capture_write_plans


def test_row_versions_are_sorted_only_after_shuffle_into_bounded_partitions(
    spark, tables, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    assert (
        match_log_rejects(
            spark, tables(match_log=add_row_numbers([make_log_row("Ash", "Birch")] * 2))
        ).count()
        == 1
    )
    post_shuffle, pre_shuffle = plans[0].split("\n\n")[0].split("- Exchange ")
    assert "Sort" in post_shuffle and "Sort" not in pre_shuffle
