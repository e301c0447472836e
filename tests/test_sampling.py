import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchform.operators import sampling
from matchform.plans import splits
from tests.support import model_table, collect_tuples

SAMPLER_OUTPUT_COLUMNS = {
    sampling.with_stratified_subset: "subset",
    sampling.with_random_subset: "subset",
    sampling.with_fold: "fold",
    sampling.with_kept_flag: "kept",
    sampling.with_copies: "copies",
    sampling.with_random_index: "row_index",
}

class_sizes = st.dictionaries(
    st.sampled_from([0, 1]), st.integers(1, 10**13), min_size=1
)


def count_by(df, *columns):
    return Counter(collect_tuples(df, *columns))


@settings(deadline=None, database=None)
@given(class_sizes)
def test_allocation_rounds_total_up_and_preserves_class_proportions(sizes):
    test_sizes = sampling.allocate_test_sizes(sizes, 0.2)
    total = sum(sizes.values())
    expected_test_size = -(-total // 5)
    assert sum(test_sizes.values()) == expected_test_size
    assert all(
        abs(test_sizes[label] * total - expected_test_size * size) < total
        for label, size in sizes.items()
    )


def test_allocation_uses_largest_remainder_and_prefers_class_zero_on_ties():
    assert sampling.allocate_test_sizes({0: 6, 1: 9}, 0.2) == {0: 1, 1: 2}
    assert sampling.allocate_test_sizes({1: 7, 0: 7}, 0.2) == {0: 2, 1: 1}


@settings(deadline=None, database=None)
@given(class_sizes, st.integers(2, 10))
def test_fold_sizes_are_balanced_overall_and_per_class(sizes, n_folds):
    per_class = sampling.allocate_fold_sizes(sizes, n_folds)
    assert {label: sum(fold_sizes) for label, fold_sizes in per_class.items()} == sizes
    for fold_sizes in [
        *per_class.values(),
        [sum(fold) for fold in zip(*per_class.values())],
    ]:
        assert max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize(
    "job, column, table",
    [
        (splits.downsample_majority, "kept", "downsampled"),
        (splits.upsample_minority, "copies", "upsampled"),
    ],
)
def test_resampling_job_output_matches_report(
    spark, sample_dir, out, job, column, table
):
    report_rows = collect_tuples(
        job(spark, sample_dir, out), "team", "match_date", column
    )
    stored_df = spark.read.parquet(f"{out}/{table}.parquet")
    assert count_by(stored_df, "team", "match_date") == {
        (team, match_date): int(count)
        for team, match_date, count in report_rows
        if count
    }
    assert len(set(count_by(stored_df, "target").values())) == 1
    assert "xg_diff" in stored_df.columns


def test_time_split_leaves_rows_unassigned_when_cutoff_round_is_missing(
    spark, sample_dir
):
    assert set(
        collect_tuples(
            splits.time_split(spark, sample_dir, season=1990), "cutoff", "subset"
        )
    ) == {(None, "neither")}
