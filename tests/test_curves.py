import pytest
from matchform.models.curves import with_one_standard_error_flag
from matchform.runtime import create_small_df
from tests.support import model_table, collect_tuples


def test_flags_smallest_ensemble_within_one_standard_error_of_best(spark):
    points = [
        *[
            ("levels off", 1, 0.50, 0.30),
            ("levels off", 10, 0.62, 0.01),
            ("levels off", 100, 0.64, 0.04),
        ],
        *[
            ("overfits", 1, 0.60, 0.02),
            ("overfits", 10, 0.66, 0.02),
            ("overfits", 100, 0.61, 0.20),
        ],
        *[("tied", 1, 0.60, 0.0), ("tied", 10, 0.65, 0.0), ("tied", 100, 0.65, 0.2)],
        ("unscored", 1, None, None),
    ]
    schema = "ensemble string, n_estimators int, mean_test_score double, std_test_score double, n_folds int"
    flagged_df = with_one_standard_error_flag(
        create_small_df(spark, [(*point, 5) for point in points], schema)
    )
    selected = collect_tuples(flagged_df.filter("enough"), "ensemble", "n_estimators")
    assert selected == [("levels off", 10), ("overfits", 10), ("tied", 10)]
    assert flagged_df.filter("NOT enough").count() == 7
