import math

import pytest
from pyspark.sql.functions import col

from matchform.functions import numbers
from matchform.runtime import create_small_df


def apply_column_function(spark, function, values, data_type):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_rounds_scaled_double_half_to_even(spark):
    rounded = apply_column_function(
        spark, numbers.round_hundredths, [0.125, 0.575, 1.015, -0.135, -0.001], "double"
    )
    assert rounded == [0.12, 0.57, 1.01, -0.14, 0.0]
    assert math.copysign(1, rounded[-1]) == 1


def test_converts_non_finite_values_to_null(spark):
    values = [math.nan, math.inf, -math.inf, None, -1.5]
    assert apply_column_function(spark, numbers.finite, values, "double") == [
        None,
        None,
        None,
        None,
        -1.5,
    ]
    assert apply_column_function(spark, numbers.nan_to_null, values, "double") == [
        None,
        math.inf,
        -math.inf,
        None,
        -1.5,
    ]


def test_score_text_rounds_to_nine_then_four_decimals(spark):
    formatted_scores = apply_column_function(
        spark, numbers.score_text, [0.61234999999999, 0.612349, 1.0], "double"
    )
    assert formatted_scores == ["0.6124", "0.6123", "1.0000"]
