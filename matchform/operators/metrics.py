"""Binary classification metrics, derived from per-group confusion matrix counts computed in a single pass.

The input has the columns ``actual`` and ``predicted``. A row is counted only when both are 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from matchform.functions.numbers import ratio_or_zero

# Up to this round, form is based on fewer than five matches.
LAST_EARLY_ROUND = 5

# Maps each confusion matrix cell to its (actual, predicted) classes.
_CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
_SCORE_COLUMNS = ("class_precision", "class_recall", "f1")


def confusion_counts(
    predictions: DataFrame, by: Sequence[str] = (), actual_col: str = "actual"
) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn``, ``tp``, their sum ``n_rows``, ``n_ignored`` and ``accuracy`` per group."""
    cell_counts = [
        count_if(
            (col(actual_col) == true_class) & (col("predicted") == predicted_class)
        ).alias(name)
        for name, (true_class, predicted_class) in _CONFUSION_CELLS.items()
    ]
    n_correct = col("tp") + col("tn")
    n_valid = n_correct + col("fp") + col("fn")
    return (
        predictions.groupBy(*by)
        .agg(*cell_counts, count("*").alias("_all"))
        .withColumns({"n_rows": n_valid, "n_ignored": col("_all") - n_valid})
        .withColumn("accuracy", try_divide(n_correct, "n_rows"))
        .drop("_all")
    )


def summary_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return accuracy and the precision of predicted wins from the output of ``confusion_counts``."""
    precision = ratio_or_zero(col("tp"), col("tp") + col("fp"))
    return counts.select(
        *by, "n_rows", "n_ignored", "accuracy", precision.alias("win_precision")
    )


def confusion_cells(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the output of ``confusion_counts`` into one row per matrix cell, including zero counts."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(name).alias("n_rows"),
        )
        for name, (actual, predicted) in _CONFUSION_CELLS.items()
    ]
    return counts.select(*by, inline(array(*cells)))


def _report_row(label: str, scores: Sequence[Column], support: Column) -> Column:
    score_cols = [
        score.cast("double").alias(name) for name, score in zip(_SCORE_COLUMNS, scores)
    ]
    return struct(lit(label).alias("label"), *score_cols, support.alias("support"))


def _class_report_row(label: str, tp: Column, fp: Column, fn: Column) -> Column:
    """Build the report row for a class, or null if it appears in neither the actual nor the predicted labels."""
    scores = [
        ratio_or_zero(tp, tp + fp),
        ratio_or_zero(tp, tp + fn),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    ]
    return when(tp + fp + fn > 0, _report_row(label, scores, tp + fn))


def class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a classification report from the output of ``confusion_counts``.

    Lists precision, recall, F1 and support per class, followed by accuracy and the macro and weighted averages.
    """
    tn, fp, fn, tp, total, classes = map(col, (*_CONFUSION_CELLS, "n_rows", "_classes"))

    def sum_scores(score: str, weighted: bool) -> Column:
        return aggregate(
            classes,
            lit(0.0),
            lambda acc, row: acc + row[score] * (row["support"] if weighted else 1),
        )

    summary_rows = array(
        _report_row("accuracy", [lit(None), lit(None), col("accuracy")], total),
        _report_row(
            "macro avg",
            [
                try_divide(sum_scores(score, False), size(classes))
                for score in _SCORE_COLUMNS
            ],
            total,
        ),
        _report_row(
            "weighted avg",
            [try_divide(sum_scores(score, True), total) for score in _SCORE_COLUMNS],
            total,
        ),
    )
    class_rows = array_compact(
        array(_class_report_row("0", tn, fn, fp), _class_report_row("1", tp, fp, fn))
    )
    return (
        counts.filter(total > 0)
        .withColumn("_classes", class_rows)
        .select(*by, inline(concat(classes, summary_rows)))
    )


def accuracy_by_stage(
    predictions: DataFrame, by: Sequence[str], last_early_round: int = LAST_EARLY_ROUND
) -> DataFrame:
    """Compute accuracy separately for the early and later rounds of a season."""
    valid_rows = predictions.filter(
        col("actual").isin(0, 1) & col("predicted").isin(0, 1) & isnotnull("round_no")
    )
    is_early = col("round_no") <= last_early_round
    is_correct = (col("actual") == col("predicted")).cast("int")
    return valid_rows.groupBy(*by).agg(
        count_if(is_early).alias("n_early"),
        count_if(~is_early).alias("n_later"),
        avg(when(is_early, is_correct)).alias("early_accuracy"),
        avg(when(~is_early, is_correct)).alias("later_accuracy"),
    )
