import pytest

from matchform.operators import metrics
from matchform.plans.evaluation import cv_summary, top_candidates
from matchform.runtime import create_small_df
from tests.support import add_row_numbers, collect_tuples


def test_metrics_match_hand_computed_values(spark):
    pairs = [(1, 1), (1, 0), (1, 0), (0, 1), (0, 0), (None, 1), (1, 2)]
    counts_df = metrics.confusion_counts(
        create_small_df(spark, pairs, "actual int, predicted int")
    )
    assert tuple(metrics.summary_metrics(counts_df).first()) == (5, 2, 0.4, 0.5)
    cells = collect_tuples(
        metrics.confusion_cells(counts_df), "actual", "predicted", "n_rows"
    )
    assert cells == [(0, 0, 1), (0, 1, 1), (1, 0, 2), (1, 1, 1)]
    assert {
        label: scores for label, *scores in metrics.class_report(counts_df).collect()
    } == {
        "0": pytest.approx([1 / 3, 1 / 2, 0.4, 2]),
        "1": pytest.approx([1 / 2, 1 / 3, 0.4, 3]),
        "accuracy": [None, None, 0.4, 5],
        "macro avg": pytest.approx([5 / 12, 5 / 12, 0.4, 5]),
        "weighted avg": pytest.approx([13 / 30, 0.4, 0.4, 5]),
    }


def test_tied_candidates_share_rank_and_incomplete_candidates_rank_last(spark, tables):
    scores = [
        [0.2] * 5,
        [0.1, 0.2, 0.3, 0.4, 0.7],
        [0.7, 0.4, 0.3, 0.2, 0.1],
        [0.9] * 4,
        [0.9] * 4 + [float("nan")],
    ]
    fits = [
        {
            "run_id": 1,
            "candidate": candidate,
            "fold": fold,
            "train_score": 1.0,
            "test_score": score,
        }
        for candidate, fold_scores in enumerate(scores)
        for fold, score in enumerate(fold_scores)
    ]
    data_dir = tables(
        fold_scores=add_row_numbers([{**fits[0], "test_score": None}, *fits], "fit_id")
    )
    assert collect_tuples(cv_summary(spark, data_dir), "candidate", "test_rank") == [
        (0, 3),
        (1, 1),
        (2, 1),
        (3, 4),
        (4, 4),
    ]
    top_rows = collect_tuples(
        top_candidates(spark, data_dir), "place", "candidate", "score_text"
    )
    assert top_rows == [(1, 1, "0.3400"), (2, 2, "0.3400"), (3, 0, "0.2000")]
