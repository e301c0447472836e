import random
from datetime import date, timedelta

import pytest
from matchform.plans import inputs, scoring
from tests.support import (
    SCRAPED_AT,
    make_fixture_rows,
    compute_balanced_accuracy,
    model_table,
    add_row_numbers,
    collect_tuples,
    collect_dicts,
    make_request,
    make_log_row,
    inject_crash,
)

NOT_FOUND_MESSAGE = (
    "No match found for the given input. Check your team names, round, and season."
)


def test_score_requests_returns_one_response_per_request_with_trained_or_saved_model(
    spark, tables, out
):
    rows = model_table(300)
    favourite = {
        **rows[0],
        "team": "Ash",
        "opponent": "Birch",
        "xg_diff": 2.0,
        "target": 1,
    }
    replay = {**favourite, "match_date": date(2020, 5, 1), "xg_diff": -2.0, "target": 0}
    valid = [
        make_request(1),
        make_request(1),
        make_request(2, "Elm"),
        make_request(3, "Birch", "Ash"),
    ]
    invalid = [
        make_request(4, team=""),
        make_request(5, round_text="two"),
        make_request(6, season_text="1999"),
    ]
    rows += [replay, favourite, {**replay, "team": "Elm"}]
    input_dir = tables(match_features=rows, predict_requests=valid + invalid)
    expected = [
        (1, "ok", date(2019, 8, 1), "Win", None),
        (2, "ok", date(2020, 5, 1), "Non-Win", None),
        (
            3,
            "not_found",
            None,
            None,
            f"Error: {NOT_FOUND_MESSAGE}. Please check your inputs.",
        ),
        (
            4,
            "missing_field",
            None,
            None,
            "Error: missing_field. Please check your inputs.",
        ),
        (5, "not_integer", None, None, "Error: not_integer. Please check your inputs."),
        (
            6,
            "out_of_range",
            None,
            None,
            "Error: out_of_range. Please check your inputs.",
        ),
    ]
    for model_path in (None, f"{out}/fixed_forest"):
        paths = {
            "features_path": f"{input_dir}/match_features.parquet",
            "model_path": model_path,
        }
        responses_df = scoring.score_requests(spark, input_dir, out, **paths)
        assert collect_tuples(responses_df, *responses_df.columns) == expected


def test_nonexistent_model_path_raises(spark, tables, tmp_path):
    with pytest.raises(FileNotFoundError):
        scoring.score_requests(spark, tables(), model_path=str(tmp_path / "absent"))


def test_model_roundtrip_preserves_predictions(spark, sample_dir):
    rows = collect_dicts(scoring.model_roundtrip(spark, sample_dir))
    assert all(row["agree"] for row in rows)
    assert compute_balanced_accuracy(rows) >= 0.56


def test_unplayed_fixtures_are_predicted_but_excluded_from_training(spark, tables):
    def predict(rows):
        input_dir = tables(match_features=rows)
        path = f"{input_dir}/match_features.parquet"
        return collect_dicts(
            scoring.predict_unplayed_fixtures(spark, input_dir, features_path=path)
        )

    unplayed = [
        {**row, "match_result": None, "target": 0}
        for row in model_table(900, 1, seasons=(2021,))
    ]
    true_labels = {
        row["team"]: "Win" if row["xg_diff"] > 0.3 else "Non-Win" for row in unplayed
    }
    predictions = predict(model_table(300) + unplayed)
    assert len(predictions) == 900
    assert (
        sum(row["prediction"] == true_labels[row["team"]] for row in predictions)
        > 0.85 * 900
    )
    assert predict(unplayed) == []


def test_stored_predictions_are_settled_against_latest_record_for_same_team(
    spark, tables, out, monkeypatch
):
    log = [
        row
        for round_no in range(1, 12)
        for row in make_fixture_rows(
            "Ash", "Birch", round_no, *((1, 0) if round_no < 5 else (None, None))
        )
    ]
    updates = [
        *[
            make_log_row("Ash", "Birch", 5),
            make_log_row("Ash", "Birch", 6, gf=0),
            make_log_row("Ash", "Birch", 7),
            make_log_row("Ash", "Birch", 7, gf=None),
        ],
        *[
            make_log_row("Birch", "Ash", 8),
            make_log_row("Ash", "Cedar", 9),
            make_log_row("Ash", "Birch", 10, kickoff="late"),
        ],
        make_log_row("Ash", "Birch", 11, scraped_at=SCRAPED_AT - timedelta(days=1)),
    ]
    unsettled_df = scoring.settle_predictions(
        spark, tables(match_log=add_row_numbers(log)), out
    )
    assert collect_tuples(unsettled_df, "round_no", "prediction", "correct") == [
        (round_no, "Win", None) for round_no in range(5, 10)
    ]

    inject_crash(monkeypatch, scoring, "fit")
    updated_dir = tables(match_updates=add_row_numbers(updates, "update_id") * 2)
    settled_df = scoring.settle_predictions(
        spark, updated_dir, out, predictions_path=f"{out}/unplayed_predictions.parquet"
    )
    assert collect_tuples(
        settled_df, "round_no", "match_result", "actual", "correct"
    ) == [
        (5, "W", "Win", True),
        (6, "D", "Non-Win", False),
        *[(round_no, None, None, None) for round_no in (7, 8, 9)],
    ]
    scores_df = spark.read.parquet(f"{out}/settled_scores.parquet")
    assert collect_tuples(
        scores_df, "n_rows", "n_ignored", "accuracy", "win_precision"
    ) == [(2, 3, 0.5, 0.5)]


def test_refresh_does_not_train_on_updates_alone(spark, tables, out):
    updates = [
        row
        for round_no in range(1, 6)
        for row in make_fixture_rows(
            "Ash", "Birch", round_no, *((1, 0) if round_no < 5 else (None, None))
        )
    ]
    assert scoring.refresh_predictions(
        spark, tables(match_updates=add_row_numbers(updates, "update_id")), out
    ).isEmpty()


def test_settle_predictions_shuffles_only_results_of_predicted_fixtures(
    spark, tables, monkeypatch
):
    log = [make_log_row("Ash", "Birch", round_no) for round_no in range(1, 30)]
    prediction = {
        **log[4],
        "match_date": date.fromisoformat(log[4]["match_date"]),
        "round_no": 5,
        "prediction": "Win",
    }
    input_dir = tables(
        match_log=add_row_numbers(log), unplayed_predictions=[prediction]
    )
    captured_dfs = []
    original_sieve = scoring.sieve
    monkeypatch.setattr(
        scoring,
        "sieve",
        lambda *args: captured_dfs.extend(original_sieve(*args)) or captured_dfs,
    )
    settled_df = scoring.settle_predictions(
        spark, input_dir, predictions_path=f"{input_dir}/unplayed_predictions.parquet"
    )
    assert collect_tuples(settled_df, "round_no", "actual", "correct") == [
        (5, "Win", True)
    ]
    assert captured_dfs[0].count() == 1


def test_initial_refresh_trains_on_stored_features_before_applying_updates(
    spark, tables, monkeypatch, out
):
    log = [
        row
        for round_no in range(1, 6)
        for row in make_fixture_rows(
            "Ash", "Birch", round_no, *((1, 0) if round_no < 4 else (None, None))
        )
    ]
    losses = [
        row
        for round_no in range(1, 5)
        for row in make_fixture_rows("Ash", "Birch", round_no, 0, 1)
    ]
    input_dir = tables(
        match_log=add_row_numbers(log),
        match_updates=add_row_numbers(losses, "update_id"),
    )
    monkeypatch.setattr(inputs, "load_features", None)
    refreshed_df = scoring.refresh_predictions(spark, input_dir, out)
    assert collect_tuples(
        refreshed_df, "round_no", "prediction", "previous_prediction"
    ) == [(5, "Win", "Win")]
    assert collect_tuples(
        spark.read.parquet(f"{out}/unplayed_predictions.parquet"), "round_no"
    ) == [(4,), (5,)]
