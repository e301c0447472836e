"""Test nulls, ties and duplicate rows using small synthetic inputs with hand-computed expected results."""

from datetime import date

import pytest

from matchform.plans import audits, evaluation, log, scoring, shooting, splits
from tests.support import (
    LEAGUE,
    SCRAPED_AT,
    make_fixture_rows,
    model_table,
    add_row_numbers,
    collect_tuples,
    make_request,
    make_log_row,
)

NAN = float("nan")
ALIASES = [{"long_name": "Ash United", "short_name": "Ash"}]


def collect_all_columns(df):
    return collect_tuples(df, *df.columns)


@pytest.fixture
def on_log(spark, tables):
    return lambda job, rows, **extra_tables: job(
        spark,
        tables(match_log=add_row_numbers(rows), team_aliases=ALIASES, **extra_tables),
    )


@pytest.fixture
def scraped(tables):
    fixtures = [
        *[make_log_row("Ash", "Birch", 1)] * 2,
        make_log_row("Ash", None, 2, xg=NAN),
        make_log_row("Ash", "Cedar", 3, gf=None),
        make_log_row("Ash", "Dale", 4),
        make_log_row("Ash", "Elm", 5, comp="Test premier league"),
        make_log_row("Ash", "Fir", 6, comp=None),
        make_log_row("Ash", "Birch", 1, season=2021),
        make_log_row("Birch", "Ash", 1),
    ]
    shots = [
        make_log_row("Ash", "Birch", 1, sh=11),
        make_log_row("Ash", "Birch", 1, sh=12, xg=2.5),
        make_log_row("Ash", None, 2, sh=20, xg=None, dist=NAN),
        make_log_row("Ash", "dale", 4, sh=40),
        make_log_row("Ash", "Elm", 5, sh=50, comp="Test premier league"),
        {"team": "Birch", "season": 2020, "sh": 300},
        make_log_row("Cedar", "Ash", 3),
    ]
    return tables(fixture_rows=fixtures, shooting_rows=shots)


def test_left_join_adds_shooting_stats_to_league_fixtures(spark, scraped, out):
    assert collect_tuples(
        shooting.join_shooting_left(spark, scraped, out),
        "team",
        "opponent",
        "sh",
        "xg",
        "dist",
    ) == [
        ("Ash", None, 20, None, None),
        *[("Ash", "Birch", 11, 1.0, 17.0)] * 2,
        *[("Ash", "Birch", 12, 1.0, 17.0)] * 2,
        ("Ash", "Cedar", None, None, None),
        ("Ash", "Dale", None, 1.0, None),
        ("Birch", "Ash", None, 1.0, None),
    ]
    assert collect_all_columns(
        spark.read.parquet(f"{out}/team_seasons_without_shooting.parquet")
    ) == [("Ash", 2021, 1)]


def test_inner_join_matches_on_all_shared_columns(spark, scraped):
    joined_rows = collect_tuples(
        shooting.join_shooting_inner(spark, scraped), "opponent", "sh", "xg", "poss"
    )
    assert joined_rows == [
        (None, 20, None, 50.0),
        *[("Birch", 11, 1.0, 50.0)] * 2,
        ("Elm", 50, 1.0, 50.0),
    ]


def test_shooting_coverage(spark, scraped):
    assert collect_all_columns(shooting.shooting_coverage(spark, scraped)) == [
        ("Ash", 2020, 7, 5, 3, 2, 2, False),
        ("Ash", 2021, 1, 0, 1, 1, 0, True),
        ("Birch", 2020, 1, 1, 1, 1, 0, False),
    ]


def test_fixture_lookup_returns_earliest_exact_match(spark, tables):
    base_row = {**model_table(1)[0], "team": "Ash", "opponent": "Birch"}
    variants = [
        ("a", date(2020, 1, 1), 1.0),
        ("B", date(2020, 1, 1), 2.0),
        ("A", date(2020, 1, 2), 3.0),
    ]
    feature_rows = [
        {**base_row, "comp": comp, "match_date": match_date, "xg_diff": xg_diff}
        for comp, match_date, xg_diff in variants
    ]
    requests = [
        make_request(1),
        make_request(1),
        make_request(2, round_text=" +2 "),
        make_request(3, "ash"),
        make_request(4, "Ash "),
    ]
    requests += [
        make_request(5, "Birch", "Ash"),
        make_request(6, "Ash United"),
        make_request(7, team=None),
        make_request(8, round_text="39"),
    ]
    input_dir = tables(
        match_features=feature_rows, predict_requests=requests, team_aliases=ALIASES
    )
    result_df = scoring.lookup_fixture_features(
        spark, input_dir, features_path=f"{input_dir}/match_features.parquet"
    )
    assert collect_tuples(
        result_df, "request_id", "found", "comp", "match_date", "xg_diff"
    ) == [
        *[(request_id, True, "B", date(2020, 1, 1), 2.0) for request_id in (1, 2)],
        *[(request_id, False, None, None, None) for request_id in (3, 4, 5, 6)],
    ]


def test_unmatched_request_reports_first_applicable_reason(on_log):
    requests = [
        make_request(0),
        *[make_request(1, round_text="1")] * 2,
        make_request(2, "Ash United"),
        make_request(3, "Birch", "Ash"),
        make_request(4, round_text="3"),
        make_request(5, "Birch", "Ash United"),
        make_request(6, "Ash United", round_text="3"),
        make_request(7, season_text=None),
    ]
    reasons_df = on_log(
        scoring.request_miss_reasons,
        make_fixture_rows("Ash", "Birch", 1) + make_fixture_rows("Ash", "Birch", 2),
        predict_requests=requests,
    )
    expected = [
        "no_features",
        "long_spelling",
        "sides_swapped",
        "wrong_round",
        "unknown",
        "unknown",
    ]
    assert collect_all_columns(reasons_df) == list(enumerate(expected, 1))


def test_round_counts(on_log):
    rows = [
        make_log_row("Ash", "Birch", round_label=label)
        for label in ("b", "b", "a", "B", "b ", "", None, None, None)
    ]
    counts = collect_tuples(
        on_log(audits.round_counts, rows), "place", "round_label", "n_rows"
    )
    assert counts == [(1, "b", 2), (2, "", 1), (3, "B", 1), (4, "a", 1), (5, "b ", 1)]


def test_name_mismatches(on_log):
    rows = [
        *[make_log_row("Ash United", "Birch")] * 2,
        make_log_row("Birch", "Ash"),
        make_log_row("Birch", "birch"),
        make_log_row("", None),
    ]
    assert collect_all_columns(on_log(audits.name_mismatches, rows)) == [
        ("", "team", 1, False),
        ("Ash", "opponent", 1, True),
        ("Ash United", "team", 2, True),
        ("birch", "opponent", 1, False),
    ]


def test_suggests_most_frequent_unmatched_name_as_alias(on_log):
    def make_mismatched_rows(team, candidate_aliases, first_round):
        fixtures = [
            (
                make_log_row(team, "Birch", round_no),
                make_log_row("Birch", alias, round_no),
            )
            for round_no, alias in enumerate(candidate_aliases, first_round)
        ]
        return [row for fixture in fixtures for row in fixture]

    rows = (
        make_mismatched_rows("Elm City", ["Yew", "Elm", "Yew"], 1)
        + make_mismatched_rows("Fir Town", ["fir", "Zed"], 4) * 2
    )
    rows += [make_log_row("Fir Town", "Birch", 9), make_log_row("Oak", "Birch", 10)]
    suggestions = collect_all_columns(on_log(audits.suggest_missing_aliases, rows))
    assert suggestions == [
        (LEAGUE, "Elm City", "Yew", 2, 3),
        (LEAGUE, "Fir Town", "Zed", 1, 3),
    ]


def test_mirror_audit_reports_first_failed_check_for_both_teams(on_log):
    overrides_by_round = {
        2: {"venue": None, "gf": 5},
        3: {"gf": None, "match_result": "W"},
        4: {"match_result": None},
        5: {"opponent": "ash"},
    }
    rows = make_fixture_rows("Ash", "Birch", 1) * 2 + make_fixture_rows(
        "Ash", "Birch", 6, None, None
    )
    for round_no, overrides in overrides_by_round.items():
        home, away = make_fixture_rows("Ash", f"Club {round_no}", round_no)
        rows += [home, {**away, **overrides}]
    assert collect_tuples(on_log(audits.mirror_audit, rows), "problem", "team") == [
        *[
            ("no_mirror", "Ash"),
            ("no_mirror", "Club 5"),
            ("result", "Ash"),
            ("result", "Club 4"),
        ],
        *[("score", "Ash"), ("score", "Club 3"), ("venue", "Ash"), ("venue", "Club 2")],
    ]


def test_missing_measures(on_log):
    rows = [
        *[make_log_row("Ash", None, xg=NAN)] * 2,
        make_log_row("Ash", "Birch", dist=float("inf")),
        make_log_row("Ash", "Birch", gf=None),
    ]
    result = collect_tuples(
        on_log(audits.missing_measures, rows),
        "measure",
        "n_rows",
        "n_missing",
        "n_missing_played",
        "missing_share",
    )
    complete_when_played = [
        (measure, 4, 1, 0, 0.25) for measure in ("ga", "gf", "poss", "sh", "sot", "xga")
    ]
    assert result == sorted(
        [*complete_when_played, ("dist", 4, 2, 1, 0.5), ("xg", 4, 3, 2, 0.75)]
    )


def test_feature_attrition(on_log):
    rows = (
        make_fixture_rows("Ash", "Birch", 1) * 2
        + make_fixture_rows("Birch", "Ash", 2)
        + make_fixture_rows("Ash", "Birch", 3, None, None)
    )
    rows += [
        make_log_row("Ash", "Cedar", 4),
        make_log_row("Ash", None, 5),
        make_log_row("Ash", None, season=2021),
    ]
    result_df = on_log(
        audits.feature_attrition, rows, prior_ranks=[{"team": "Ash", "prior_rank": 3}]
    )
    assert collect_all_columns(result_df) == [
        (LEAGUE, 2020, 10, 7, 6, 3, 2, 1, 2),
        (LEAGUE, 2021, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_category_codes(on_log):
    rows = [
        make_log_row("Ash", "Élm", 1, venue="home"),
        *[make_log_row("Ash", "birch", 2, venue=None)] * 2,
        make_log_row("Ash", "Yew", 3, venue=""),
    ]
    rows += [
        make_log_row("Ash", "Yew", 4, comp="Other"),
        make_log_row("Ash", "Dropped", 5, venue="Away", match_date="soon"),
    ]
    assert collect_tuples(
        on_log(log.category_codes, rows), "opp_code", "opponent", "venue_code", "venue"
    ) == [
        (0, "Yew", 0, ""),
        (0, "Yew", 1, "Home"),
        (1, "birch", -1, None),
        (2, "Élm", 2, "home"),
    ]


def test_ordered_match_log(on_log):
    rows = [
        make_log_row("Élm", "X"),
        make_log_row("ash", "X"),
        make_log_row("Yew", "X", 1, season=2021, match_date="2000-01-01"),
        make_log_row("Yew", "X", 2),
    ]
    rows += [
        make_log_row("Yew", "X", 1),
        make_log_row("Yew", "X", 1, comp="Other"),
        make_log_row("Ash", "X"),
        make_log_row("Ash United", "X"),
        make_log_row("A", None),
    ]
    assert collect_tuples(
        on_log(log.ordered_match_log, rows), "row_index", "log_id"
    ) == list(enumerate([7, 5, 4, 3, 2, 1, 0]))


@pytest.mark.parametrize(
    "home_goals, expected",
    [
        ([1], [(0, 0, None, "tied"), (1, 0, None, "tied")]),
        ([1, 1], [(0, 0, 0.0, "minority"), (1, 1, 1.0, "majority")]),
        ([1, 1, None], [(0, 1, 0.5, "tied"), (1, 1, 0.5, "tied")]),
    ],
)
def test_class_balance(on_log, home_goals, expected):
    rows = [
        row
        for round_no, goals in enumerate(home_goals, 1)
        for row in make_fixture_rows("Ash", "Birch", round_no, goals, goals and 0)
    ]
    assert collect_all_columns(on_log(splits.class_balance, rows * 2)) == expected


def make_prediction_rows(run_id, outcomes, comp="A", recipe="forest", round_no=1):
    metadata = {
        "run_id": run_id,
        "comp": comp,
        "recipe": recipe,
        "round_no": round_no,
        "scored_at": SCRAPED_AT,
    }
    return [
        {**metadata, "actual": actual, "predicted": predicted}
        for actual, predicted in outcomes
    ]


def test_early_season_accuracy(spark, tables):
    rows = make_prediction_rows(
        1, [(1, 1), (1, 1), (0, 0), (None, 1), (2, 2)], round_no=5
    ) + make_prediction_rows(2, [(1, 0)])
    rows += make_prediction_rows(2, [(0, 1)], round_no=6) + make_prediction_rows(
        2, [(1, 1)], round_no=None
    )
    rows += make_prediction_rows(
        3, [(0, 0)], recipe="Forest", round_no=38
    ) + make_prediction_rows(4, [(1, None)], recipe="boosting")
    result = collect_all_columns(
        evaluation.early_season_accuracy(spark, tables(holdout_log=rows))
    )
    assert result == [("Forest", 0, 1, None, 1.0), ("forest", 4, 1, 0.75, 0.0)]


def test_best_run_per_league(spark, tables):
    half_correct = [(1, 1), (1, 0)]
    rows = (
        make_prediction_rows(1, half_correct)
        + make_prediction_rows(3, half_correct * 2)
        + make_prediction_rows(2, half_correct * 2)
        + make_prediction_rows(2, half_correct * 2, recipe="boosting")
    )
    rows += (
        make_prediction_rows(4, half_correct * 9, "B")
        + make_prediction_rows(5, [(0, 0), (None, 0)], "B")
        + make_prediction_rows(6, [(1, None)], "C")
    )
    scores_by_candidate = {
        0: [0.9] * 4 + [NAN],
        1: [0.5] * 5,
        2: [0.75] * 5,
        3: [0.75] * 5,
    }
    fold_score_rows = [
        {
            "run_id": 2,
            "candidate": candidate,
            "fold": fold,
            "train_score": 1.0,
            "test_score": score,
        }
        for candidate, scores in scores_by_candidate.items()
        for fold, score in enumerate(scores)
    ]
    result_df = evaluation.best_run_per_league(
        spark,
        tables(
            holdout_log=rows, fold_scores=add_row_numbers(fold_score_rows, "fit_id")
        ),
    )
    assert collect_all_columns(result_df) == [
        ("A", 2, "boosting", 4, 0.5, 2, 0.75),
        ("B", 5, "forest", 1, 1.0, None, None),
    ]
