"""Test data builders and assertion helpers. All clubs and matches are synthetic."""

import math
import random
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import permutations
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchform.columns import PREDICTORS
from matchform.operators import keyed
from matchform.sources.schemas import SCHEMAS

LEAGUE = "Test Premier League"
SCRAPED_AT = datetime(2025, 4, 1)


def create_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_file(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), path)
    return str(path)


def write_tables(data_dir, **rows):
    for table_name in SCHEMAS:
        write_file(
            Path(data_dir) / f"{table_name}.parquet",
            table_name,
            rows.pop(table_name, []),
        )
    assert not rows
    return str(data_dir)


def collect_dicts(rows, *sort_columns):
    """Collect a DataFrame as a list of dicts, sorted by the given columns."""
    return (rows.orderBy(*sort_columns) if sort_columns else rows).toArrow().to_pylist()


def collect_tuples(rows, *columns):
    """Collect the given columns of a DataFrame as a sorted list of tuples."""
    return [
        tuple(row.values()) for row in collect_dicts(rows.select(*columns), *columns)
    ]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def _sort_key(row):
    return [
        f"{value + 0.0:.7f}" if isinstance(value, float) else repr(value)
        for value in row.values()
    ]


def assert_same_rows(actual, expected):
    """Assert the rows match in any order, including duplicate counts, within floating-point tolerance."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_dicts(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    if actual:
        assert set(actual[0]) == set(expected[0])
        expected = [{name: row[name] for name in actual[0]} for row in expected]
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def make_log_row(team, opponent, round_no=1, gf=1, ga=0, season=2020, **overrides):
    """Build a match log row. Rounds are a week apart, and stats other than goals default to constants."""
    match_date = date(season - 1, 8, 3) + timedelta(weeks=round_no)
    row = {
        "comp": LEAGUE,
        "season": season,
        "team": team,
        "opponent": opponent,
        "match_date": match_date.isoformat(),
        "kickoff": "15:00",
        "round_label": f"Matchweek {round_no}",
        "day_name": match_date.strftime("%a"),
        "venue": "Home",
        "scraped_at": SCRAPED_AT,
    }
    if gf is not None:
        result = "W" if gf > ga else "D" if gf == ga else "L"
        row.update(
            match_result=result,
            gf=gf,
            ga=ga,
            xg=1.0,
            xga=1.0,
            poss=50.0,
            sh=10,
            sot=4,
            dist=17.0,
        )
    return {**row, **overrides}


def make_fixture_rows(
    home, away, round_no=1, home_goals=1, away_goals=0, season=2020, **overrides
):
    """Build the home and away log rows for one match."""
    return [
        make_log_row(home, away, round_no, home_goals, away_goals, season, **overrides),
        make_log_row(
            away,
            home,
            round_no,
            away_goals,
            home_goals,
            season,
            **{"venue": "Away", **overrides},
        ),
    ]


def add_row_numbers(rows, column="log_id", start=0):
    return [{**row, column: row_no} for row_no, row in enumerate(rows, start)]


def generate_league_rows(clubs, season, rng, comp=LEAGUE):
    """Generate log rows for a double round robin with random stats and one match per round."""
    rows = []
    pairings = list(permutations(clubs, 2))
    rng.shuffle(pairings)
    for round_no, (home, away) in enumerate(pairings, 1):
        for row in make_fixture_rows(
            home, away, round_no, rng.randrange(4), rng.randrange(3), season, comp=comp
        ):
            stats = {
                name: rng.randrange(1, 300) / 10
                for name in ("xg", "xga", "poss", "dist")
            }
            rows.append(
                {**row, **stats, "sh": rng.randrange(25), "sot": rng.randrange(9)}
            )
    return rows


def model_table(n_rows, seed=0, comp=LEAGUE, seasons=(2020,), invert_signal=False):
    """Generate model table rows where a high xg_diff (low if ``invert_signal``) usually predicts a win."""
    rng = random.Random(seed)
    rows = []
    for i in range(n_rows):
        row = {name: rng.gauss(0, 1) for name in (*PREDICTORS, "sh_diff")}
        row.update(
            {
                name: rng.randint(-1, 1)
                for name in ("unbeaten_streak_diff", "rank_diff", "promoted_matchup")
            }
        )
        won = (-1 if invert_signal else 1) * row["xg_diff"] + rng.gauss(0, 0.3) > 0.3
        season = seasons[i % len(seasons)]
        match_date = date(season - 1, 8, 1) + timedelta(days=i % 250)
        row.update(
            comp=comp,
            season=season,
            team=f"Club {i}",
            opponent="Visitors",
            match_date=match_date,
        )
        rows.append(
            {
                **row,
                "round_no": 2,
                "venue": "Home",
                "match_result": "W" if won else "L",
                "target": int(won),
            }
        )
    return rows


def make_request(
    request_id,
    team="Ash",
    opponent="Birch",
    round_text="2",
    season_text="2020",
    received_at=SCRAPED_AT,
):
    fields = {
        "team": team,
        "opponent": opponent,
        "round_text": round_text,
        "season_text": season_text,
    }
    return {"request_id": request_id, "received_at": received_at, **fields}


def compute_balanced_accuracy(rows):
    """Return the mean recall of the two classes, ignoring rows without a prediction."""
    scored_rows = [row for row in rows if row["predicted"] is not None]
    correct_by_class = [
        [row["predicted"] == label for row in scored_rows if row["target"] == label]
        for label in (0, 1)
    ]
    return sum(sum(correct) / len(correct) for correct in correct_by_class) / 2


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def large_data_paths(spark):
    """Force large-data code paths on small tables: no auto-broadcast joins, no partition coalescing, salted keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings), patch.object(keyed, "ROWS_PER_SALT", 3):
        yield


def capture_write_plans(monkeypatch):
    """Return a list that accumulates the physical plan of every subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        execution = writer._df._jdf.queryExecution()
        plans.append(
            writer._spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash(monkeypatch, target, name, call_no=1, after=False):
    """Patch a function to raise ``SimulatedCrash`` on call ``call_no``, before or after the original runs."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(name)
        if len(calls) != call_no:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(name)

    monkeypatch.setattr(target, name, wrapper)
