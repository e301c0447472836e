import random
from datetime import timedelta

import pytest
from matchform.operators.packing import partition_by_season_packed
from matchform.plans.inputs import load_model_table
from matchform.plans.updates import refresh_match_features, upsert_match_log
from matchform.runtime import create_small_df
from matchform.sources.stored import read_stored
from tests.support import (
    SCRAPED_AT,
    assert_same_rows,
    make_fixture_rows,
    generate_league_rows,
    add_row_numbers,
    collect_tuples,
    make_log_row,
)

EARLIER = SCRAPED_AT - timedelta(days=1)
LATER = SCRAPED_AT + timedelta(days=1)
CLUBS = ["Birch", "Cedar", "Dale"]
PRIOR_RANKS = [
    {"team": team, "prior_rank": 10 * rank} for rank, team in enumerate(CLUBS, 1)
]
LOG_ROWS = add_row_numbers(
    row
    for season in (2018, 2020, 2021, 2022)
    for row in generate_league_rows(CLUBS, season, random.Random(season))
)

NEW_TEAM_ROWS = make_fixture_rows("Ash", "Birch", 9) + make_fixture_rows(
    "Cork", "Dale", 9
)
UPDATE_SCENARIOS = {
    "new teams shift the next season's ranks": NEW_TEAM_ROWS,
    "an older season becomes the first": make_fixture_rows(
        "Birch", "Cedar", season=2015
    ),
    "the first season loses all its fixtures": [
        {**row, "opponent": "?"} for row in LOG_ROWS if row["season"] == 2018
    ],
}


@pytest.fixture
def with_updates(tables):
    return lambda rows: tables(
        match_log=LOG_ROWS,
        match_updates=add_row_numbers(rows, "update_id"),
        prior_ranks=PRIOR_RANKS,
    )


def test_upsert_keeps_entire_latest_record_and_is_idempotent(spark, tables, out):
    log = [make_log_row("Ash", "Birch", round_no) for round_no in (1, 2, 3)]
    updates = [
        make_log_row("Ash", "Birch", 1, gf=7, scraped_at=EARLIER),
        make_log_row("Ash", "Birch", 2, gf=7),
        make_log_row("Ash", "Birch", 2, gf=8),
        make_log_row("Ash", "Birch", 3, gf=None, scraped_at=LATER),
        make_log_row("Ash", "Birch", 4, gf=5, scraped_at=EARLIER),
        make_log_row("Ash", None, 5),
    ]
    input_dir = tables(
        match_log=add_row_numbers(log),
        match_updates=add_row_numbers(updates, "update_id") * 2,
    )
    for _ in range(2):
        merged = collect_tuples(
            upsert_match_log(spark, input_dir, out),
            "round_no",
            "gf",
            "origin",
            "update_id",
        )
        assert merged == [
            (1, 1, "kept", None),
            (2, 8, "updated", 2),
            (3, None, "updated", 3),
            (4, 5, "inserted", 4),
        ]
    assert collect_tuples(
        read_stored(spark, f"{out}/rejected_updates.parquet"), "update_id", "reason"
    ) == [(5, "no_opponent")]


def test_rejected_updates_are_deduplicated_across_batches_and_reruns(
    spark, with_updates, out
):
    invalid_rows = [
        make_log_row("Ash", None),
        make_log_row("Ash", "Birch", match_date="soon"),
        make_log_row("Ash", None, scraped_at=EARLIER),
    ]
    for batch in (
        invalid_rows[:2],
        [LOG_ROWS[0], *invalid_rows[1:]],
        [LOG_ROWS[0], *invalid_rows[1:]],
    ):
        upsert_match_log(spark, with_updates(batch), out)
    quarantine_df = read_stored(spark, f"{out}/rejected_updates.parquet")
    assert collect_tuples(quarantine_df, "update_id", "reason") == [
        (0, "no_opponent"),
        (1, "bad_date"),
        (2, "no_opponent"),
    ]


def test_single_league_update_rewrites_only_its_shard(spark, tables, out):
    log = add_row_numbers(
        make_log_row("Ash", "Birch", comp=f"League {league_no}")
        for league_no in range(30)
    )
    files_before = set(upsert_match_log(spark, tables(match_log=log), out).inputFiles())
    updated_df = upsert_match_log(
        spark, tables(match_updates=[{**log[0], "update_id": 0, "gf": 9}]), out
    )
    assert (len(files_before), len(files_before - set(updated_df.inputFiles()))) == (
        4,
        1,
    )
    assert collect_tuples(updated_df, "gf") == [(1,)] * 29 + [(9,)]


def test_refreshed_features_can_be_loaded_by_downstream_jobs(spark, with_updates, out):
    refreshed_df = refresh_match_features(
        spark, with_updates(NEW_TEAM_ROWS), out, shards=8
    )
    assert_same_rows(
        load_model_table(spark, "unused", f"{out}/stored_features.parquet"),
        refreshed_df,
    )


def test_unaffected_season_partitions_are_not_rewritten(spark, with_updates, out):
    files_before = set(
        refresh_match_features(spark, with_updates([]), out).inputFiles()
    )
    input_dir = with_updates(
        [{**LOG_ROWS[0], "gf": 9, "scraped_at": EARLIER}, {**LOG_ROWS[12], "gf": 9}]
    )
    files_after = set(refresh_match_features(spark, input_dir, out).inputFiles())
    assert {file.split("/")[-3] for file in files_before ^ files_after} == {
        "season=2020"
    }


def test_packed_shuffle_preserves_values_that_do_not_fit_in_a_byte(spark):
    counts = [None, 0, 1, 127, 254, 255, -1, 2**31 - 1]
    amounts = [None, 0.0, 0.3, 0.1 + 0.2, 25.5, 127.0, -1.0, 1e308]
    rows = [
        ("League", 2020, *[count] * 5, *[amount] * 3)
        for count in counts
        for amount in amounts
    ]
    numeric_schema = "round_no int, gf int, ga int, sh int, sot int, xg double, xga double, poss double"
    clean_df = create_small_df(
        spark, rows, f"comp string, season int, {numeric_schema}"
    )
    shuffled_df = partition_by_season_packed(clean_df).rows()
    assert shuffled_df.dtypes == clean_df.dtypes and collect_tuples(
        shuffled_df, *clean_df.columns
    ) == collect_tuples(clean_df, *clean_df.columns)
