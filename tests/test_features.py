import random

import pytest
from matchform.operators.cleaning import DataQualityError
from matchform.plans.log import clean_match_log
from tests.support import (
    make_fixture_rows,
    add_row_numbers,
    collect_dicts,
    make_log_row,
)

PRIOR_RANKS = [
    {"team": team, "prior_rank": rank}
    for team, rank in {"Ash": 3, "Birch": 1, "Cedar": 2, "Dale": -1}.items()
]

FOUR_TEAM_LEAGUE = [
    *make_fixture_rows("Ash", "Birch", 1, 0, 2, 2016),
    *make_fixture_rows("Cedar", "Dale", 1, 1, 1, 2016),
    *make_fixture_rows("Birch", "Cedar", 2, 0, 3, 2016),
    *make_fixture_rows("Dale", "Ash", 2, 2, 1, 2016),
    *make_fixture_rows("Cedar", "Ash", 3, 2, 0, 2016),
    *make_fixture_rows("Birch", "Dale", 3, 1, 1, 2016),
    *make_fixture_rows("Ash", "Birch", 1, 1, 0, 2017),
    *make_fixture_rows("Cedar", "Elm", 1, 2, 2, 2017),
    *make_fixture_rows("Elm", "Ash", 2, 0, 1, 2017),
    *make_fixture_rows("Birch", "Cedar", 2, None, None, 2017),
]


def collect_ash_values(df, column):
    return [
        row[column] for row in collect_dicts(df.filter("team = 'Ash'"), "match_date")
    ]


@pytest.mark.parametrize("job", [clean_match_log])
def test_strict_mode_fails_on_malformed_row(spark, tables, tmp_path, out, job):
    log_rows = add_row_numbers(
        [*FOUR_TEAM_LEAGUE, make_log_row("Ash", "Birch", kickoff="9:30")]
    )
    with pytest.raises(DataQualityError, match="bad_kickoff"):
        job(
            spark, tables(match_log=log_rows, prior_ranks=PRIOR_RANKS), out, strict=True
        )
    assert not (tmp_path / "out").exists()
