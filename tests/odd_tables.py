"""Small test input tables, deliberately corrupted with every kind of bad data the schemas allow."""

import random
from datetime import timedelta

from tests.support import (
    SCRAPED_AT,
    generate_league_rows,
    add_row_numbers,
    make_request,
    make_log_row,
)

NAN, INFINITY = float("nan"), float("inf")

# Names that differ only in case, whitespace or Unicode normalization, and two that sort differently in UTF-8 and UTF-16.
CLUBS = [
    "Ash",
    "ash",
    "Ash ",
    "Birch Utd",
    "\xc9lm",
    "E\N{COMBINING ACUTE ACCENT}lm",
    "",
    "Ａsh",
    "\N{EVERGREEN TREE}",
]

ALIASES = [
    {"long_name": "Birch United", "short_name": "Birch Utd"},
    {"long_name": "Birch United FC", "short_name": "Birch Utd"},
    {"long_name": "Birch Old Boys", "short_name": "Birch United"},
    {"long_name": "Unused", "short_name": "Nobody"},
]

PRIOR_RANKS = [
    {"team": "Ash", "prior_rank": 2},
    {"team": "Birch Utd", "prior_rank": -1},
    {"team": "", "prior_rank": 7},
]

_BAD_VALUES = {
    "team": ["Birch United", "Birch United FC", "Birch Old Boys", "Stranger"],
    "opponent": [None, "Ash", "Birch United", "Nobody"],
    "match_date": [
        None,
        "",
        "2023-02-30",
        "2024-8-10",
        "2024-08-10\n",
        " 2024-08-10",
        "0000-01-01",
        "1200-02-29",
    ],
    "kickoff": [None, "9:30", "9:30 (14:30)", "120:000", "١٥:00"],
    "round_label": [None, "", "Final", "Matchweek 99999999999", "007 (leg 2)"],
    "day_name": [None],
    "venue": [None, "home", "Home", "Neutral", ""],
    "match_result": [None, "w", "", "D"],
    "gf": [None, -1, 2**31 - 1],
    "ga": [None, 9],
    "xg": [None, NAN, INFINITY, -0.0],
    "xga": [None, NAN, -INFINITY],
    "poss": [None, NAN],
    "sh": [None],
    "dist": [None, NAN],
}


def _corrupt(rows, rng, bad_values, rate):
    return [
        {
            **row,
            **{
                name: rng.choice(values)
                for name, values in bad_values.items()
                if rng.random() < rate
            },
        }
        for row in rows
    ]


def _jitter_scrape_times(rows, rng):
    return [
        {**row, "scraped_at": SCRAPED_AT + timedelta(days=rng.randint(-1, 1))}
        for row in rows
    ]


def _make_matches(rng):
    rows = []
    for season in (2021, 2022, 2024, 2025):
        rows += generate_league_rows(rng.sample(CLUBS, 5), season, rng)
    rows += generate_league_rows(
        ["Ash", "Birch Utd", "Cedar"], 2022, rng, comp="Other premier league"
    )
    return [
        {**row, "team": "Cedar Rovers"} if row["team"] == "Cedar" else row
        for row in rows
    ]


def _make_requests(matches, rng):
    requests = [
        make_request(
            request_id,
            row["team"],
            row["opponent"],
            row["round_label"].split()[1],
            str(row["season"]),
        )
        for request_id, row in enumerate(matches * 2)
    ]
    edge_case_values = {
        "team": [None, "", " ", "Birch United"],
        "opponent": [None, "Birch United FC"],
        "round_text": [
            None,
            "",
            " +3 ",
            "3\n",
            "\t3",
            "0",
            "38",
            "39",
            "1e1",
            "３",
            "0000000003",
            "-0",
        ],
        "season_text": [None, "1999", "2100", "2101", "2025.0"],
        "received_at": [
            SCRAPED_AT + timedelta(minutes=minutes) for minutes in (-1, 59, 60, 50_000)
        ],
    }
    requests = _corrupt(requests, rng, edge_case_values, 0.12)
    return requests + requests[::7] + requests[:1] * 50


def _make_holdout(rng):
    rows = [
        {
            "run_id": run_id,
            "recipe": rng.choice(["forest", "Forest"]),
            "comp": f"League {run_id % 3}",
            "round_no": rng.choice([None, -1, 5, 6, 30]),
            "actual": rng.choice(actual),
            "predicted": rng.choice(predicted),
            "scored_at": SCRAPED_AT,
        }
        for run_id, (actual, predicted) in enumerate(
            [
                ([0, 1, None, 2], [0, 1, None, -1]),
                ([0, 1], [0]),
                ([1], [1]),
                ([0], [1]),
                ([0, 1], [None]),
                ([1], [1]),
            ]
        )
        for _ in range(20)
    ]
    return rows + rows[::9]


def _make_fits(rng):
    rows = [
        {
            "run_id": run_id,
            "candidate": candidate,
            "fold": fold,
            "params": {
                "n_estimators": 100 + candidate + fold,
                "max_depth": rng.choice([None, 5]),
            },
            "train_score": rng.random(),
            "test_score": 0.50005 + (candidate % 4 + (fold + candidate) % 5) / 30,
            "finished_at": SCRAPED_AT,
        }
        for run_id in range(4)
        for candidate in range(12)
        for fold in range(
            5 if run_id < 3 and candidate < 10 else 4 + 2 * (candidate % 2)
        )
    ]
    bad_values = {
        "train_score": [None, NAN],
        "test_score": [None, NAN, INFINITY],
        "params": [None],
    }
    return add_row_numbers(_corrupt(rows + rows[::5], rng, bad_values, 0.02), "fit_id")


def make_edge_case_tables(seed=0):
    """Return edge-case rows by table name for every table except the workbooks and crawl starts."""
    rng = random.Random(seed)
    matches = _make_matches(rng)
    self_matches = [
        make_log_row("Ash", "Ash", round_no, season=2025) for round_no in (30, 31)
    ]
    duplicates = _jitter_scrape_times(
        rng.choices(matches, k=30) + matches[:1] * 80, rng
    )
    log_rows = rng.sample(matches, len(matches) - 12) + duplicates
    rescraped_rows = _jitter_scrape_times(rng.choices(matches, k=120), rng)
    updates = add_row_numbers(
        _corrupt(rescraped_rows, rng, _BAD_VALUES, 0.03), "update_id"
    )
    bad_scrape_values = {**_BAD_VALUES, "comp": [None, "Test Cup"]}
    pages = [
        {
            "url": url,
            "html": rng.choice([None, "", "é"]),
            "fetched_at": row["scraped_at"],
        }
        for url, row in zip(
            ["a", "A", "a ", ""] * 5, _jitter_scrape_times(matches, rng)
        )
    ]
    return {
        "match_log": add_row_numbers(
            _corrupt(log_rows, rng, _BAD_VALUES, 0.03) + self_matches
        ),
        "match_updates": updates + updates[::4],
        "team_aliases": ALIASES,
        "prior_ranks": PRIOR_RANKS,
        "predict_requests": _make_requests(matches, rng),
        "fixture_rows": _corrupt(
            matches + matches[:1] * 20, rng, bad_scrape_values, 0.08
        ),
        "shooting_rows": _corrupt(
            matches[:-30] + matches[:2] * 10, rng, bad_scrape_values, 0.08
        ),
        "holdout_log": _make_holdout(rng),
        "fold_scores": _make_fits(rng),
        "site_pages": add_row_numbers(
            [*pages, {"url": "never", "html": None, "fetched_at": SCRAPED_AT}],
            "fetch_id",
        ),
    }
