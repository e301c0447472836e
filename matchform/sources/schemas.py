"""Schemas for all input tables, and the corresponding column headers in scraped pages and workbooks."""

_MATCH_SCHEMA = """
    comp string, season int, team string, opponent string, match_date string, kickoff string,
    round_label string, day_name string, venue string, match_result string, gf int, ga int,
    xg double, xga double, poss double, sh int, sot int, dist double, match_report string,
    attendance int, formation string, notes string, scraped_at timestamp_ntz
"""

_SCRAPED_ROW_SCHEMA = """
    team string, season int, match_date string, kickoff string, comp string, round_label string,
    day_name string, venue string, match_result string, gf int, ga int, opponent string, xg double,
    match_report string
"""

TREE_PARAMS_TYPE = """struct<
    n_estimators: int, max_depth: int, min_samples_split: int, min_samples_leaf: int,
    max_features: string, learning_rate: double, subsample: double
>"""

SCHEMAS = {
    "match_log": f"log_id bigint, {_MATCH_SCHEMA}",
    "match_updates": f"update_id bigint, {_MATCH_SCHEMA}",
    "team_aliases": "long_name string, short_name string",
    "prior_ranks": "team string, prior_rank int",
    "predict_requests": """
        request_id bigint, received_at timestamp_ntz, team string, opponent string,
        round_text string, season_text string
    """,
    "site_pages": "fetch_id bigint, url string, fetched_at timestamp_ntz, html string",
    "crawl_starts": "start_url string, start_season int",
    "fixture_rows": f"{_SCRAPED_ROW_SCHEMA}, xga double, poss double, attendance int, formation string, notes string",
    "shooting_rows": f"{_SCRAPED_ROW_SCHEMA}, sh int, sot int, dist double",
    "workbooks": "file_name string, saved_at timestamp_ntz, xlsx binary",
    "holdout_log": """
        run_id bigint, recipe string, comp string, season int, round_no int, match_date string,
        team string, opponent string, actual int, predicted int, scored_at timestamp_ntz
    """,
    "fold_scores": f"""
        fit_id bigint, run_id bigint, candidate int, fold int, params {TREE_PARAMS_TYPE},
        train_score double, test_score double, finished_at timestamp_ntz
    """,
    "match_features": """
        comp string, season int, team string, match_date date, opponent string, round_no int, venue string,
        match_result string, sh_diff double, sot_diff double, gf_diff double, ga_diff double, xg_diff double,
        xga_diff double, poss_diff double, unbeaten_streak_diff int, rank_diff int, promoted_matchup int, target int
    """,
    "unplayed_predictions": """
        comp string, season int, team string, match_date date, opponent string, round_no int, prediction string
    """,
}

# Maps each log column to its (header in pages and workbooks, data type).
HEADERS = {
    "match_date": ("Date", "string"),
    "kickoff": ("Time", "string"),
    "comp": ("Comp", "string"),
    "round_label": ("Round", "string"),
    "day_name": ("Day", "string"),
    "venue": ("Venue", "string"),
    "match_result": ("Result", "string"),
    "gf": ("GF", "int"),
    "ga": ("GA", "int"),
    "opponent": ("Opponent", "string"),
    "xg": ("xG", "double"),
    "xga": ("xGA", "double"),
    "poss": ("Poss", "double"),
    "sh": ("Sh", "int"),
    "sot": ("SoT", "int"),
    "dist": ("Dist", "double"),
    "attendance": ("Attendance", "int"),
    "formation": ("Formation", "string"),
    "match_report": ("Match Report", "string"),
    "notes": ("Notes", "string"),
    "season": ("Season", "int"),
    "team": ("Team", "string"),
}
