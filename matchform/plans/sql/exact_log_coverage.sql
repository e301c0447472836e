-- The true counts that approx_log_coverage estimates.
SELECT
    coalesce(CAST(season AS VARCHAR), 'all') AS season_label,
    count(*) AS n_rows,
    count(DISTINCT team) AS n_teams,
    count(DISTINCT opponent) AS n_opponents,
    count(DISTINCT (comp, season, team, match_date)) FILTER (match_date IS NOT NULL) AS n_team_matches
FROM match_log
GROUP BY ROLLUP (season)
