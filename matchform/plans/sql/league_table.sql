WITH totals AS (
    SELECT
        comp, season, team,
        count(*) FILTER (match_result IN ('W', 'D', 'L')) AS played,
        3 * count(*) FILTER (match_result = 'W') + count(*) FILTER (match_result = 'D') AS points,
        CAST(coalesce(sum(gf) FILTER (match_result IN ('W', 'D', 'L')), 0) AS BIGINT) AS goals_for,
        CAST(coalesce(sum(ga) FILTER (match_result IN ('W', 'D', 'L')), 0) AS BIGINT) AS goals_against
    FROM clean_match_log
    GROUP BY comp, season, team
),
ranked AS (
    SELECT *, CAST(row_number() OVER best_first AS INTEGER) AS table_rank
    FROM totals
    WINDOW best_first AS (
        PARTITION BY comp, season ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team
    )
)
SELECT r.*, coalesce(earlier.table_rank, -1) AS last_table_rank
FROM ranked AS r
LEFT JOIN ranked AS earlier ON (earlier.comp, earlier.season + 1, earlier.team) = (r.comp, r.season, r.team)
