WITH named AS (
    SELECT comp, season, team, match_date, coalesce(match_result IN ('W', 'D'), false) AS unbeaten
    FROM clean_match_log AS c
    WHERE EXISTS (
        SELECT 1
        FROM clean_match_log AS o
        WHERE o.comp = c.comp AND o.season = c.season AND o.match_date = c.match_date AND o.opponent = c.team
    )
),
runs AS (
    SELECT
        *,
        lag(unbeaten) OVER by_date AS previous_unbeaten,
        count(*) FILTER (NOT unbeaten) OVER (by_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS breaks
    FROM named
    WINDOW by_date AS (PARTITION BY comp, season, team ORDER BY match_date)
)
SELECT
    * EXCLUDE (breaks),
    CAST(row_number() OVER (PARTITION BY comp, season, team, breaks ORDER BY match_date) - 1 AS INTEGER) AS streak
FROM runs
