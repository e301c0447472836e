WITH ranked AS (
    SELECT
        *,
        CAST(row_number() OVER (PARTITION BY comp, season ORDER BY team) AS INTEGER) AS season_rank,
        season = min(season) OVER (PARTITION BY comp) AS is_first
    FROM (
        SELECT DISTINCT c.comp, c.season, c.team
        FROM clean_match_log AS c
        JOIN clean_match_log AS m
            ON (m.comp, m.season, m.match_date) = (c.comp, c.season, c.match_date)
            AND (m.team, m.opponent) = (c.opponent, c.team)
    )
)
SELECT
    r.comp, r.season, r.team, r.season_rank,
    coalesce(if(r.is_first, p.prior_rank, earlier.season_rank), -1) AS last_rank,
    last_rank = -1 AS promoted
FROM ranked AS r
LEFT JOIN ranked AS earlier ON (earlier.comp, earlier.season + 1, earlier.team) = (r.comp, r.season, r.team)
LEFT JOIN prior_ranks AS p ON p.team = r.team
