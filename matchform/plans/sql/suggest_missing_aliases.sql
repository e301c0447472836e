WITH orphan_rows AS (
    SELECT *, count(*) OVER (PARTITION BY comp, team) AS n_rows
    FROM clean_match_log AS c
    WHERE NOT EXISTS (SELECT 1 FROM clean_match_log AS o WHERE o.comp = c.comp AND o.opponent = c.team)
),
stray_rows AS (
    SELECT *
    FROM clean_match_log AS c
    WHERE NOT EXISTS (SELECT 1 FROM clean_match_log AS o WHERE o.comp = c.comp AND o.team = c.opponent)
)
SELECT o.comp, o.team, s.opponent AS suggested_name, count(*) AS n_support, o.n_rows
FROM orphan_rows AS o
JOIN stray_rows AS s ON (s.comp, s.season, s.match_date, s.team) = (o.comp, o.season, o.match_date, o.opponent)
GROUP BY o.comp, o.team, o.n_rows, s.opponent
QUALIFY row_number() OVER (PARTITION BY o.comp, o.team ORDER BY count(*) DESC, s.opponent) = 1
