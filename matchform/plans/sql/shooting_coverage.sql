WITH partnered AS (
    SELECT f.team, f.season, f.match_result, count(s.team) AS partners
    FROM (SELECT *, row_number() OVER () AS fixture_no FROM fixture_rows) AS f
    LEFT JOIN shooting_rows AS s
        ON s.team = f.team AND s.season = f.season
        AND s.comp IS NOT DISTINCT FROM f.comp
        AND s.round_label IS NOT DISTINCT FROM f.round_label
        AND s.day_name IS NOT DISTINCT FROM f.day_name
        AND s.venue IS NOT DISTINCT FROM f.venue
        AND s.opponent IS NOT DISTINCT FROM f.opponent
    GROUP BY f.fixture_no, f.team, f.season, f.match_result
)
SELECT
    team, season, count(*) AS n_fixtures, coalesce(max(n_shots), 0) AS n_shooting,
    count(*) FILTER (partners = 0) AS n_unmatched,
    count(match_result) FILTER (partners = 0) AS n_unmatched_played,
    count(*) FILTER (partners > 1) AS n_multiplied,
    max(n_shots) IS NULL AS skipped
FROM partnered
LEFT JOIN (SELECT team, season, count(*) AS n_shots FROM shooting_rows GROUP BY ALL) USING (team, season)
GROUP BY team, season
