WITH fixtures AS (SELECT (team, opponent, round_no, season) AS fixture FROM match_features)
SELECT
    request_id,
    CASE
        WHEN (team, opponent, round_no, season)
            IN (SELECT (c.team, c.opponent, c.round_no, c.season) FROM clean_match_log AS c WHERE venue = 'Home')
            THEN 'no_features'
        WHEN (coalesce(a.short_name, team), coalesce(b.short_name, opponent), round_no, season)
            IN (SELECT fixture FROM fixtures)
            THEN 'long_spelling'
        WHEN (opponent, team, round_no, season) IN (SELECT fixture FROM fixtures) THEN 'sides_swapped'
        WHEN (team, opponent, season) IN (SELECT (f.team, f.opponent, f.season) FROM match_features AS f)
            THEN 'wrong_round'
        ELSE 'unknown'
    END AS reason
FROM validate_requests
LEFT JOIN team_aliases AS a ON a.long_name = team
LEFT JOIN team_aliases AS b ON b.long_name = opponent
WHERE request_id IN (SELECT request_id FROM lookup_fixture_features WHERE NOT found)
