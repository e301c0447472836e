SELECT
    c.comp, c.season, c.team, c.match_date, c.opponent,
    CASE
        WHEN m.team IS NULL THEN 'no_mirror'
        WHEN (c.venue || '/' || m.venue IN ('Home/Away', 'Away/Home')) IS NOT TRUE THEN 'venue'
        WHEN c.gf IS DISTINCT FROM m.ga OR c.ga IS DISTINCT FROM m.gf THEN 'score'
        WHEN coalesce(c.match_result, m.match_result) IS NOT NULL
            AND (c.match_result || '/' || m.match_result IN ('W/L', 'L/W', 'D/D')) IS NOT TRUE THEN 'result'
    END AS problem
FROM clean_match_log AS c
LEFT JOIN clean_match_log AS m
    ON (m.comp, m.season, m.match_date, m.team, m.opponent) = (c.comp, c.season, c.match_date, c.opponent, c.team)
WHERE problem IS NOT NULL
