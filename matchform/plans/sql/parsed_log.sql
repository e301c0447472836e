-- Every log row and update with its short team name, its parsed fields and, if it is unusable, the reason.
SELECT
    *,
    CASE
        WHEN match_day IS NULL THEN 'bad_date'
        WHEN round_no IS NULL THEN 'bad_round'
        WHEN kickoff_hour IS NULL THEN 'bad_kickoff'
        WHEN opponent IS NULL THEN 'no_opponent'
    END AS reason
FROM (
    SELECT
        raw.* REPLACE (
            CASE WHEN isfinite(raw.xg) THEN raw.xg END AS xg,
            CASE WHEN isfinite(raw.xga) THEN raw.xga END AS xga,
            CASE WHEN isfinite(raw.poss) THEN raw.poss END AS poss,
            CASE WHEN isfinite(raw.dist) THEN raw.dist END AS dist
        ),
        coalesce(short_name, team) AS short_team,
        CASE
            WHEN regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND match_date >= '0001'
            THEN try_cast(match_date AS DATE)
        END AS match_day,
        try_cast(regexp_extract(round_label, '[0-9]+') AS INTEGER) AS round_no,
        try_cast(regexp_extract(kickoff, '([0-9]{2}):[0-9]{2}', 1) AS INTEGER) AS kickoff_hour
    FROM (SELECT * FROM match_log UNION ALL BY NAME SELECT * FROM match_updates) AS raw
    LEFT JOIN team_aliases ON team = long_name
)
