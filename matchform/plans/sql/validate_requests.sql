SELECT DISTINCT
    request_id, team, opponent,
    try_cast(regexp_extract(round_text, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS round_no,
    try_cast(regexp_extract(season_text, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS season,
    CASE
        WHEN (team <> '' AND opponent <> '' AND round_text <> '' AND season_text <> '') IS NOT TRUE THEN 'missing_field'
        WHEN round_no IS NULL OR season IS NULL THEN 'not_integer'
        WHEN round_no NOT BETWEEN 1 AND 38 OR season NOT BETWEEN 2000 AND 2100 THEN 'out_of_range'
        ELSE 'ok'
    END AS status
FROM predict_requests
