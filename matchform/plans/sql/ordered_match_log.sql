SELECT
    comp, season, team, match_date, log_id,
    row_number() OVER (ORDER BY team, season, match_date, comp) - 1 AS row_index
FROM clean_match_log
