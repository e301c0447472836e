-- The newest usable version of each match in the log, and the newest among the updates.
SELECT
    comp, season, short_team AS team, match_day AS match_date, opponent, round_no, kickoff_hour,
    CAST(isodow(match_day) - 1 AS INTEGER) AS day_code,
    venue, match_result, gf, ga, xg, xga, poss, sh, sot, dist, log_id, update_id, scraped_at
FROM parsed_log
WHERE reason IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY log_id IS NULL, comp, season, short_team, match_day
    ORDER BY scraped_at DESC, log_id DESC, update_id DESC
)
