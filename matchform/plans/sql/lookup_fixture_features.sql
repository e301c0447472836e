SELECT
    request_id, comp IS NOT NULL AS found, comp, match_date,
    sot_diff, poss_diff, unbeaten_streak_diff, ga_diff, gf_diff, xg_diff, xga_diff, rank_diff, promoted_matchup
FROM validate_requests
LEFT JOIN match_features USING (team, opponent, round_no, season)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY match_date, comp) = 1
