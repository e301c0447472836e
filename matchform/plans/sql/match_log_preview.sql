SELECT log_id, comp, season, team, opponent, match_date, round_label, venue, match_result, gf, ga
FROM match_log
ORDER BY log_id
LIMIT 5
