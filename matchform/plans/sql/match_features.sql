SELECT
    comp, season, team, match_date, w.opponent, w.round_no, w.venue, c.match_result,
    sh_diff, sot_diff, gf_diff, ga_diff, xg_diff, xga_diff, poss_diff,
    unbeaten_streak_diff, rank_diff, promoted_matchup, target
FROM wide_match_features AS w
JOIN clean_match_log AS c USING (comp, season, team, match_date)
WHERE w.venue = 'Home' AND sh_diff + sot_diff + gf_diff + ga_diff + xg_diff + xga_diff + poss_diff IS NOT NULL
