SELECT
    comp, season, team, match_date,
    [
        sot_diff, poss_diff, unbeaten_streak_diff, ga_diff, gf_diff, xg_diff, xga_diff, rank_diff, promoted_matchup
    ] AS predictors,
    target
FROM match_features
