SELECT
    log_id, comp, season, team, opponent, match_date, kickoff, round_label, day_name, venue, match_result, gf, ga,
    if(isnan(xg), NULL, xg) AS xg, if(isnan(xga), NULL, xga) AS xga, if(isnan(poss), NULL, poss) AS poss, sh, sot,
    if(isnan(dist), NULL, dist) AS dist, match_report, attendance, formation, notes, scraped_at
FROM match_log
