SELECT
    f.comp, f.season, f.team, f.opponent, f.match_date, f.kickoff, f.round_label, f.day_name, f.venue,
    f.match_result, f.gf, f.ga, if(isnan(f.xg), NULL, f.xg) AS xg, if(isnan(f.xga), NULL, f.xga) AS xga,
    if(isnan(f.poss), NULL, f.poss) AS poss, s.sh, s.sot, if(isnan(s.dist), NULL, s.dist) AS dist, f.match_report
FROM fixture_rows AS f
JOIN shooting_rows AS s
    ON s.team = f.team AND s.season = f.season
    AND s.match_date IS NOT DISTINCT FROM f.match_date
    AND s.kickoff IS NOT DISTINCT FROM f.kickoff
    AND s.comp IS NOT DISTINCT FROM f.comp
    AND s.round_label IS NOT DISTINCT FROM f.round_label
    AND s.day_name IS NOT DISTINCT FROM f.day_name
    AND s.venue IS NOT DISTINCT FROM f.venue
    AND s.match_result IS NOT DISTINCT FROM f.match_result
    AND s.gf IS NOT DISTINCT FROM f.gf
    AND s.ga IS NOT DISTINCT FROM f.ga
    AND s.opponent IS NOT DISTINCT FROM f.opponent
    AND s.match_report IS NOT DISTINCT FROM f.match_report
    AND if(isnan(s.xg), NULL, s.xg) IS NOT DISTINCT FROM if(isnan(f.xg), NULL, f.xg)
