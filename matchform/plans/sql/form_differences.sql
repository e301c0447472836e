WITH sides AS (SELECT * FROM clean_match_log JOIN rolling_form USING (comp, season, team, match_date))
SELECT
    c.comp, c.season, c.team, c.match_date, c.opponent, c.venue,
    round_even((c.sh_form - m.sh_form) * 100, 0) / 100 + 0.0 AS sh_diff,
    c.sot_form - m.sot_form AS sot_diff,
    c.dist_form - m.dist_form AS dist_diff,
    c.gf_form - m.gf_form AS gf_diff,
    c.ga_form - m.ga_form AS ga_diff,
    round_even((c.xg_form - m.xg_form) * 100, 0) / 100 + 0.0 AS xg_diff,
    round_even((c.xga_form - m.xga_form) * 100, 0) / 100 + 0.0 AS xga_diff,
    c.poss_form - m.poss_form AS poss_diff
FROM sides AS c
JOIN sides AS m
    ON (m.comp, m.season, m.match_date, m.team, m.opponent) = (c.comp, c.season, c.match_date, c.opponent, c.team)
