-- Each sum is folded oldest first, because the order decides the last bit and so the rounding of ties.
SELECT
    comp, season, team, match_date,
    list_reduce(sh, lambda total, x: total + x) / len(sh) AS sh_form,
    list_reduce(sot, lambda total, x: total + x) / len(sot) AS sot_form,
    list_reduce(dist, lambda total, x: total + x) / len(dist) AS dist_form,
    list_reduce(gf, lambda total, x: total + x) / len(gf) AS gf_form,
    list_reduce(ga, lambda total, x: total + x) / len(ga) AS ga_form,
    list_reduce(xg, lambda total, x: total + x) / len(xg) AS xg_form,
    list_reduce(xga, lambda total, x: total + x) / len(xga) AS xga_form,
    list_reduce(poss, lambda total, x: total + x) / len(poss) AS poss_form
FROM (
    SELECT
        comp, season, team, match_date,
        list(CAST(c.sh AS DOUBLE)) FILTER (c.sh IS NOT NULL) OVER previous AS sh,
        list(CAST(c.sot AS DOUBLE)) FILTER (c.sot IS NOT NULL) OVER previous AS sot,
        list(CAST(c.dist AS DOUBLE)) FILTER (c.dist IS NOT NULL) OVER previous AS dist,
        list(CAST(c.gf AS DOUBLE)) FILTER (c.gf IS NOT NULL) OVER previous AS gf,
        list(CAST(c.ga AS DOUBLE)) FILTER (c.ga IS NOT NULL) OVER previous AS ga,
        list(CAST(c.xg AS DOUBLE)) FILTER (c.xg IS NOT NULL) OVER previous AS xg,
        list(CAST(c.xga AS DOUBLE)) FILTER (c.xga IS NOT NULL) OVER previous AS xga,
        list(CAST(c.poss AS DOUBLE)) FILTER (c.poss IS NOT NULL) OVER previous AS poss
    FROM clean_match_log AS c
    WINDOW previous AS (PARTITION BY comp, season, team ORDER BY match_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
