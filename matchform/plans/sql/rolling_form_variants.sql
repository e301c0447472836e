SELECT
    comp, season, team, match_date, 'last3' AS form_kind,
    avg(sh) OVER last3 AS sh_form,
    avg(sot) OVER last3 AS sot_form,
    avg(dist) OVER last3 AS dist_form,
    avg(gf) OVER last3 AS gf_form,
    avg(ga) OVER last3 AS ga_form,
    avg(xg) OVER last3 AS xg_form,
    avg(xga) OVER last3 AS xga_form,
    avg(poss) OVER last3 AS poss_form
FROM clean_match_log
WINDOW last3 AS (PARTITION BY comp, season, team ORDER BY match_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
UNION ALL
SELECT
    comp, season, team, match_date, 'last10' AS form_kind,
    CASE WHEN count(sh) OVER last10 >= 3 THEN avg(sh) OVER last10 END AS sh_form,
    CASE WHEN count(sot) OVER last10 >= 3 THEN avg(sot) OVER last10 END AS sot_form,
    CASE WHEN count(dist) OVER last10 >= 3 THEN avg(dist) OVER last10 END AS dist_form,
    CASE WHEN count(gf) OVER last10 >= 3 THEN avg(gf) OVER last10 END AS gf_form,
    CASE WHEN count(ga) OVER last10 >= 3 THEN avg(ga) OVER last10 END AS ga_form,
    CASE WHEN count(xg) OVER last10 >= 3 THEN avg(xg) OVER last10 END AS xg_form,
    CASE WHEN count(xga) OVER last10 >= 3 THEN avg(xga) OVER last10 END AS xga_form,
    CASE WHEN count(poss) OVER last10 >= 3 THEN avg(poss) OVER last10 END AS poss_form
FROM clean_match_log
WINDOW last10 AS (PARTITION BY comp, season, team ORDER BY match_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
UNION ALL
SELECT
    comp, season, team, match_date, 'last5_carried' AS form_kind,
    avg(sh) OVER last5_carried AS sh_form,
    avg(sot) OVER last5_carried AS sot_form,
    avg(dist) OVER last5_carried AS dist_form,
    avg(gf) OVER last5_carried AS gf_form,
    avg(ga) OVER last5_carried AS ga_form,
    avg(xg) OVER last5_carried AS xg_form,
    avg(xga) OVER last5_carried AS xga_form,
    avg(poss) OVER last5_carried AS poss_form
FROM clean_match_log
WINDOW last5_carried AS (PARTITION BY comp, team ORDER BY season, match_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
