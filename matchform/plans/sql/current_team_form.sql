WITH so_far AS (
    SELECT *
    FROM clean_match_log
    QUALIFY match_date <= max(match_date) FILTER (match_result IS NOT NULL) OVER (PARTITION BY comp, season, team)
),
counted_back AS (
    SELECT *, row_number() OVER (PARTITION BY comp, season, team ORDER BY match_date DESC) AS ago FROM so_far
)
SELECT
    comp, season, team, max(match_date) AS last_played, CAST(count(*) AS INTEGER) AS n_matches,
    avg(sh ORDER BY match_date) FILTER (ago <= 5) AS sh_form,
    avg(sot ORDER BY match_date) FILTER (ago <= 5) AS sot_form,
    avg(dist ORDER BY match_date) FILTER (ago <= 5) AS dist_form,
    avg(gf ORDER BY match_date) FILTER (ago <= 5) AS gf_form,
    avg(ga ORDER BY match_date) FILTER (ago <= 5) AS ga_form,
    avg(xg ORDER BY match_date) FILTER (ago <= 5) AS xg_form,
    avg(xga ORDER BY match_date) FILTER (ago <= 5) AS xga_form,
    avg(poss ORDER BY match_date) FILTER (ago <= 5) AS poss_form,
    CAST(coalesce(min(ago) FILTER ((match_result IN ('W', 'D')) IS NOT TRUE) - 1, count(*)) AS INTEGER) AS streak
FROM counted_back
GROUP BY comp, season, team
