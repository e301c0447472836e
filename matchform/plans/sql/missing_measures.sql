SELECT
    comp, season, measure, count(*) AS n_rows,
    count(*) FILTER (isfinite(amount) IS NOT TRUE) AS n_missing,
    count(match_result) FILTER (isfinite(amount) IS NOT TRUE) AS n_missing_played,
    n_missing / n_rows AS missing_share
FROM (
    SELECT
        comp, season, match_result,
        unnest(['sh', 'sot', 'dist', 'gf', 'ga', 'xg', 'xga', 'poss']) AS measure,
        unnest([sh, sot, dist, gf, ga, xg, xga, poss]) AS amount
    FROM match_log
)
GROUP BY comp, season, measure
