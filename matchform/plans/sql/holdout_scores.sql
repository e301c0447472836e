SELECT
    run_id, count(actual) AS n_rows, n_all - count(actual) AS n_ignored,
    avg(CAST(actual = predicted AS DOUBLE)) AS accuracy,
    coalesce(avg(CAST(actual AS DOUBLE)) FILTER (predicted = 1), 0) AS win_precision
FROM (SELECT run_id, count(*) AS n_all FROM holdout_log GROUP BY run_id)
LEFT JOIN counted_predictions USING (run_id)
GROUP BY run_id, n_all
