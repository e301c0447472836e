WITH wanted AS (
    SELECT * FROM fold_scores WHERE candidate BETWEEN 0 AND 49 AND fold BETWEEN 0 AND 4
),
needed AS (
    SELECT run_id, CAST(fit_no // 5 AS INTEGER) AS candidate, CAST(fit_no % 5 AS INTEGER) AS fold
    FROM (SELECT run_id, unnest(range(250)) AS fit_no FROM (SELECT DISTINCT run_id FROM wanted))
),
last_attempts AS (
    SELECT *, count(*) OVER attempts AS n_attempts
    FROM wanted
    WINDOW attempts AS (PARTITION BY run_id, candidate, fold)
    QUALIFY fit_id = max(fit_id) OVER attempts
),
known AS (
    SELECT run_id, candidate, params AS settings
    FROM wanted
    WHERE params IS NOT NULL
    QUALIFY fit_id = max(fit_id) OVER (PARTITION BY run_id, candidate)
)
SELECT
    run_id, candidate, fold,
    CASE WHEN n_attempts IS NULL THEN 'missing' ELSE 'failed' END AS reason,
    coalesce(n_attempts, 0) AS n_attempts,
    unnest(settings)
FROM needed
LEFT JOIN last_attempts USING (run_id, candidate, fold)
LEFT JOIN known USING (run_id, candidate)
WHERE NOT coalesce(isfinite(train_score) AND isfinite(test_score), false)
