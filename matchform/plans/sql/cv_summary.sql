WITH last_fits AS (
    SELECT * FROM fold_scores QUALIFY fit_id = max(fit_id) OVER (PARTITION BY run_id, candidate, fold)
),
checked AS (
    SELECT
        *,
        count(*) OVER folds = 5
            AND count(*) FILTER (isfinite(train_score) AND isfinite(test_score)) OVER folds = 5 AS whole
    FROM last_fits
    WINDOW folds AS (PARTITION BY run_id, candidate)
),
means AS (
    SELECT
        run_id, candidate, CAST(count(*) AS INTEGER) AS n_folds,
        avg(train_score) FILTER (whole) AS mean_train_score,
        avg(test_score) FILTER (whole) AS mean_test_score,
        stddev_pop(test_score) FILTER (whole) AS std_test_score
    FROM checked
    GROUP BY run_id, candidate
)
SELECT *, CAST(rank() OVER best_first AS INTEGER) AS test_rank
FROM means
WINDOW best_first AS (PARTITION BY run_id ORDER BY round(mean_test_score, 9) DESC NULLS LAST)
