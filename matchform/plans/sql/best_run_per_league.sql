SELECT comp, run_id, recipe, n_rows, accuracy, candidate, mean_test_score
FROM (
    SELECT comp, run_id, recipe, count(*) AS n_rows, count(*) FILTER (actual = predicted) / count(*) AS accuracy
    FROM counted_predictions
    GROUP BY comp, run_id, recipe
)
LEFT JOIN (SELECT * FROM top_candidates WHERE place = 1) USING (run_id)
QUALIFY row_number() OVER (PARTITION BY comp ORDER BY accuracy DESC, n_rows DESC, run_id, recipe) = 1
