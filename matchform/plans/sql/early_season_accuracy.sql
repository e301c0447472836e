SELECT
    recipe,
    count(*) FILTER (round_no <= 5) AS n_early,
    count(*) FILTER (round_no > 5) AS n_later,
    avg(CAST(actual = predicted AS DOUBLE)) FILTER (round_no <= 5) AS early_accuracy,
    avg(CAST(actual = predicted AS DOUBLE)) FILTER (round_no > 5) AS later_accuracy
FROM counted_predictions
WHERE round_no IS NOT NULL
GROUP BY recipe
