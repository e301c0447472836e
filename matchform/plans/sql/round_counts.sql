SELECT
    round_label, count(*) AS n_rows,
    CAST(row_number() OVER (ORDER BY count(*) DESC, round_label) AS INTEGER) AS place
FROM match_log
WHERE round_label IS NOT NULL
GROUP BY round_label
