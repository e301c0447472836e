SELECT
    target,
    count(f.comp) AS n_rows,
    count(f.comp) / nullif(sum(count(f.comp)) OVER (), 0) AS row_share,
    CASE sign(2 * count(f.comp) - sum(count(f.comp)) OVER ())
        WHEN 1 THEN 'majority' WHEN -1 THEN 'minority' ELSE 'tied'
    END AS class_role
FROM (VALUES (0), (1)) AS classes (target)
LEFT JOIN match_features AS f USING (target)
GROUP BY target
