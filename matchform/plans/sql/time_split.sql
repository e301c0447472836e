SELECT *, CASE WHEN match_date < cutoff THEN 'train' WHEN match_date > cutoff THEN 'test' ELSE 'neither' END AS subset
FROM (
    SELECT
        comp, season, team, match_date, target,
        (
            SELECT min(match_date)
            FROM form_differences
            JOIN clean_match_log USING (comp, season, team, match_date)
            WHERE season = 2025 AND round_no = 19
        ) AS cutoff
    FROM match_features
)
