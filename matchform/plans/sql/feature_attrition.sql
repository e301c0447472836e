SELECT
    comp, season, n_raw, coalesce(n_clean, 0) AS n_clean,
    coalesce(n_mirrored, 0) AS n_mirrored, coalesce(n_home, 0) AS n_home,
    coalesce(n_model, 0) AS n_model, coalesce(n_unplayed, 0) AS n_unplayed, coalesce(n_promoted, 0) AS n_promoted
FROM (SELECT comp, season, count(*) AS n_raw FROM match_log GROUP BY ALL)
LEFT JOIN (SELECT comp, season, count(*) AS n_clean FROM clean_match_log GROUP BY ALL) USING (comp, season)
LEFT JOIN (
    SELECT comp, season, count(*) AS n_mirrored, count(*) FILTER (venue = 'Home') AS n_home
    FROM form_differences
    GROUP BY ALL
) USING (comp, season)
LEFT JOIN (
    SELECT
        comp, season, count(*) AS n_model,
        count(*) FILTER (match_result IS NULL) AS n_unplayed,
        count(*) FILTER (promoted_matchup <> 0) AS n_promoted
    FROM match_features
    GROUP BY ALL
) USING (comp, season)
