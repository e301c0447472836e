SELECT p.log_id, p.comp, p.season, p.team, coalesce(p.reason, 'superseded') AS reason, kept.log_id AS kept_log_id
FROM parsed_log AS p
LEFT JOIN clean_match_log AS kept
    ON (kept.comp, kept.season, kept.team) = (p.comp, p.season, p.short_team)
    AND kept.match_date = CASE WHEN p.reason IS NULL THEN p.match_day END
WHERE p.log_id IS NOT NULL AND kept.log_id IS DISTINCT FROM p.log_id
