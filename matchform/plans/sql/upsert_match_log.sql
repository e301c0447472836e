SELECT
    * EXCLUDE (log_id, scraped_at, update_id),
    CASE
        WHEN update_id IS NULL THEN 'kept'
        WHEN count(log_id) OVER versions = 0 THEN 'inserted'
        ELSE 'updated'
    END AS origin,
    update_id
FROM newest_log_rows
WINDOW versions AS (PARTITION BY comp, season, team, match_date)
QUALIFY row_number() OVER (versions ORDER BY scraped_at DESC, update_id DESC NULLS LAST) = 1
