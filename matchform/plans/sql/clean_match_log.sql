SELECT * EXCLUDE (update_id, scraped_at) FROM newest_log_rows WHERE log_id IS NOT NULL
