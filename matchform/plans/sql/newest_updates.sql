SELECT * EXCLUDE (log_id) FROM newest_log_rows WHERE update_id IS NOT NULL
