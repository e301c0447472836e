SELECT * FROM parsed_log WHERE update_id IS NOT NULL
