SELECT * FROM holdout_log WHERE actual IN (0, 1) AND predicted IN (0, 1)
