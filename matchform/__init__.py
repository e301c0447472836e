"""Football match analytics on Spark: builds a match log, pre-match features, models and predictions from stored pages."""
