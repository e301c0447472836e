"""Training, tuning, persistence and inference for tree ensembles."""
