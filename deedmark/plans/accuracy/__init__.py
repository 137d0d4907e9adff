"""Model accuracy reports based on logged holdout predictions."""
