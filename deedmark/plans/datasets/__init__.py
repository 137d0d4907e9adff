"""Model training datasets: features, time-based splits, encodings and their audits."""
