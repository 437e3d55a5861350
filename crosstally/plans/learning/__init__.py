"""Statistical models and their evaluation metrics."""
