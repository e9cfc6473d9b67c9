"""Statistical models fitted to the readings with distributed aggregates."""
