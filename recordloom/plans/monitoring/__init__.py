"""Statistics sampled from database servers and their collections."""
