"""Default timestamps for jobs. No job reads the system clock, so runs are reproducible."""

NOW = "2025-07-01 00:00:00"
PERIOD_START = "2025-06-18 00:00:00"
PERIOD_END = "2025-06-30 00:00:00"
