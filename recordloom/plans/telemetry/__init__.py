"""Device telemetry jobs: duplicate deliveries, clock resets, free-form metrics and time series."""
