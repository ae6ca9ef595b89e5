"""Insurance policies and products, ingested as JSON Lines."""
