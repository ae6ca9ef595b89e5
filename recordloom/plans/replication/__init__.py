"""Change data capture from external systems and replication lag monitoring."""
