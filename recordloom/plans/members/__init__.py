"""Member records from multiple source systems and their consolidated master records."""
