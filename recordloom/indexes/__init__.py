"""Index tables that are partitioned and sorted on write so that queries scan only a subset."""
