"""Data quality checks, violation queries, quarantine, profiling and load monitoring."""
