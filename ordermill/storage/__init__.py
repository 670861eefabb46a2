"""Storage layer: Parquet tables with atomic commits, registered in the Spark catalog."""
