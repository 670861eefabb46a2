"""Order data sources: Parquet datasets, CSV files, URLs and landing directories."""
