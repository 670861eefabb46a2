"""Order analytics on Spark: from dirty CSV extracts to a validated star schema and reports."""

__version__ = "0.1.0"
