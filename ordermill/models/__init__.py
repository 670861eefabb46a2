"""The raw table, three staging models and four marts that make up the order star schema."""
