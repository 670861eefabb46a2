"""Builders for scalar Spark SQL expressions.

Each function takes SQL expressions and returns one. Using strings instead of ``Column`` lets the
DataFrame operators share one definition with the catalog views, which Spark stores as SQL.
"""
