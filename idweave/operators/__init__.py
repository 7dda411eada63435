"""Reusable relational operators built from Spark joins and aggregations."""
