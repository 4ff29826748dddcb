"""Relational operators built from Spark's own: dedup, ranking, fills, faults."""
