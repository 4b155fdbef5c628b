"""Relational building blocks: temporal joins, windows, table changes, lookups."""
