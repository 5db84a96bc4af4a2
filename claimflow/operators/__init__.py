"""Operators: routing, row typing and quarantine, dedup, the ordered upsert, audit tables."""
