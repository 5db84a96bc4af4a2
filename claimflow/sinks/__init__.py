"""Sinks: per-load tables, versioned target snapshots and the relational export."""
