"""Sinks: dated landing, raw day tables, bronze snapshots and their history, compaction."""
