"""Column-level building blocks: run dates, column names, name keys, JSON shapes."""
