"""DataFrame operators: flattening, name cleaning, validation, dedup, runs, intervals, graphs."""
