"""Sources: the feed's tables, REST endpoints, fetch-log replay and landed raw tables."""
