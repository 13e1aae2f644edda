"""geoloom: a PySpark engine for daily locality feeds.

It fetches REST endpoints that serve nested JSON, turns the bodies into flat,
clean, validated batches, lands them as date-partitioned Parquet, exposes each
day as a raw table and publishes deduplicated, date-stamped bronze snapshots.
Around that pipeline it offers the audits, histories and lookups a data team
runs over such a feed: fetch health, landing inventories, schema drift,
change intervals, hierarchy dimensions, place-name matching and streaming
variants of the main jobs.

Everything is expressed with the DataFrame API so that Catalyst plans the work;
Python touches row data only for HTTP and Unicode normalisation.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need no install of it."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
