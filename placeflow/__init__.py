"""placeflow: location, event-stream and market analytics on Spark DataFrames.

The package turns raw feeds (status lines, order messages, address files,
point files, polygon layers, market tables and service logs) into typed
tables, reports and enrichments.  Every job is a function from DataFrames to
DataFrames, so the same transforms serve batch reads and Structured
Streaming micro-batches.

Layout:
    functions/  column expressions (geohash, haversine, WKT, text rules)
    operators/  DataFrame-to-DataFrame operators, grouped by workload
    sources/    readers, writers and the keyed statistics store
    plans/      named jobs over a folder of Parquet tables
    streaming/  Structured Streaming jobs built on the same operators
"""

__all__ = ["session"]
