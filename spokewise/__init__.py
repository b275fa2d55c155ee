"""spokewise: load, keep and report on bicycle trip records with Spark.

The library cleans a raw trip source into Parquet partitioned by UTC date and hour,
replaces days repeatably, backfills and catches up many days in one job, merges later
revisions of trip records, registers the dataset as an external table, and reports on
it with built-in DataFrame operators.
"""
