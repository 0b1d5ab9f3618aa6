"""taxilake: New York taxi trip analytics on Apache Spark.

The library loads monthly trip files and the zone lookup into partitioned
Parquet tables that are safe to reload, computes pickups per zone, weekly
totals and hour-by-weekday demand, shapes map-ready and chart-ready tables,
and answers report requests as they arrive, all with DataFrames, Spark SQL
and Structured Streaming.

Sub-packages:

- ``functions``: column expressions (calendar, week labels, weekday names,
  WKT shapes, request labels).
- ``sources``: readers and writers of raw files, tables and landing folders.
- ``operators``: DataFrame-in, DataFrame-out building blocks (conforming,
  filters, joins, aggregations, windows, sketches, graph ranking).
- ``plans``: the end-to-end jobs, each a function of DataFrames plus a
  ``*_job(spark, data_dir)`` entry point that reads the tables from a folder.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
