"""tatami: grappling competition records on Spark.

The library turns stored web pages of a competition-records site into normalised
athlete, match and performance tables, validates and publishes them as snapshots, and
computes the win, finish and method reports a dashboard shows. Every step is a plain
function from DataFrames to DataFrames (or Columns), so it composes with the rest of a
Spark job and lets Catalyst plan the whole thing.

Sub-packages:

* ``functions``  Column expressions: finishing methods, result inversion, exact percentages,
  name and URL building, HTML cell parsing helpers.
* ``sources``    Reading and writing page tables, snapshots (Parquet, CSV) and JDBC tables.
* ``operators``  DataFrame operators: HTML table rows, bout extraction, link discovery,
  identity resolution, dense ids, aggregates, validation and schema evolution.
* ``plans``      End-to-end jobs over a folder of tables: reports, extraction, load.
* ``streaming``  Continuous ingestion of newly saved pages.
"""

__version__ = "0.1.0"
