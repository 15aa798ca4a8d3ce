"""marketlab: market-data analytics as composable Spark DataFrame jobs.

The package is organised by layer:

* ``functions``  - column expressions (flags, ratio changes, text extraction).
* ``operators``  - DataFrame -> DataFrame building blocks (positional windows,
  quantiles, statistics, clustering, classifiers, portfolio scoring, sentiment).
* ``sources``    - readers for raw files and stored tables, and table sinks.
* ``plans``      - end-to-end jobs per domain; each public job takes
  ``(spark, tables_dir)`` and returns a DataFrame.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
