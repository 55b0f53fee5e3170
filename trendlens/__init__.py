"""trendlens: trending words per country from short social posts, on Spark.

The package is organised as plain DataFrame-to-DataFrame building blocks:

* ``functions`` - column expressions (text cleaning, tokenizing, formatting).
* ``sources``   - readers and writers for landed pages, tables, CSV, JSON, JDBC.
* ``operators`` - relational steps (counting, ranking, joins, merges, reports).
* ``plans``     - the pipelines a data team schedules, and job entry points.
* ``streaming`` - Structured Streaming versions of ingest and counting.
"""

__version__ = "0.1.0"
