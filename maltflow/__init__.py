"""maltflow: a brewery-directory lakehouse built on Spark.

The library turns a paged JSON feed of breweries into analysis-ready tables in
three layers (Bronze raw records, Silver cleaned and partitioned records, Gold
aggregates), and answers reporting, quality, history, geography, entity and
run-log questions over those tables.  Every transform is a DataFrame function
made of built-in Spark expressions, so Catalyst plans it and Tungsten runs it.

Subpackages:

* ``functions``  column expressions (text keys, timestamps, coordinates)
* ``sources``    readers and writers (tables, feed pages, JSON, Parquet, logs)
* ``operators``  DataFrame -> DataFrame transforms
* ``plans``      jobs: one function ``(spark, root)`` per published query
* ``streaming``  Structured Streaming versions of the landing and refining jobs
"""

__version__ = "0.1.0"
