"""clickweave: clickstream analytics on Spark.

The package turns raw topic messages of a web shop into typed, enriched
events, stores them in a partitioned history table and a sorted serving
table, and reports on them. Every transformation is a plain
``DataFrame -> DataFrame`` function built from Spark's own operators, so the
same code serves batch jobs over stored tables and Structured Streaming
micro-batches.

Layout:

* ``functions``  column expressions (event-time parsing, text cleaning, ...)
* ``sources``    readers for the topic, the user dimension and stored tables
* ``sinks``      writers for the lakehouse, serving, topic and JDBC targets
* ``operators``  DataFrame transformations (parse, enrich, reports, metrics)
* ``plans``      complete jobs that read a table folder and return a result
* ``streaming``  Structured Streaming jobs built on the same operators
"""

__version__ = "0.1.0"
