"""Instalment-purchase decisions on Spark.

The package turns stored shop pages and harvested offers into a priced
smartphone catalogue, decodes packed blacklist dumps, CSV exports and a keyed
JSON topic into a customer blacklist, and decides purchase requests against
both, with responses, an audit log and error rows for unusable input.

Layout:

* ``functions``  – column expressions (text, binary, JSON, time helpers).
* ``sources``    – readers and writers at the edges (Parquet, CSV, JDBC, Kafka,
  packed dump files).
* ``operators``  – ``DataFrame -> DataFrame`` building blocks.
* ``plans``      – jobs and reports over named tables, each taking
  ``(spark, base_dir)``.
* ``streaming``  – Structured Streaming versions of the ingest and decision jobs.
"""

__version__ = "0.1.0"
