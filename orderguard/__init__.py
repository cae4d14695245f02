"""Order screening and fraud reporting on Apache Spark.

The package scores shop orders against configurable fraud rules (in batch and
with Structured Streaming), stores orders and master data once per key, loads
day-partitioned warehouse tables and builds a star schema with fraud marts.

Sub-packages:

* ``functions``  - column-level building blocks (parsing, cleaning, JSON codecs).
* ``operators``  - DataFrame -> DataFrame operators (rules, keyed writes, checks,
  aggregations, reports, the fraud classifier).
* ``sources``    - readers and writers of tables, order messages and the warehouse.
* ``plans``      - end-to-end jobs over a folder of tables: each takes
  ``(spark, root)`` and returns a DataFrame.
* ``streaming``  - the streaming consumer: scoring, storing, alerting.
"""

__all__ = ["config", "schemas", "session"]
