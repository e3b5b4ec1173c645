"""routewise: customer-record ingestion, validation and routing on Apache Spark.

The library publishes CSV exports as JSON messages, parses messages against a
fixed customer schema, checks each free-text location against a city
dictionary with broadcast equi-joins, and routes records under two policies
("strict" and "total") to JSON folders, topics, REST-backed tables or JDBC
tables, in batch or as Structured Streaming queries.

Every transform is a ``DataFrame -> DataFrame`` function that works the same on
batch and streaming input; I/O lives in :mod:`routewise.sources`,
:mod:`routewise.sinks` and :mod:`routewise.streaming`.
"""

__version__ = "0.1.0"
