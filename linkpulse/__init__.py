"""linkpulse: network-interface telemetry analytics on Spark.

The package turns pipe-delimited interface telemetry (raw per-interface samples
and per-period summaries) into typed tables and reports, the same way in batch
and in Structured Streaming:

* ``sources``   read text exports, zipped exports, message topics and landed tables
* ``functions`` column expressions shared by every job (time buckets, framing, numbers)
* ``operators`` DataFrame -> DataFrame building blocks (parsing, framing, aggregates)
* ``sinks``     minute-partitioned Parquet, message topics and text reports
* ``plans``     batch jobs and named reports over the landed tables
* ``streaming`` micro-batch jobs over message topics, with checkpoints
"""

__version__ = "0.1.0"
