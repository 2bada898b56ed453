"""aerowx: flight-delay and weather analytics on Apache Spark.

The package turns raw flight-board and weather feeds into typed tables,
reduces repeated board snapshots to each flight's latest state, derives
delays, and attaches to every flight the weather observation nearest in
time, all as DataFrame plans that Catalyst optimises and Spark runs in
parallel.

Layout:

* ``functions`` -- column expressions (strict text parsing, time arithmetic).
* ``operators`` -- generic DataFrame operators (deterministic dedup,
  nearest-time and as-of joins, ordered-sequence scans, range aggregates).
* ``sources`` -- readers and writers (Parquet tables, landed JSON arrays,
  raw payloads, CSV, external catalog tables).
* ``plans`` -- the domain jobs built from those pieces.
* ``streaming`` -- incremental and Structured Streaming variants.
* ``queries`` -- one function per named query taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
