"""skyroute: aviation network analytics on Apache Spark.

Raw exports of airlines, aircraft types, airports and routes move through
landing -> bronze -> silver -> gold zones.  Every stage is a DataFrame plan:
cleansing, deduplication and validation at silver; route distances, fleet
composition, airport connectivity, network graph measures and per-country
totals at gold; watermark-driven incremental extracts, audit columns and
Structured Streaming variants of the loads.

Subpackages:

* ``functions`` - column expressions (presence test, integer reading,
  haversine distance, equipment tokens, value sanitizing).
* ``operators`` - DataFrame -> DataFrame transforms (cleansing, airport
  resolution, reports, network measures, audits, watermarks).
* ``sources`` - readers and writers (bronze tables, landing CSV files,
  external catalog tables, versioned control tables).
* ``plans`` - multi-stage jobs (landing -> bronze -> silver -> gold).
* ``streaming`` - Structured Streaming jobs for the same loads.
"""

__version__ = "0.1.0"
