"""Fraud analytics for labelled card-payment transactions on Apache Spark.

The package is a set of DataFrame-to-DataFrame functions:

* ``functions``  - Column builders: exact half-up measures, bands, parsing of raw export text.
* ``operators``  - analyses over the typed transaction table (segment rates, profiling,
  rule scoring, window reports, KPIs, dashboard datasets, sketches, graph and model jobs).
* ``sources``    - table readers with declared schemas and append-only table writers.
* ``plans``      - end-to-end jobs that read tables from a folder and run an analysis.
* ``streaming``  - Structured Streaming jobs over landed export files.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
