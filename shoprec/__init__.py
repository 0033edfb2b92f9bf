"""shoprec: retail clickstream features, recommendation and monitoring on Spark.

The library is organised by role:

* ``sources``   - table schemas, readers and sinks (Parquet, CSV, JSON logs).
* ``functions`` - column helpers and distributed building blocks (lenient
  parsing, skew-safe ordered scans, blocked top-k scoring, statistics).
* ``operators`` - DataFrame-to-DataFrame feature, model and metric operators.
* ``plans``     - jobs that read named tables from a folder and compose operators.
* ``streaming`` - Structured Streaming versions of the online jobs.
"""

__version__ = "0.1.0"
