"""souk: purchase analytics, recommendation, classification, online regression
and vehicle-position jobs written as PySpark DataFrame and Structured
Streaming plans.

Subpackages:

* ``sources``   -- readers and parsers for the raw inputs (text lines, tables,
  JSON payloads, broker records, JDBC).
* ``functions`` -- column-expression helpers (validation patterns, vector
  arithmetic, coordinate shifts, metric formulas).
* ``operators`` -- DataFrame-to-DataFrame building blocks (aggregates, top-k,
  ranking metrics, feature preparation, trainers).
* ``plans``     -- end-to-end batch jobs that read a folder of tables.
* ``streaming`` -- Structured Streaming jobs with checkpointed state.
"""

__version__ = "0.1.0"
