"""matchform: one-day cricket match tables and pre-match form features on Spark.

The package turns landed ball-by-ball match documents into

* per-delivery, per-over and per-innings tables (``operators.deliveries``,
  ``operators.scorecards``),
* a base table with one row per decided match (``operators.matches``),
* recency-weighted, strictly pre-match team form and the feature table built
  from it (``operators.decay``, ``operators.form``),
* reports and data-quality tables over those (``operators.reports``,
  ``operators.quality``),

plus batch jobs that store them (``plans``) and streaming jobs that keep them
current as documents land (``streaming``).  Every function takes and returns
Spark DataFrames; the work runs as Spark joins, aggregations and windows.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
