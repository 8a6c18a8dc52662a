"""keelson: market, banking, retail, log and Q&A data jobs as Spark DataFrame operators.

Operators are plain ``DataFrame -> DataFrame`` functions. Jobs in :mod:`keelson.plans`
compose them over a folder of Parquet tables, and :mod:`keelson.streaming` holds the
Structured Streaming jobs.
"""

__version__ = "0.1.0"
