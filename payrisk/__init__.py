"""payrisk: payment-fraud analytics on Apache Spark.

The library is a set of DataFrame functions (``operators``), column
expressions (``functions``), readers and writers (``sources``), multi-step
jobs over a folder of tables (``plans``) and Structured Streaming jobs
(``streaming``).  Every function is lazy: it returns a DataFrame plan and
leaves execution to Spark.
"""

__version__ = "0.1.0"
