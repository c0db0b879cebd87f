"""tidemark: event analytics on Spark.

Plain ``DataFrame -> DataFrame`` operators for clickstream, ad, login, order,
sensor and app-log analysis, with batch and Structured Streaming forms.  The
``plans`` package wires operators to named jobs over a folder of Parquet
tables; ``streaming`` holds the restartable stream jobs.
"""

__version__ = "0.1.0"
