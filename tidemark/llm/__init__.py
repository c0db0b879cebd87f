"""Training-data operators: deduplication, decontamination, quality, tokens, sharding and chat formatting.

Every operator takes DataFrames and returns DataFrames (or columns), and has a
``*_job(spark, tables_dir)`` that applies it to the stored tables.  Per-row
Python works on Arrow batches inside Spark tasks; grouping, joining and
counting are Spark's.
"""

from pyspark import cloudpickle

import tidemark

# Functions travel with their code, so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(tidemark)
