"""Named jobs over a folder of event tables.

Each module holds the jobs of one area.  A job has an operator form that takes
DataFrames and parameters, and a ``*_job(spark, tables_dir)`` form that reads
the tables it needs with their declared schemas and runs with the default
parameters.
"""
