"""Named queries over a folder of Parquet tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write tables
use a new folder under ``spark.checkpoint.dir``; call the job in ``formbook.plans`` or
``formbook.streaming`` to choose the output path. The ``*_sql`` modules provide reference
implementations in plain DuckDB SQL, and the tests compare the two.
"""
