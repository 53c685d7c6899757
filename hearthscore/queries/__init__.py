"""Built-in queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Where a query can be
expressed in SQL, an equivalent DuckDB statement named after the function is defined next to it, and
the tests compare their results.
"""
