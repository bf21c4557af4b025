"""Built-in reports over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a job
write its output under the session's shared directory. The ``*_sql`` modules are independent
reference implementations in DuckDB SQL, which the tests compare with the Spark results.
"""
