"""Predefined jobs that run on a directory of raw Parquet tables.

Every public function in this package's job modules takes `(spark, data_dir)` and returns a
DataFrame. Jobs that use intermediate files, tables or streams write them to a new directory
under `spark.checkpoint.dir`.

A job module's companion `<module>_sql.py` defines its expected results in DuckDB SQL. The tests
compare the Spark output against these reference queries.
"""
