"""Named jobs over a folder of Parquet tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the raw
tables it needs from ``data_dir`` and returns its result lazily.  Modules keep,
next to the jobs, DuckDB SQL that states the same result independently; the
tests compare the two.
"""
