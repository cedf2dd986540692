"""Ready-to-run jobs over a tables folder.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<table>.parquet`` and returns a DataFrame; jobs that write
tables or run streams keep their outputs under the session's checkpoint root.
"""
