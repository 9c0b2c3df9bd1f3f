"""Jobs: each reads the input tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one
``<table>.parquet`` per input table.
"""
