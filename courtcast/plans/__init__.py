"""Jobs: functions that take a Spark session and a directory of input tables and return a DataFrame.

A job that writes data takes the output directory as a third argument, defaulting to a new directory under
`spark.checkpoint.dir`. Each module has a companion `*_sql.py` with equivalent DuckDB queries where SQL can express them.
"""
