"""Jobs over a table folder: each takes ``(spark, tables_dir)`` and returns a lazy DataFrame.

These are the units a scheduler runs. They read the folder's Parquet tables, call the
operators and plans of the library, and leave execution to the caller.
"""
