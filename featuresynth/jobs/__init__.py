"""One function per named query; each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the delivered tables as ``{name}.parquet``. Jobs that write (exports,
loads, models, streams) write under a fresh folder inside the session's checkpoint folder.
"""
