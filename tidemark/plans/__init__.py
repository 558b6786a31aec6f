"""Complete jobs over the shop's feeds: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a folder holding one ``{table}.parquet`` per feed.
"""
