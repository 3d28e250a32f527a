"""Ready-made queries over the stored tables: each takes ``(spark, base_dir)``.

``base_dir`` is the folder holding the service's Parquet tables. Every query
pins the session to UTC and returns a lazy DataFrame; nothing is collected.
"""
