"""Jobs: each reads the raw input tables from a folder and returns one result DataFrame.

Every job has the signature ``job(spark, tables_dir) -> DataFrame`` and reads
``<tables_dir>/<table>.parquet``.  Jobs that must also write zone tables write
them under the session's shared work folder (see ``sheenlab.session``).
"""
