"""Named jobs over the raw tables of a data folder.

Each job is a function ``(spark, data_dir) -> DataFrame``. ``data_dir`` holds
the raw tables as ``<name>.parquet``. Jobs that must persist a table write it
under the session's ``spark.checkpoint.dir`` and return what they wrote.
"""
