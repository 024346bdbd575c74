"""Jobs and reports exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a warehouse root or a directory with one ``<table>.parquet`` per table. It is read-only: queries that
write use a sandbox in the cluster's shared directory. Dates and other options are keyword arguments.
"""
