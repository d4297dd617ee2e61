"""Runnable jobs.  Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding one ``<table>.parquet`` per input table.
Jobs that maintain a stored table write it under the session's store root
(``revsift.session.store_root``) and return what they wrote.

Several jobs carry an SQL statement (a module constant ending in ``_SQL``)
that states the same result over the same tables for DuckDB; the tests
compare the two.
"""
