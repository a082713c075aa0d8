"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a directory of input tables and is never modified. Queries that write tables use a new lake in the
shared scratch directory and return the data read back from it. The reference SQL in ``sql/`` defines the expected
result of each exact query, and the tests compare the two.
"""
