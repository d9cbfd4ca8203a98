"""Predefined jobs and reports. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables listed in :mod:`footfall.sources.datasets`. If a result can be expressed in SQL, the
function is followed by a DuckDB reference query in a constant ending in ``_SQL``, and the tests compare the two.
"""
