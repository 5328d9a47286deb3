"""Query plans: named jobs over a data folder, each returning a DataFrame.

Every job takes ``(spark, data_dir)`` plus optional parameters and reads the
tables it needs from ``data_dir``.  Jobs with an exact answer carry a DuckDB
statement of that answer as a module constant ending in ``_SQL``; the tests
compare the two.
"""
