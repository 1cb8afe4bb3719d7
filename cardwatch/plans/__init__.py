"""The bank's Spark jobs, with one package per domain.

In each package, `queries.py` contains the entry points that take `(spark, data_dir)`. The other modules transform
DataFrames or operate on a `Warehouse`. The `.sql` files are reference queries that the tests compare the jobs against.
"""
