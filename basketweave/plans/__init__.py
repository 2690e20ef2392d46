"""Predefined analyses of a grocery chain's sales and a local-business site's visits.

Each analysis takes a SparkSession and ``data_dir``, a folder of Parquet tables, and returns a
DataFrame. Analyses that write data accept an ``output`` folder, which defaults to a new folder
under the checkpoint directory.

In all results, an ``itemset`` or ``basket`` is a comma-separated string of ids in code-point order.
Ids are compared exactly. For deterministic results, the ``<NAME>_SQL`` constant next to the function
is an independent DuckDB reference query, and the tests compare the two.
"""
