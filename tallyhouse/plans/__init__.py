"""Batch processing for the warehouse, with one package per subject area.

Each module contains up to three kinds of function, in this order:

* plans, which transform input DataFrames into an output DataFrame;
* jobs, which take a ``Transaction`` and modify warehouse tables;
* queries, which take ``(spark, data_dir)`` and run a plan or job on a directory of input tables.
  Queries never modify that directory; any writes go to a scratch warehouse.
"""
