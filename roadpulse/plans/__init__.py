"""Whole jobs over a table root.

Each job is ``job(spark, root) -> DataFrame``: it reads the landed tables
under ``root`` (``<root>/<table>.parquet``), pins the session to UTC and
returns a lazy result. Jobs that write tables or run streams do so under a
fresh folder in the cluster's shared checkpoint folder and return what they
wrote, read back.
"""
