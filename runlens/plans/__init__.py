"""Named end-to-end queries over a folder of stored tables.

Each query is a function of ``(spark, folder)`` that reads the tables it
needs from ``folder``, applies the operators, and returns a DataFrame:
``rollup_queries`` (analytics API and dashboard), ``lake_queries`` (raw
table, history and pipeline metrics), ``wire_queries`` (topic records) and
``stream_queries`` (streaming jobs run until caught up). ``store_queries``
runs the API queries over a rollup store folder instead, and ``run`` is the
command line for any of them.
Parameters have defaults so that every query runs as it stands; pass other
values as keyword arguments. Queries whose result can be stated in SQL keep
that SQL beside them, in DuckDB's dialect, as an independent statement of
what they return.
"""
