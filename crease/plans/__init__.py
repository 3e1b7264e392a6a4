"""Jobs: each reads the input tables of a folder and returns one result table.

A job is a function ``job(spark, tables)`` where ``tables`` is the folder
holding ``ball_feed``, ``team_sheets``, ``batting_careers`` and
``bowling_careers`` as Parquet.  Jobs only wire operators together; the
logic lives in ``crease.operators``.  Where a result can be stated in
SQL, the module carries that SQL as a constant named after the job
(``<JOB>_SQL``, DuckDB dialect, the four tables as views) so tests can
check the Spark plan against an independent engine.
"""
