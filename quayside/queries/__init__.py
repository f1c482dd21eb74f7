"""Queries that run each job and report end to end on a recorded dataset. All take ``(spark, data_dir)``.

``data_dir`` contains these read-only Parquet tables:

* ``landed_files``, ``quoted_files``, ``sheet_files``: uploads, each with its ``content``;
* ``notifications`` and ``job_runs``: the messages and manual runs that reference those uploads;
* ``stored_artists`` and ``snapshot_artists``: the previously loaded table and its snapshot.

A query that loads files or modifies a table first replays its inputs into a fresh ``Workspace``,
then runs the job there and returns the job's output.

Most queries have a matching constant ending in ``_SQL``: an independent reference implementation in
DuckDB SQL, over views named after the tables. The tests compare the two results.
"""
