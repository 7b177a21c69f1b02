"""Every job as a function of a session and a dataset folder.

A dataset holds one Parquet table for each name in `schemas.TABLES`. These functions never write to
it: a job that needs a target gets a new one in the shared checkpoint folder, and a job that needs
the network is answered from the dataset's recorded calls.

Where a constant ending in `_SQL` follows a function, it states the same result independently, for
DuckDB in UTC over views named after the tables. The tests hold the two together.
"""
