"""End-to-end ledger jobs.

Each public function named like a job takes a Spark session and the folder
holding the tables (``ledger_entries.parquet`` and, where used,
``correction_log.parquet`` and ``bank_snapshots.parquet``) and returns a
DataFrame. The building blocks they compose take and return DataFrames.
"""
