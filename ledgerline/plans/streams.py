"""Streaming jobs over the ledger folder, run until every available file is processed.

Each job keeps its checkpoint and result table in a folder of its own under
the shared checkpoint folder, so a later run picks up only new files. A ledger
table stored as a folder of part files is streamed as it is. A table stored as a
single file is rewritten when rows are added, which a file stream would not see;
its new rows are first set down as files of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import job_folder
from ledgerline.sinks import fs
from ledgerline.sources.ledger import load_source
from ledgerline.sources.tables import SOURCE_LEDGER_SCHEMA, table_path
from ledgerline.streaming import ledger_stream as S

def _stream(spark: SparkSession, root: str, folder: str) -> DataFrame:
    table = table_path(root, "ledger_entries")
    if not fs.is_folder(spark, table):
        arrivals = f"{folder}/arrivals"
        new = load_source(spark, root)
        if fs.exists(spark, arrivals):
            seen = spark.read.schema(SOURCE_LEDGER_SCHEMA).parquet(arrivals).select("src_row")
            new = new.join(seen, "src_row", "left_anti")
        new.write.mode("append").parquet(arrivals)
        table = arrivals
    return S.ledger_stream(spark, table)


def _result(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """A job's result table; empty if no file has arrived yet."""
    return spark.read.schema(schema).parquet(table) if fs.exists(spark, table) else spark.createDataFrame([], schema)


def incremental_ledger_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append ledger rows not yet ingested to the canonical table; returns the table."""
    folder = job_folder(spark, "incremental_ingest", root)
    S.ingest_stream(_stream(spark, root, folder), f"{folder}/table", f"{folder}/checkpoint")
    return S.read_ingested(spark, f"{folder}/table", S.INGEST_COLUMNS)


def streaming_running_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All-time running P&L and cash per row, kept current from the streamed ledger."""
    folder = job_folder(spark, "streaming_running_ledger", root)
    S.running_ledger_stream(_stream(spark, root, folder), f"{folder}/balances", f"{folder}/checkpoint")
    return S.running_ledger_view(spark, f"{folder}/balances")


def streaming_monthly_pl(spark: SparkSession, root: str) -> DataFrame:
    """Monthly P&L totals maintained from the streamed ledger."""
    folder = job_folder(spark, "streaming_monthly_pl", root)
    S.monthly_pl_stream(_stream(spark, root, folder), f"{folder}/table", f"{folder}/checkpoint")
    return _result(spark, f"{folder}/table", "yearmon DATE, rows BIGINT, pl_mon BIGINT")


def streaming_outstanding_advances(spark: SparkSession, root: str) -> DataFrame:
    """Per payer, open advances maintained from the streamed ledger."""
    folder = job_folder(spark, "streaming_outstanding_advances", root)
    S.outstanding_advances_stream(_stream(spark, root, folder), f"{folder}/table", f"{folder}/checkpoint")
    return _result(spark, f"{folder}/table", "name STRING, open_rows BIGINT, open_amount BIGINT")
