"""Declared schemas and readers of the stored tables.

Every reader declares its schema, so a file with extra columns or a changed
type fails loudly instead of being inferred differently. Paths are arguments;
`table_path` builds `<root>/<name>.parquet` for a folder of tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SOURCE_LEDGER_SCHEMA = T.StructType([
    T.StructField("src_row", T.LongType(), False),
    T.StructField("date", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("pl", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("pl_payment_way", T.StringType()),
    T.StructField("pl_category", T.StringType()),
    T.StructField("pl_detail", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("pl_purpose", T.StringType()),
    T.StructField("ex_type", T.StringType()),
    T.StructField("substitution_paied", T.BooleanType()),
    T.StructField("substitution_paid_date", T.DateType()),
])

# The twelve source columns besides the row number, in source order.
SOURCE_VALUE_COLUMNS = [f.name for f in SOURCE_LEDGER_SCHEMA.fields[1:]]

CORRECTION_LOG_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType) for f in SOURCE_LEDGER_SCHEMA.fields[1:]]
    + [T.StructField("updated_at", T.TimestampType(), False)]
)

BANK_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType(), False),
    T.StructField("observed_at", T.TimestampType(), False),
    T.StructField("balance", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("note", T.StringType()),
])


def table_path(root: str, name: str) -> str:
    """Location of table `name` in a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_source_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Scan the source ledger as stored, with its declared schema."""
    return spark.read.schema(SOURCE_LEDGER_SCHEMA).parquet(path)


def read_correction_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan the audit log of flag corrections."""
    return spark.read.schema(CORRECTION_LOG_SCHEMA).parquet(path)


def read_bank_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Scan the bank balance readings."""
    return spark.read.schema(BANK_SNAPSHOT_SCHEMA).parquet(path)
