"""The canonical ledger: dated source rows under the names the jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_source_ledger, table_path

# Source header -> canonical name, in source order.
CANONICAL_NAMES = [
    ("src_row", "src_row"),
    ("date", "date"),
    ("name", "name"),
    ("pl", "session"),
    ("amount", "amount"),
    ("pl_payment_way", "way"),
    ("pl_category", "category"),
    ("pl_detail", "details"),
    ("target", "target"),
    ("pl_purpose", "purpose"),
    ("ex_type", "type"),
    ("substitution_paied", "substitution_paid"),
]

LEDGER_COLUMNS = [c for _, c in CANONICAL_NAMES]

# The ten values that identify a source row when flags are written back.
MATCH_COLUMNS = ["date", "amount", "name", "session", "way", "category",
                 "details", "target", "purpose", "type"]
SOURCE_MATCH_COLUMNS = ["date", "amount", "name", "pl", "pl_payment_way", "pl_category",
                        "pl_detail", "target", "pl_purpose", "ex_type"]


def canonical_columns(raw: DataFrame) -> DataFrame:
    """Keep the twelve ledger columns under their canonical names; values untouched."""
    return raw.select(*[F.col(src).alias(dst) for src, dst in CANONICAL_NAMES])


def dated(raw: DataFrame) -> DataFrame:
    """Source rows that carry a booking date; every ledger job drops the rest."""
    return raw.where(F.col("date").isNotNull())


def undated(raw: DataFrame) -> DataFrame:
    """Source rows with no booking date."""
    return raw.where(F.col("date").isNull())


def ledger_from_source(raw: DataFrame) -> DataFrame:
    """Dated source rows with canonical names; the recorded pay-back date is dropped."""
    return canonical_columns(dated(raw))


def load_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Canonical ledger from `<root>/ledger_entries.parquet`."""
    return ledger_from_source(read_source_ledger(spark, table_path(root, "ledger_entries")))


def load_source(spark: SparkSession, root: str) -> DataFrame:
    """Source ledger as stored in `<root>/ledger_entries.parquet`."""
    return read_source_ledger(spark, table_path(root, "ledger_entries"))
