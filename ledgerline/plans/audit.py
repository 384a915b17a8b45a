"""The audit log of flag corrections: pairing rows with the source, history, retries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.matching import copy_numbers, with_match_key
from ledgerline.session import job_folder
from ledgerline.sources.ledger import SOURCE_MATCH_COLUMNS, dated, load_source
from ledgerline.sources.tables import CORRECTION_LOG_SCHEMA, read_correction_log, table_path

LOG_COLUMNS = [f.name for f in CORRECTION_LOG_SCHEMA.fields]


def load_log(spark: SparkSession, root: str) -> DataFrame:
    return read_correction_log(spark, table_path(root, "correction_log"))


def first_source_match_of(source: DataFrame) -> DataFrame:
    """Pair each dated row with the first equal source row and number its copies.

    The k-th copy of a group is written back to the k-th source row of the
    group, so identical rows never share a target.
    """
    out = copy_numbers(dated(source), SOURCE_MATCH_COLUMNS)
    return out.select("src_row", "first_src_row", "copy_no")


def first_source_match(spark: SparkSession, root: str) -> DataFrame:
    """Each dated row's first equal source row and its copy number."""
    return first_source_match_of(load_source(spark, root))


FIRST_SOURCE_MATCH_SQL = """
SELECT src_row,
  min(src_row) OVER g AS first_src_row,
  CAST(row_number() OVER (PARTITION BY date, amount, name, pl, pl_payment_way, pl_category, pl_detail, target,
                          pl_purpose, ex_type ORDER BY src_row) AS INTEGER) AS copy_no
FROM ledger_entries WHERE date IS NOT NULL
WINDOW g AS (PARTITION BY date, amount, name, pl, pl_payment_way, pl_category, pl_detail, target, pl_purpose, ex_type)
"""


def correction_history_of(source: DataFrame, log: DataFrame) -> DataFrame:
    """Per source row with matching log entries: how often and in how many runs it was corrected.

    The log is reduced per match key before the join, so each ledger row
    meets one summary row.
    """
    summary = (with_match_key(log, SOURCE_MATCH_COLUMNS).groupBy("_match_key")
               .agg(F.count(F.lit(1)).alias("corrections"),
                    F.count_distinct("updated_at").alias("runs"),
                    F.max("updated_at").alias("last_updated_at")))
    rows = with_match_key(source.select("src_row", *SOURCE_MATCH_COLUMNS), SOURCE_MATCH_COLUMNS)
    return rows.join(summary, "_match_key", "inner").select("src_row", "corrections", "runs", "last_updated_at")


def correction_history(spark: SparkSession, root: str) -> DataFrame:
    """How often the audit log shows each ledger row's flag corrected, and when last."""
    return correction_history_of(load_source(spark, root), load_log(spark, root))


CORRECTION_HISTORY_SQL = """
WITH s AS (
  SELECT date, amount, name, pl, pl_payment_way, pl_category, pl_detail, target, pl_purpose, ex_type,
         count(*) AS corrections, count(DISTINCT updated_at) AS runs, max(updated_at) AS last_updated_at
  FROM correction_log
  GROUP BY date, amount, name, pl, pl_payment_way, pl_category, pl_detail, target, pl_purpose, ex_type
)
SELECT l.src_row, s.corrections, s.runs, s.last_updated_at
FROM ledger_entries l JOIN s
  ON l.date IS NOT DISTINCT FROM s.date AND l.amount IS NOT DISTINCT FROM s.amount
 AND l.name IS NOT DISTINCT FROM s.name AND l.pl IS NOT DISTINCT FROM s.pl
 AND l.pl_payment_way IS NOT DISTINCT FROM s.pl_payment_way AND l.pl_category IS NOT DISTINCT FROM s.pl_category
 AND l.pl_detail IS NOT DISTINCT FROM s.pl_detail AND l.target IS NOT DISTINCT FROM s.target
 AND l.pl_purpose IS NOT DISTINCT FROM s.pl_purpose AND l.ex_type IS NOT DISTINCT FROM s.ex_type
"""


def audit_retry_duplicates_of(log: DataFrame) -> DataFrame:
    """Log entries recorded more than once (equal in all columns), with their number of copies."""
    keyed = with_match_key(log, LOG_COLUMNS)
    out = keyed.groupBy("_match_key").agg(
        F.first("updated_at").alias("updated_at"), F.first("date").alias("date"), F.first("name").alias("name"),
        F.first("amount").alias("amount"), F.first("pl_detail").alias("pl_detail"),
        F.count(F.lit(1)).alias("copies"))
    return out.where(F.col("copies") >= 2).drop("_match_key")


def audit_retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Audit entries logged more than once, as a retried write-back leaves them."""
    return audit_retry_duplicates_of(load_log(spark, root))


AUDIT_RETRY_DUPLICATES_SQL = """
SELECT updated_at, date, name, amount, pl_detail, count(*) AS copies FROM correction_log
GROUP BY ALL_COLUMNS_PLACEHOLDER HAVING count(*) >= 2
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(LOG_COLUMNS))


def dedupe_log_of(log: DataFrame) -> DataFrame:
    """Each distinct log entry once, values unchanged."""
    keyed = with_match_key(log, LOG_COLUMNS)
    return keyed.dropDuplicates(["_match_key"]).select(*LOG_COLUMNS)


def write_log_version(log: DataFrame, log_root: str, version: str | None = None) -> tuple[str, DataFrame]:
    """Write `log` as a new version folder under `log_root` and read it back.

    The log being read is never overwritten: every version gets its own folder.
    """
    version = version or uuid.uuid4().hex
    path = f"{log_root}/version={version}"
    log.write.mode("overwrite").parquet(path)
    return path, log.sparkSession.read.schema(CORRECTION_LOG_SCHEMA).parquet(path)


def dedupe_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the audit log with each logged correction once, as a new version."""
    _, out = write_log_version(dedupe_log_of(load_log(spark, root)), job_folder(spark, "audit_log", root))
    return out


DEDUPE_AUDIT_LOG_SQL = "SELECT DISTINCT * FROM correction_log"


def payer_flip_history_of(log: DataFrame) -> DataFrame:
    """Per payer and correction run, the advances flipped each way and their amounts.

    A run is one audit timestamp. Each logged row holds the flag as it was
    before the change, so a row logged with false was flipped to reimbursed
    and one logged with true was flipped back to open. Entries repeated by a
    retried run count once; a NULL payer is its own payer.
    """
    once = dedupe_log_of(log)
    to_paid = F.col("substitution_paied") == F.lit(False)
    to_open = F.col("substitution_paied") == F.lit(True)
    return (once.groupBy(F.col("updated_at").alias("run_at"), "name")
            .agg(F.count(F.lit(1)).alias("corrections"),
                 F.count_if(to_paid).alias("marked_paid"),
                 F.sum(F.when(to_paid, F.col("amount"))).cast("bigint").alias("marked_paid_amount"),
                 F.count_if(to_open).alias("marked_open"),
                 F.sum(F.when(to_open, F.col("amount"))).cast("bigint").alias("marked_open_amount")))


def payer_flip_history(spark: SparkSession, root: str) -> DataFrame:
    """How many advances each correction run flipped per payer, and for how much."""
    return payer_flip_history_of(load_log(spark, root))


PAYER_FLIP_HISTORY_SQL = """
WITH once AS (SELECT DISTINCT * FROM correction_log)
SELECT updated_at AS run_at, name, count(*) AS corrections,
  count(*) FILTER (WHERE substitution_paied = false) AS marked_paid,
  CAST(sum(CASE WHEN substitution_paied = false THEN amount END) AS BIGINT) AS marked_paid_amount,
  count(*) FILTER (WHERE substitution_paied = true) AS marked_open,
  CAST(sum(CASE WHEN substitution_paied = true THEN amount END) AS BIGINT) AS marked_open_amount
FROM once GROUP BY updated_at, name
"""
