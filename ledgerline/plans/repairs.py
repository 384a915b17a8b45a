"""Repairs of the source ledger: misspelt labels and corrections made by mistake.

Each job writes a new version of the source and leaves the one it reads untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.matching import with_match_key
from ledgerline.plans.audit import load_log
from ledgerline.plans.quality import name_key
from ledgerline.session import cut_lineage, job_folder
from ledgerline.settings import ADVANCE_WAY, EXPENSE_SESSION
from ledgerline.sinks.writeback import write_version
from ledgerline.sources.ledger import SOURCE_MATCH_COLUMNS, load_source

LABEL_COLUMNS = ["name", "pl", "pl_payment_way", "pl_category", "target", "pl_purpose", "ex_type"]
# Labels whose spelling the ledger jobs depend on.
FIXED_LABELS = {"pl": EXPENSE_SESSION, "pl_payment_way": ADVANCE_WAY}


def _labels(rows: DataFrame, *keep: str, new: str = "") -> DataFrame:
    """One row per label of each row: column_name, old_value and, from the column with the prefix `new`, new_value."""
    labels = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"),
                                F.col(new + c).alias("new_value")) for c in LABEL_COLUMNS])
    return rows.select(*keep, F.explode(labels).alias("_label")).select(*keep, "_label.*")


def misspelt_labels_of(source: DataFrame) -> DataFrame:
    """(column_name, old_value, new_value) for each label that is not in its standard spelling.

    Spellings that differ only by case, surrounding white space or Unicode width are
    one label. Its standard is the spelling on most rows, the first in the alphabet
    on a tie, unless the ledger jobs depend on a certain one.
    """
    spelt = (_labels(source).where(F.col("old_value").isNotNull())
             .groupBy("column_name", "old_value").agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn("_label", name_key("old_value")))
    usual = F.min(F.struct(-F.col("_rows"), "old_value"))["old_value"]
    standard = spelt.groupBy("column_name", "_label").agg(usual.alias("new_value"))
    for column, label in FIXED_LABELS.items():
        own = (F.col("column_name") == column) & (F.col("_label") == label.lower())
        standard = standard.withColumn("new_value", F.when(own, F.lit(label)).otherwise(F.col("new_value")))
    return (spelt.join(standard, ["column_name", "_label"]).where(F.col("old_value") != F.col("new_value"))
            .select("column_name", "old_value", "new_value"))


def repair_labels_of(source: DataFrame, versions_root: str) -> tuple[DataFrame, DataFrame]:
    """Write the source with standard labels; returns (new source, one row per changed label)."""
    misspelt = cut_lineage(misspelt_labels_of(source))
    rows = source
    for c in LABEL_COLUMNS:
        own = misspelt.where(F.col("column_name") == c).select(F.col("old_value").alias(c),
                                                               F.col("new_value").alias(f"_new_{c}"))
        rows = rows.join(own, c, "left")
    repaired = rows.select(*[F.coalesce(f"_new_{c}", c).alias(c) if c in LABEL_COLUMNS else c for c in source.columns])
    _, new_source = write_version(repaired, versions_root)
    return new_source, _labels(rows, "src_row", new="_new_").where(F.col("new_value").isNotNull())


def repair_labels(spark: SparkSession, root: str) -> DataFrame:
    """Give misspelt labels their standard spelling, so that 'expenditure' no longer counts as income."""
    return repair_labels_of(load_source(spark, root), job_folder(spark, "label_repairs", root))[1]


def undo_corrections_of(source: DataFrame, log: DataFrame, versions_root: str,
                        since: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the source with the flags from before the corrections since `since`.

    `since` is by default the time of the log's last corrections. A ledger row gets the
    flag of the earliest undone entry with its values. It stays as it is if entries
    of that time disagree. Returns (new source, one row per restored flag).
    """
    start = F.lit(since).cast("timestamp") if since else log.agg(F.max("updated_at").alias("last")).scalar()
    flag = F.coalesce(F.col("substitution_paied").cast("int"), F.lit(-1))
    logged = (with_match_key(log.where(F.col("updated_at") >= start), SOURCE_MATCH_COLUMNS)
              .groupBy("_match_key", "updated_at").agg(F.min(flag).alias("low"), F.max(flag).alias("high"))
              .groupBy("_match_key").agg(F.min(F.struct("updated_at", "low", "high")).alias("_entry"))
              .where("_entry.low = _entry.high")
              .select("_match_key", F.col("_entry.low").alias("_logged")))
    before = F.when(F.col("_logged") >= 0, F.col("_logged").cast("boolean"))
    rows = (with_match_key(source, SOURCE_MATCH_COLUMNS).join(cut_lineage(logged), "_match_key", "left")
            .withColumn("restored_flag", F.when(F.col("_logged").isNull(), F.col("substitution_paied")).otherwise(before)))
    _, new_source = write_version(
        rows.withColumn("substitution_paied", F.col("restored_flag")).select(source.columns), versions_root)
    changed = rows.where(~F.col("substitution_paied").eqNullSafe(F.col("restored_flag")))
    return new_source, changed.select("src_row", F.col("substitution_paied").alias("flag"), "restored_flag")


def undo_corrections(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """Restore the reimbursement flags that the audit log recorded before the last corrections."""
    folder = job_folder(spark, "undone_corrections", root)
    return undo_corrections_of(load_source(spark, root), load_log(spark, root), folder, since)[1]


UNDO_CORRECTIONS_SQL = """
WITH undone AS (
  SELECT * FROM correction_log WHERE updated_at >= (SELECT max(updated_at) FROM correction_log)
), matched AS (
  SELECT l.src_row, l.substitution_paied AS flag, u.substitution_paied AS before,
         u.updated_at = min(u.updated_at) OVER (PARTITION BY l.src_row) AS earliest
  FROM ledger_entries l JOIN undone u
    ON l.date IS NOT DISTINCT FROM u.date AND l.amount IS NOT DISTINCT FROM u.amount
   AND l.name IS NOT DISTINCT FROM u.name AND l.pl IS NOT DISTINCT FROM u.pl
   AND l.pl_payment_way IS NOT DISTINCT FROM u.pl_payment_way AND l.pl_category IS NOT DISTINCT FROM u.pl_category
   AND l.pl_detail IS NOT DISTINCT FROM u.pl_detail AND l.target IS NOT DISTINCT FROM u.target
   AND l.pl_purpose IS NOT DISTINCT FROM u.pl_purpose AND l.ex_type IS NOT DISTINCT FROM u.ex_type
)
SELECT src_row, any_value(flag) AS flag, bool_or(before) AS restored_flag FROM matched WHERE earliest
GROUP BY src_row
HAVING count(DISTINCT coalesce(CAST(before AS INTEGER), -1)) = 1 AND bool_or(flag) IS DISTINCT FROM bool_or(before)
"""
