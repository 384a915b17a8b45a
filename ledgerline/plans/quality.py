"""Input checks: undated rows, rows that would stop or distort the jobs, copies, late entries, name variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.matching import with_match_key
from ledgerline.plans.common import LEDGER_VIEW_SQL
from ledgerline.session import job_folder
from ledgerline.settings import ADVANCE_WAY
from ledgerline.sources.ledger import SOURCE_MATCH_COLUMNS, dated, load_source, undated

UNDATED_COLUMNS = ["src_row", "name", "pl", "amount", "pl_payment_way", "substitution_paied"]


def quarantine_undated(source: DataFrame, out_dir: str) -> DataFrame:
    """Write source rows with no booking date to `out_dir` and read them back."""
    undated(source).select(*UNDATED_COLUMNS).write.mode("overwrite").parquet(out_dir)
    return source.sparkSession.read.parquet(out_dir)


def undated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine source rows without a booking date, which every ledger job drops."""
    return quarantine_undated(load_source(spark, root), job_folder(spark, "quarantine", root))


UNDATED_ROWS_SQL = """
SELECT src_row, name, pl, amount, pl_payment_way, substitution_paied FROM ledger_entries WHERE date IS NULL
"""

QUALITY_ISSUES = ["undated", "null_amount", "null_session", "null_way", "advance_null_flag",
                  "advance_null_payer", "direct_flag_true"]


def ledger_quality_report_of(source: DataFrame) -> DataFrame:
    """Rows per issue that would stop or distort the balance and reconciliation jobs.

    One aggregation pass counts every issue; all issues are reported, 0 if absent.
    """
    d = F.col("date").isNotNull()
    way = F.col("pl_payment_way")
    adv = way == F.lit(ADVANCE_WAY)
    checks = {
        "undated": F.col("date").isNull(),
        "null_amount": d & F.col("amount").isNull(),
        "null_session": d & F.col("pl").isNull(),
        "null_way": d & way.isNull(),
        "advance_null_flag": d & adv & F.col("substitution_paied").isNull(),
        "advance_null_payer": d & adv & F.col("name").isNull(),
        "direct_flag_true": d & way.isNotNull() & (way != F.lit(ADVANCE_WAY)) & F.col("substitution_paied"),
    }
    counts = source.agg(*[F.count_if(c).alias(k) for k, c in checks.items()])
    return counts.unpivot([], QUALITY_ISSUES, "issue", "rows").select("issue", F.col("rows").cast("bigint"))


def ledger_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of ledger rows per data issue."""
    return ledger_quality_report_of(load_source(spark, root))


LEDGER_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE date IS NULL) AS undated,
         count(*) FILTER (WHERE date IS NOT NULL AND amount IS NULL) AS null_amount,
         count(*) FILTER (WHERE date IS NOT NULL AND pl IS NULL) AS null_session,
         count(*) FILTER (WHERE date IS NOT NULL AND pl_payment_way IS NULL) AS null_way,
         count(*) FILTER (WHERE date IS NOT NULL AND pl_payment_way = '立替' AND substitution_paied IS NULL) AS advance_null_flag,
         count(*) FILTER (WHERE date IS NOT NULL AND pl_payment_way = '立替' AND name IS NULL) AS advance_null_payer,
         count(*) FILTER (WHERE date IS NOT NULL AND pl_payment_way <> '立替' AND substitution_paied) AS direct_flag_true
  FROM ledger_entries
)
SELECT 'undated' AS issue, undated AS rows FROM c UNION ALL SELECT 'null_amount', null_amount FROM c
UNION ALL SELECT 'null_session', null_session FROM c UNION ALL SELECT 'null_way', null_way FROM c
UNION ALL SELECT 'advance_null_flag', advance_null_flag FROM c UNION ALL SELECT 'advance_null_payer', advance_null_payer FROM c
UNION ALL SELECT 'direct_flag_true', direct_flag_true FROM c
"""


def duplicate_entries_of(source: DataFrame) -> DataFrame:
    """Groups of two or more dated source rows equal on the ten matching values."""
    keyed = with_match_key(dated(source), SOURCE_MATCH_COLUMNS)
    return (keyed.groupBy("_match_key")
            .agg(F.min("src_row").alias("first_src_row"), F.count(F.lit(1)).alias("copies"),
                 F.sort_array(F.collect_list("src_row")).alias("src_rows"))
            .where(F.col("copies") >= 2).drop("_match_key"))


def duplicate_entries(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows entered more than once, equal on the ten fields used to match source rows."""
    return duplicate_entries_of(load_source(spark, root))


DUPLICATE_ENTRIES_SQL = """
SELECT min(src_row) AS first_src_row, count(*) AS copies, list(src_row ORDER BY src_row) AS src_rows
FROM ledger_entries WHERE date IS NOT NULL
GROUP BY date, amount, name, pl, pl_payment_way, pl_category, pl_detail, target, pl_purpose, ex_type
HAVING count(*) >= 2
"""

# Width of the entry-order blocks used for the running maximum of late entries.
LATE_BLOCK = 1 << 20


def late_entries_of(source: DataFrame, block: int = LATE_BLOCK) -> DataFrame:
    """Dated rows booked earlier than some row entered before them.

    prior_max_date is a running maximum in entry order, computed per block of
    `block` row numbers and offset by the maxima of all earlier blocks (a
    table of one row per block), so no task sees more than one block.
    """
    rows = dated(source).select("src_row", "date").withColumn("_blk", F.expr(f"src_row div {block}"))
    within = Window.partitionBy("_blk").orderBy("src_row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local", F.max("date").over(within))
    blocks = rows.groupBy("_blk").agg(F.max("date").alias("_bmax"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_blk", F.max("_bmax").over(before).alias("_prev"))
    out = rows.join(blocks, "_blk", "left").withColumn("prior_max_date", F.greatest("_local", "_prev"))
    return (out.where(F.col("date") < F.col("prior_max_date"))
            .select("src_row", "date", "prior_max_date",
                    F.datediff("prior_max_date", "date").cast("int").alias("days_late")))


def late_entries(spark: SparkSession, root: str) -> DataFrame:
    """Back-dated rows: dated earlier than some row entered before them."""
    return late_entries_of(load_source(spark, root))


LATE_ENTRIES_SQL = """
WITH d AS (
  SELECT src_row, date, max(date) OVER (ORDER BY src_row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_date
  FROM ledger_entries WHERE date IS NOT NULL
)
SELECT src_row, date, prior_max_date, CAST(prior_max_date - date AS INTEGER) AS days_late
FROM d WHERE date < prior_max_date
"""


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """NFKC-normalized, trimmed and lower-cased name."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).strip().lower())


def name_variants_of(source: DataFrame) -> DataFrame:
    """Payer names that differ only by case, surrounding white space or Unicode width.

    Names are first reduced to distinct values with their row counts, so the
    normalizing helper runs once per distinct name, not per row.
    """
    names = source.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("_rows"))
    keyed = names.withColumn("key", name_key("name"))
    return (keyed.groupBy("key")
            .agg(F.sort_array(F.collect_list("name")).alias("variants"), F.sum("_rows").cast("bigint").alias("rows"))
            .where(F.size("variants") >= 2))


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Groups of payer names that are the same person written differently."""
    return name_variants_of(load_source(spark, root))


def flag_date_mismatch_of(source: DataFrame) -> DataFrame:
    """Dated advances whose reimbursement flag and recorded pay-back date disagree.

    issue is one of: flag_without_date (marked repaid, no date recorded),
    date_without_flag (a date recorded, not marked repaid) and
    repaid_before_booking (marked repaid on a date before the booking date).
    A NULL flag is reported as neither.
    """
    flag, paid, booked = F.col("substitution_paied"), F.col("substitution_paid_date"), F.col("date")
    issue = (F.when(flag & paid.isNull(), F.lit("flag_without_date"))
             .when(~flag & paid.isNotNull(), F.lit("date_without_flag"))
             .when(flag & (paid < booked), F.lit("repaid_before_booking")))
    advances = dated(source).where(F.col("pl_payment_way") == F.lit(ADVANCE_WAY))
    return (advances.select("src_row", "date", "name", "amount", flag.alias("substitution_paid"),
                            paid.alias("substitution_paid_date"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def flag_date_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Advances whose reimbursement flag and recorded pay-back date disagree."""
    return flag_date_mismatch_of(load_source(spark, root))


FLAG_DATE_MISMATCH_SQL = """
SELECT src_row, date, name, amount, substitution_paied AS substitution_paid, substitution_paid_date,
  CASE WHEN substitution_paied AND substitution_paid_date IS NULL THEN 'flag_without_date'
       WHEN NOT substitution_paied AND substitution_paid_date IS NOT NULL THEN 'date_without_flag'
       WHEN substitution_paied AND substitution_paid_date < date THEN 'repaid_before_booking' END AS issue
FROM ledger_entries
WHERE date IS NOT NULL AND pl_payment_way = '立替'
  AND CASE WHEN substitution_paied AND substitution_paid_date IS NULL THEN 'flag_without_date'
           WHEN NOT substitution_paied AND substitution_paid_date IS NOT NULL THEN 'date_without_flag'
           WHEN substitution_paied AND substitution_paid_date < date THEN 'repaid_before_booking' END IS NOT NULL
"""
