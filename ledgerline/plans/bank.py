"""Bank balance readings: one per day, the latest, and the gap to book cash at each reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import ledger as L
from ledgerline.operators.running import RunningSum, small_running_sums
from ledgerline.plans.common import LEDGER_VIEW_SQL, with_amounts
from ledgerline.sources.ledger import load_ledger
from ledgerline.sources.tables import read_bank_snapshots, table_path


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz")))


def load_bank(spark: SparkSession, root: str) -> DataFrame:
    return read_bank_snapshots(spark, table_path(root, "bank_snapshots"))


def daily_bank_balance_of(bank: DataFrame) -> DataFrame:
    """The last known reading of each UTC day (latest time, then larger id) and the day's reading count."""
    known = bank.where(F.col("balance").isNotNull()).withColumn("day", utc_date("observed_at"))
    last = F.max(F.struct("observed_at", "snapshot_id", "balance"))
    out = known.groupBy("day").agg(last.alias("_last"), F.count(F.lit(1)).alias("readings"))
    return out.select("day", F.col("_last.snapshot_id").alias("snapshot_id"),
                      F.col("_last.observed_at").alias("observed_at"), F.col("_last.balance").alias("balance"),
                      "readings")


def daily_bank_balance(spark: SparkSession, root: str) -> DataFrame:
    """One bank balance per day: the last reading taken that day."""
    return daily_bank_balance_of(load_bank(spark, root))


DAILY_BANK_BALANCE_SQL = """
WITH k AS (SELECT *, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM bank_snapshots WHERE balance IS NOT NULL)
SELECT day, arg_max(snapshot_id, (observed_at, snapshot_id)) AS snapshot_id,
       max(observed_at) AS observed_at, arg_max(balance, (observed_at, snapshot_id)) AS balance, count(*) AS readings
FROM k GROUP BY day
"""


def latest_reading(bank: DataFrame) -> DataFrame:
    """The reading with a known balance and the latest time; the larger id breaks ties."""
    last = F.max(F.struct("observed_at", "snapshot_id", "balance")).alias("_last")
    return bank.where(F.col("balance").isNotNull()).agg(last).select(
        F.col("_last.snapshot_id").alias("snapshot_id"), F.col("_last.observed_at").alias("observed_at"),
        F.col("_last.balance").alias("bank_balance"))


def reconcile_at_latest_snapshot_of(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """Gap between book cash (every dated row) and the most recent bank reading."""
    last = latest_reading(bank).select(F.struct("snapshot_id", "bank_balance").alias("r")).scalar()
    book = with_amounts(ledger).agg(L.strict_sum("cash").alias("book_cash"))
    gap = F.col("book_cash") - F.col("bank_balance")
    return (book.select(last["snapshot_id"].alias("snapshot_id"), last["bank_balance"].alias("bank_balance"),
                        "book_cash")
            .select("snapshot_id", "bank_balance", "book_cash", gap.alias("gap"), (gap >= 0).alias("new_flag")))


def reconcile_at_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Cash gap against the most recent bank reading, where reconciliation starts."""
    return reconcile_at_latest_snapshot_of(load_ledger(spark, root), load_bank(spark, root))


RECONCILE_AT_LATEST_SNAPSHOT_SQL = LEDGER_VIEW_SQL + """
, b AS (SELECT snapshot_id, balance AS bank_balance FROM bank_snapshots WHERE balance IS NOT NULL
        ORDER BY observed_at DESC, snapshot_id DESC LIMIT 1),
c AS (SELECT CAST(CASE WHEN count(*) FILTER (WHERE cash IS NULL) > 0 THEN NULL ELSE sum(cash) END AS BIGINT) AS book_cash FROM cashed)
SELECT snapshot_id, bank_balance, book_cash, book_cash - bank_balance AS gap, book_cash - bank_balance >= 0 AS new_flag
FROM b, c
"""


def cash_gap_by_snapshot_of(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """For each known reading: book cash over rows dated on or before its UTC date, and the gap.

    Ledger days and reading days are merged into one calendar table, whose
    running cash total is looked up by day: no range join, and the calendar
    is bounded by the span of dates.
    """
    days = (with_amounts(ledger).groupBy("date")
            .agg(L.strict_sum("cash").alias("_cash_day")))
    readings = bank.where(F.col("balance").isNotNull()).withColumn("date", utc_date("observed_at"))
    calendar = (days.unionByName(readings.select("date").distinct().withColumn("_cash_day", F.lit(0).cast("bigint")))
                .groupBy("date").agg(F.count_if(F.col("_cash_day").isNull()).alias("_nulls"),
                                      F.sum("_cash_day").alias("_sum"))
                .select("date", F.when(F.col("_nulls") > 0, F.lit(None)).otherwise(F.col("_sum"))
                        .cast("bigint").alias("_cash_day")))
    calendar = small_running_sums(calendar, ["date"], [RunningSum("book_cash", F.col("_cash_day"))])
    out = readings.join(calendar.select("date", "book_cash"), "date", "left")
    return out.select("snapshot_id", "observed_at", "balance", "book_cash",
                      (F.col("book_cash") - F.col("balance")).alias("gap"))


def cash_gap_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Compare book cash with each recorded bank balance as of the reading's date."""
    return cash_gap_by_snapshot_of(load_ledger(spark, root), load_bank(spark, root))


CASH_GAP_BY_SNAPSHOT_SQL = LEDGER_VIEW_SQL + """
, r AS (SELECT snapshot_id, observed_at, balance, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day
        FROM bank_snapshots WHERE balance IS NOT NULL),
j AS (
  SELECT r.snapshot_id, r.observed_at, r.balance,
         CASE WHEN count(c.src_row) FILTER (WHERE c.cash IS NULL) > 0 THEN NULL ELSE coalesce(sum(c.cash), 0) END AS book_cash
  FROM r LEFT JOIN cashed c ON c.date <= r.day
  GROUP BY r.snapshot_id, r.observed_at, r.balance
)
SELECT snapshot_id, observed_at, balance, CAST(book_cash AS BIGINT) AS book_cash,
       CAST(book_cash - balance AS BIGINT) AS gap FROM j
"""
