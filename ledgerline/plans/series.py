"""Chart data in long form: one row per (row or month, series) with its x and values.

These are the tables behind the balance, track, settlement, position and
year-over-year charts. Series labels print a missing part as 'NA'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import ledger as L
from ledgerline.plans.balances import interim_ledger_of
from ledgerline.plans.final import cash_months_of, final_ledger_of, monthly_report_of
from ledgerline.plans.reconcile import EXAMPLE_BANK_BALANCE, EXAMPLE_UNKNOWN, reconciled_ledger_of
from ledgerline.plans.settlement import SETTLEMENT_COLUMNS, SETTLEMENT_TRACKS_BASE_SQL, settled_ledger_of, settlement_tracks_of
from ledgerline.sources.ledger import load_ledger


# What the chart of balances takes from the interim ledger.
BALANCE_COLUMNS = ["src_row", "date", "year", "session", "cum_all", "cum_year", "pl_all", "pl_year", "cash_all", "cash_year"]


def _long(df: DataFrame, keep: list[str], series: list[tuple]) -> DataFrame:
    """Stack (label, x, value) triples per row, then drop entries whose value is absent by design."""
    entries = F.array(*[F.struct(lbl.alias("series"), x.cast("date").alias("x"), v.cast("bigint").alias("value"),
                                 (cond if cond is not None else F.lit(True)).alias("_keep"))
                        for lbl, x, v, cond in series])
    out = df.select(*keep, F.inline(entries))
    return out.where(F.col("_keep")).drop("_keep")


def balance_series_of(interim: DataFrame, stage: str) -> DataFrame:
    """The six interim balances by month, labelled per side, year and measure.

    A month shows as much of a balance as a chart can: its first and last value and the
    lowest and highest between them, in the order of booking.
    """
    x = L.month_start("date")
    series = [
        (F.concat(L.na_text("session"), F.lit("_all")), x, F.col("cum_all"), None),
        (F.lit("PL_all"), x, F.col("pl_all"), None),
        (F.lit("Cash_all"), x, F.col("cash_all"), None),
        (F.concat(L.na_text("session"), F.lit("_"), F.col("year")), x, F.col("cum_year"), None),
        (F.concat(F.lit("PL_"), F.col("year")), x, F.col("pl_year"), None),
        (F.concat(F.lit("Cash_"), F.col("year")), x, F.col("cash_year"), None),
    ]
    rows = _long(interim.withColumn("stage", F.lit(stage)), ["stage", "date", "src_row"], series)
    at = F.struct("date", "src_row")
    return rows.groupBy("stage", "series", "x").agg(
        F.min_by("value", at).alias("first"), F.max_by("value", at).alias("last"),
        F.min("value").alias("lowest"), F.max("value").alias("highest"))


def balance_series(spark: SparkSession, root: str, bank_balance: int = EXAMPLE_BANK_BALANCE,
                   unknown: str = EXAMPLE_UNKNOWN) -> DataFrame:
    """Interim balances before and after reconciliation, as chart series."""
    led = load_ledger(spark, root)
    before = balance_series_of(interim_ledger_of(led, columns=BALANCE_COLUMNS), "before")
    after = balance_series_of(reconciled_ledger_of(led, bank_balance, unknown, BALANCE_COLUMNS), "after")
    return before.unionByName(after)


def track_series(spark: SparkSession, root: str) -> DataFrame:
    """Balance of each settlement track by booking date."""
    tr = settlement_tracks_of(load_ledger(spark, root).select(SETTLEMENT_COLUMNS), all_balances=False)
    return tr.select("src_row", F.col("date").alias("x"), L.series_label("is_sub", "paid_track").alias("series"),
                     F.col("cum_along_with_sub").alias("value"))


TRACK_SERIES_SQL = SETTLEMENT_TRACKS_BASE_SQL + """
SELECT src_row, date AS x, coalesce(is_sub, 'NA') || ' ' || coalesce(paid_track, 'NA') AS series,
       cum_along_with_sub AS value FROM tracks
"""


def settlement_series(spark: SparkSession, root: str) -> DataFrame:
    """Track balances against the booking date and, for reimbursed advances, the inferred date."""
    return settlement_series_of(settled_ledger_of(load_ledger(spark, root).select(SETTLEMENT_COLUMNS)))


def settlement_series_of(st: DataFrame) -> DataFrame:
    """`settlement_series` of a settled ledger."""
    label = L.series_label("is_sub", "paid_track")
    series = [
        (label, F.col("date"), F.col("cum_along_with_sub"), None),
        (label, F.col("settled_at"), F.col("cum_along_with_sub"), F.col("settled_at").isNotNull()),
    ]
    entries = F.array(*[F.struct(F.lit(a).alias("axis"), lbl.alias("series"), x.alias("x"), v.alias("value"),
                                 (c if c is not None else F.lit(True)).alias("_keep"))
                        for a, (lbl, x, v, c) in zip(["date", "settled_at"], series)])
    return st.select("src_row", F.inline(entries)).where(F.col("_keep")).drop("_keep")


def position_series_of(final: DataFrame) -> DataFrame:
    """P&L and each payer's amount owed by booking date; cash and total owed by cash date."""
    unpaid = F.col("is_paid") == "unpaid"
    series = [
        (F.lit("pl"), F.col("date"), F.col("pl_total"), None),
        (F.concat(F.lit("unpaid "), L.na_text("name")), F.col("date"), F.col("unpaid_each"), unpaid),
        (F.lit("cash"), F.col("date_paidat"), F.col("cash_total"), ~unpaid),
        (F.lit("unpaid all"), F.col("date_paidat"), F.col("cash_total"), unpaid),
    ]
    return _long(final, ["src_row"], series)


def position_series(spark: SparkSession, root: str) -> DataFrame:
    """Chart data of P&L, cash and amounts owed."""
    return position_series_of(final_ledger_of(load_ledger(spark, root), columns=[
        "src_row", "name", "date", "date_paidat", "pl_total", "cash_total", "unpaid_each", "is_paid"]))


def year_over_year_series_of(report: DataFrame) -> DataFrame:
    """The year-to-date balances of a monthly report, by month number."""
    entries = F.array(*[F.struct(F.concat(F.lit(f"{label} "), F.col("year")).alias("series"), F.col("mon").alias("x"),
                                 F.col(value).alias("value")) for label, value in (("pl", "pl_year"), ("cf", "cf_year"))])
    return report.select(F.inline(entries))


def year_over_year_series(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date P&L and cash flow by month number, one series per year, for months that have both."""
    led = load_ledger(spark, root)
    return year_over_year_series_of(monthly_report_of(led, cash_months_of(led)))
