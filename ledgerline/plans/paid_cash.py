"""Money that really moved, and what can be paid back now.

Unlike the ledger balances, which turn NULL at the first unknown amount, these
jobs answer from what is known: an unknown amount or ledger side counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import ledger as L
from ledgerline.operators import reconcile as R
from ledgerline.operators.running import RunningSum, running_sums, small_running_sums
from ledgerline.plans.bank import latest_reading, load_bank, utc_date
from ledgerline.plans.reconcile import EXAMPLE_BANK_BALANCE
from ledgerline.plans.settlement import SETTLEMENT_COLUMNS, cash_dates_of, settled_ledger_of
from ledgerline.session import cut_lineage
from ledgerline.settings import DEFAULT_RESERVE, EXPENSE_SESSION
from ledgerline.sources.ledger import load_ledger


def _by_month(rows: DataFrame, month: str | Column, prefix: str) -> DataFrame:
    """Rows, signed total, year-to-date total and all-time total per month; no month comes last."""
    months = (rows.groupBy((F.col(month) if isinstance(month, str) else month).alias("yearmon"))
              .agg(F.count("*").alias("rows"), F.sum("signed").alias(f"{prefix}_mon"))
              .withColumn("_year", F.year("yearmon")))
    value = F.col(f"{prefix}_mon")
    return small_running_sums(months, ["yearmon"], [RunningSum(f"{prefix}_year", value, ("_year",)),
                                                    RunningSum(f"{prefix}_total", value)]).drop("_year")


def monthly_paid_cash_flow_of(ledger: DataFrame, reserve: int = DEFAULT_RESERVE) -> DataFrame:
    """Cash flow per cash month of direct rows and reimbursed advances.

    An advance counts in the month that could first afford it. Those that no
    month could afford are one group without a month.
    """
    settled = settled_ledger_of(ledger.select(SETTLEMENT_COLUMNS), reserve, unknown_as_zero=True)
    paid = cash_dates_of(settled).where(F.col("is_paid") == "paid")
    return _by_month(paid, L.month_start("date_paidat"), "cf")


def monthly_paid_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cash flow without the advances still owed."""
    return monthly_paid_cash_flow_of(load_ledger(spark, root))


MONTHLY_PAID_CASH_FLOW_SQL = """
WITH led AS (
  SELECT *, pl_payment_way IS NOT NULL AND pl_payment_way <> '立替' AS direct,
         CASE WHEN pl IS NULL OR amount IS NULL THEN 0 WHEN pl = 'Expenditure' THEN -amount ELSE amount END AS signed
  FROM ledger_entries WHERE date IS NOT NULL
), part AS (
  SELECT *, sum(signed) OVER (PARTITION BY direct ORDER BY date, pl NULLS LAST, src_row ROWS UNBOUNDED PRECEDING) AS b
  FROM led WHERE direct OR (pl_payment_way = '立替' AND substitution_paied)
), moved AS (
  SELECT a.src_row, any_value(a.signed) AS signed, min(f.date) AS day
  FROM part a LEFT JOIN part f ON f.direct AND f.date >= a.date AND f.b > 180000 - a.b
  WHERE NOT a.direct GROUP BY a.src_row
  UNION ALL SELECT src_row, signed, date FROM led WHERE direct
  UNION ALL SELECT src_row, signed, NULL FROM led WHERE pl_payment_way IS NULL AND substitution_paied
), months AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS yearmon, count(*) AS rows, CAST(sum(signed) AS BIGINT) AS cf_mon
  FROM moved GROUP BY 1
)
SELECT *, CAST(sum(cf_mon) OVER (PARTITION BY year(yearmon) ORDER BY yearmon NULLS LAST) AS BIGINT) AS cf_year,
       CAST(sum(cf_mon) OVER (ORDER BY yearmon NULLS LAST) AS BIGINT) AS cf_total
FROM months
"""


def reconciled_monthly_report_of(ledger: DataFrame, bank_balance: int, reserve: int = DEFAULT_RESERVE) -> DataFrame:
    """Monthly P&L beside monthly cash flow once the reimbursement flags agree with the bank balance."""
    ledger = ledger.select(*SETTLEMENT_COLUMNS, "name").withColumn("amount", F.coalesce("amount", F.lit(0)))
    flips = cut_lineage(R.reconcile_flips_of(ledger, bank_balance, unknown="skip"))
    settled = settled_ledger_of(R.apply_flips(ledger.drop("name"), flips), reserve, unknown_as_zero=True)
    rows = cash_dates_of(settled)
    booked = _by_month(rows, L.month_start("date"), "pl").select("yearmon", "pl_mon", "pl_total")
    moved = _by_month(rows, L.month_start("date_paidat"), "cf").select("yearmon", "cf_mon", "cf_total")
    return booked.join(moved, "yearmon")


def reconciled_monthly_report(spark: SparkSession, root: str, bank_balance: int = EXAMPLE_BANK_BALANCE) -> DataFrame:
    """The monthly report on corrected reimbursement flags."""
    return reconciled_monthly_report_of(load_ledger(spark, root), bank_balance)


def repayment_run_of(ledger: DataFrame, bank: DataFrame, reserve: int = DEFAULT_RESERVE) -> DataFrame:
    """Open advances to pay back now, oldest first, and the bank balance after each.

    Advances are paid whole. The first that would take the balance down to the
    reserve ends the run.
    """
    owed = ledger.where((F.col("session") == EXPENSE_SESSION) & L.is_advance("way") & ~F.col("substitution_paid")
                        & (F.col("amount") > 0))
    owed = running_sums(owed.select("src_row", "date", "name", "amount"), ["date", "src_row"],
                        [RunningSum("_paid", F.col("amount"))])
    balance = latest_reading(bank).select("bank_balance").scalar()
    return (owed.withColumn("balance_after", balance - F.col("_paid")).drop("_paid")
            .where(F.col("balance_after") > reserve))


def repayment_run(spark: SparkSession, root: str) -> DataFrame:
    """The open advances that the latest bank balance can pay back."""
    return repayment_run_of(load_ledger(spark, root), load_bank(spark, root))


REPAYMENT_RUN_SQL = """
WITH owed AS (
  SELECT src_row, date, name, amount,
         (SELECT balance FROM bank_snapshots WHERE balance IS NOT NULL ORDER BY observed_at DESC, snapshot_id DESC LIMIT 1)
         - sum(amount) OVER (ORDER BY date, src_row ROWS UNBOUNDED PRECEDING) AS after
  FROM ledger_entries
  WHERE date IS NOT NULL AND pl = 'Expenditure' AND pl_payment_way = '立替' AND NOT substitution_paied AND amount > 0
)
SELECT src_row, date, name, amount, CAST(after AS BIGINT) AS balance_after FROM owed WHERE after > 180000
"""


def reconcile_flips_as_of_reading_of(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """The flags to flip so that the books up to the latest bank reading agree with it."""
    reading = latest_reading(bank)
    until = ledger.where(F.col("date") <= reading.select(utc_date("observed_at")).scalar())
    flips = R.reconcile_flips_of(until, reading.select("bank_balance").scalar(), unknown="skip")
    return flips.select(reading.select("snapshot_id").scalar().alias("snapshot_id"), "*")


def reconcile_flips_as_of_reading(spark: SparkSession, root: str) -> DataFrame:
    """Advances to flip against the latest bank reading, leaving out rows dated after it."""
    return reconcile_flips_as_of_reading_of(load_ledger(spark, root), load_bank(spark, root))


RECONCILE_FLIPS_AS_OF_READING_SQL = """
WITH r AS (SELECT * FROM bank_snapshots WHERE balance IS NOT NULL ORDER BY observed_at DESC, snapshot_id DESC LIMIT 1),
led AS (SELECT e.* FROM ledger_entries e, r WHERE e.date <= CAST(r.observed_at AT TIME ZONE 'UTC' AS DATE)),
gap AS (
  SELECT coalesce(sum(CASE WHEN pl = 'Expenditure' THEN -amount WHEN pl IS NOT NULL THEN amount END), 0)
         - (SELECT balance FROM r) AS gap
  FROM led WHERE pl_payment_way <> '立替' OR substitution_paied
), cand AS (
  SELECT src_row, name, amount, gap,
         sum(coalesce(amount, 0)) OVER (PARTITION BY name ORDER BY CASE WHEN gap < 0 THEN -epoch(date) ELSE epoch(date) END,
                                        src_row ROWS UNBOUNDED PRECEDING) AS cum,
         sum(coalesce(amount, 0)) OVER (PARTITION BY name) AS total, sum(coalesce(amount, 0)) OVER () AS grand
  FROM led, gap WHERE pl_payment_way = '立替' AND substitution_paied = (gap < 0)
), quota AS (
  SELECT *, abs(gap) * total // nullif(grand, 0) AS whole, 2 * (abs(gap) * total % nullif(grand, 0)) AS rest FROM cand
)
SELECT (SELECT snapshot_id FROM r) AS snapshot_id, src_row, name, amount, gap >= 0 AS new_flag
FROM quota
WHERE amount IS NOT NULL AND cum <= whole + CASE WHEN rest > grand OR (rest = grand AND whole % 2 = 1) THEN 1 ELSE 0 END
"""
