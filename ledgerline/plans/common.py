"""Ledger enrichments shared by several jobs, and the SQL text of the ledger view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import ledger as L

# The dated ledger with its signed amount and cash effect, as SQL over the
# source table `ledger_entries`. Reference queries below extend it.
LEDGER_VIEW_SQL = """
WITH ledger AS (
  SELECT src_row, date, name, pl AS session, amount, pl_payment_way AS way,
         pl_category AS category, pl_detail AS details, target, pl_purpose AS purpose,
         ex_type AS type, substitution_paied AS flag,
         CASE WHEN pl = 'Expenditure' THEN -amount WHEN pl IS NOT NULL THEN amount END AS signed
  FROM ledger_entries WHERE date IS NOT NULL
), cashed AS (
  SELECT *,
         CASE WHEN way IS NOT NULL AND way <> '立替' THEN signed
              WHEN flag THEN signed ELSE 0 END AS cash,
         CASE WHEN way IS NOT NULL AND way <> '立替' THEN false ELSE flag END AS nflag,
         strftime(date, '%Y') AS year,
         CAST(date_trunc('month', date) AS DATE) AS yearmon
  FROM ledger
)
"""


def with_amounts(ledger: DataFrame) -> DataFrame:
    """Add `signed` (P&L amount) and `cash` (cash effect, with the flag as read)."""
    return (ledger.withColumn("signed", L.signed_amount("session", "amount"))
            .withColumn("cash", L.cash_effect("way", "substitution_paid", "signed")))


def with_dates(ledger: DataFrame) -> DataFrame:
    """Add the booking `year` (text), `mon`, `day` and `yearmon` (month start)."""
    return (ledger.withColumn("year", L.year_text("date"))
            .withColumn("mon", F.month("date"))
            .withColumn("day", F.dayofmonth("date"))
            .withColumn("yearmon", L.month_start("date")))
