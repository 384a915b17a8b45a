"""Ingest and running balances of the ledger.

The interim ledger is every dated row with six running balances: P&L and
cash all-time and year-to-date, and the unsigned total per ledger side
all-time and year-to-date. All running sums use the order (date, src_row),
so rows booked on the same day follow entry order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import ledger as L
from ledgerline.operators.running import Key, RunningSum, running_sums
from ledgerline.plans.common import LEDGER_VIEW_SQL, with_amounts
from ledgerline.settings import DEFAULT_RESERVE
from ledgerline.sources.ledger import LEDGER_COLUMNS, load_ledger, load_source

# Booking order of the interim ledger: date, then entry order.
BOOKING_ORDER = [Key("date"), Key("src_row")]

INTERIM_COLUMNS = ["src_row", "date", "year", "ym", "name", "session", "amount", "cum_all", "cum_year",
                   "pl_all", "pl_year", "cash_all", "cash_year", "way", "category", "details", "target",
                   "purpose", "type", "substitution_paid"]
# Those that no balance depends on.
INTERIM_TEXTS = ["name", "category", "details", "target", "purpose", "type"]


def ingest_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Dated source rows under canonical names, read with a declared schema."""
    return load_ledger(spark, root)


def signed_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Signed P&L amount, cash effect and normalized reimbursement flag per dated row."""
    led = with_amounts(load_ledger(spark, root))
    return led.select("src_row", "signed", "cash",
                      L.normalized_flag("way", "substitution_paid").alias("substitution_paid"))


SIGNED_AMOUNTS_SQL = LEDGER_VIEW_SQL + """
SELECT src_row, signed, cash, nflag AS substitution_paid FROM cashed
"""


def running_pl_cash_of(ledger: DataFrame, ranges: int | None = None) -> DataFrame:
    """All-time running P&L and cash after each row, in booking order."""
    led = with_amounts(ledger)
    return running_sums(led, BOOKING_ORDER, [RunningSum("pl_all", F.col("signed")),
                                             RunningSum("cash_all", F.col("cash"))], ranges)


def running_pl_cash(spark: SparkSession, root: str) -> DataFrame:
    """All-time running P&L and cash balance after each dated ledger row."""
    return running_pl_cash_of(load_ledger(spark, root)).select("src_row", "date", "pl_all", "cash_all")


RUNNING_PL_CASH_SQL = LEDGER_VIEW_SQL + """
SELECT src_row, date,
  CAST(CASE WHEN sum(CASE WHEN signed IS NULL THEN 1 ELSE 0 END) OVER w > 0 THEN NULL
            ELSE sum(signed) OVER w END AS BIGINT) AS pl_all,
  CAST(CASE WHEN sum(CASE WHEN cash IS NULL THEN 1 ELSE 0 END) OVER w > 0 THEN NULL
            ELSE sum(cash) OVER w END AS BIGINT) AS cash_all
FROM cashed
WINDOW w AS (ORDER BY date, src_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_session_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running unsigned amount per ledger side, all-time and within the booking year."""
    led = load_ledger(spark, root).withColumn("year", L.year_text("date"))
    out = running_sums(led, BOOKING_ORDER, [
        RunningSum("cum_all", F.col("amount"), ("session",)),
        RunningSum("cum_year", F.col("amount"), ("session",), ("year",)),
    ])
    return out.select("src_row", "session", "year", "cum_all", "cum_year")


RUNNING_SESSION_TOTALS_SQL = LEDGER_VIEW_SQL + """
SELECT src_row, session, year,
  CAST(CASE WHEN sum(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) OVER wa > 0 THEN NULL
            ELSE sum(amount) OVER wa END AS BIGINT) AS cum_all,
  CAST(CASE WHEN sum(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) OVER wy > 0 THEN NULL
            ELSE sum(amount) OVER wy END AS BIGINT) AS cum_year
FROM cashed
WINDOW wa AS (PARTITION BY session ORDER BY date, src_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       wy AS (PARTITION BY year, session ORDER BY date, src_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def with_year_cash(led: DataFrame, rowwise: bool = False) -> DataFrame:
    """Add `year_cash`: the cash effect under the source's yearly rule.

    In the source's yearly balances an advance's flag only counts when its year
    has exactly one ledger row, so reimbursed advances usually add nothing to
    the year-to-date cash. `rowwise=True` uses the plain cash effect instead.
    """
    if rowwise:
        return led.withColumn("year_cash", F.col("cash"))
    year_rows = led.groupBy("year").agg(F.count(F.lit(1)).alias("_year_rows"))
    return (led.join(F.broadcast(year_rows), "year", "left")  # bounded by the calendar
            .withColumn("year_cash", F.when(L.is_direct("way"), F.col("signed"))
                        .when(F.col("substitution_paid") & (F.col("_year_rows") == 1), F.col("signed"))
                        .otherwise(F.lit(0).cast("bigint")))
            .drop("_year_rows"))


def interim_ledger_of(ledger: DataFrame, rowwise_cash_year: bool = False, ranges: int | None = None,
                      columns: Sequence[str] = INTERIM_COLUMNS) -> DataFrame:
    """`columns` of the interim ledger: every dated row with its six running balances.

    The flag is published normalized: direct rows never count as reimbursed. Texts that
    `columns` lack are neither shuffled nor stored.
    """
    ledger = ledger.drop(*[c for c in INTERIM_TEXTS if c not in columns])
    led = with_year_cash(with_amounts(ledger).withColumn("year", L.year_text("date")), rowwise_cash_year)
    signed, year = L.signed_amount("session", "amount"), L.year_text("date")
    # The other columns follow from a row's own values, so they are neither shuffled nor stored.
    out = running_sums(led.select(*ledger.columns, "year_cash"), BOOKING_ORDER, [
        RunningSum("pl_all", signed),
        RunningSum("cash_all", L.cash_effect("way", "substitution_paid", signed)),
        RunningSum("cum_all", F.col("amount"), ("session",)),
        RunningSum("pl_year", signed, (), (year,)),
        RunningSum("cash_year", F.col("year_cash"), (), (year,)),
        RunningSum("cum_year", F.col("amount"), ("session",), (year,)),
    ], ranges)
    return (out.withColumn("year", year).withColumn("ym", L.month_label("date"))
            .withColumn("substitution_paid", L.normalized_flag("way", "substitution_paid"))
            .select(*columns))


def year_to_date_balances(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date P&L and cash per booking year, with the source's yearly cash rule."""
    led = with_year_cash(with_amounts(load_ledger(spark, root)).withColumn("year", L.year_text("date")))
    out = running_sums(led, BOOKING_ORDER, [RunningSum("pl_year", F.col("signed"), (), ("year",)),
                                            RunningSum("cash_year", F.col("year_cash"), (), ("year",))])
    return out.select("src_row", "year", "pl_year", "cash_year")


YEAR_TO_DATE_BALANCES_SQL = LEDGER_VIEW_SQL + """
, yc AS (
  SELECT c.*, CASE WHEN way IS NOT NULL AND way <> '立替' THEN signed
                   WHEN flag AND n.year_rows = 1 THEN signed ELSE 0 END AS ycash
  FROM cashed c JOIN (SELECT year, count(*) AS year_rows FROM cashed GROUP BY year) n USING (year)
)
SELECT src_row, year,
  CAST(CASE WHEN sum(CASE WHEN signed IS NULL THEN 1 ELSE 0 END) OVER w > 0 THEN NULL
            ELSE sum(signed) OVER w END AS BIGINT) AS pl_year,
  CAST(CASE WHEN sum(CASE WHEN ycash IS NULL THEN 1 ELSE 0 END) OVER w > 0 THEN NULL
            ELSE sum(ycash) OVER w END AS BIGINT) AS cash_year
FROM yc
WINDOW w AS (PARTITION BY year ORDER BY date, src_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def ledger_years(spark: SparkSession, root: str) -> DataFrame:
    """Booking years present in the ledger."""
    return load_ledger(spark, root).select(L.year_text("date").alias("year")).distinct()


LEDGER_YEARS_SQL = LEDGER_VIEW_SQL + "SELECT DISTINCT year FROM cashed"


def closing_balances_of(ledger: DataFrame) -> DataFrame:
    """Closing all-time P&L and book cash; each NULL if any term is."""
    led = with_amounts(ledger)
    return led.agg(L.strict_sum("signed").alias("closing_pl"), L.strict_sum("cash").alias("book_cash"))


def closing_balances(spark: SparkSession, root: str) -> DataFrame:
    """Closing all-time P&L and book cash of the whole ledger."""
    return closing_balances_of(load_ledger(spark, root))


CLOSING_BALANCES_SQL = LEDGER_VIEW_SQL + """
SELECT CAST(CASE WHEN count(*) FILTER (WHERE signed IS NULL) > 0 THEN NULL ELSE sum(signed) END AS BIGINT) AS closing_pl,
       CAST(CASE WHEN count(*) FILTER (WHERE cash IS NULL) > 0 THEN NULL ELSE sum(cash) END AS BIGINT) AS book_cash
FROM cashed
"""


def daily_balances(spark: SparkSession, root: str) -> DataFrame:
    """Daily P&L and cash movement, with closing all-time balances after each day."""
    from ledgerline.operators.running import small_running_sums

    led = with_amounts(load_ledger(spark, root))
    days = led.groupBy("date").agg(L.strict_sum("signed").alias("pl_day"), L.strict_sum("cash").alias("cash_day"))
    # One row per calendar day: bounded by the ledger's date span.
    return small_running_sums(days, ["date"], [RunningSum("pl_close", F.col("pl_day")),
                                               RunningSum("cash_close", F.col("cash_day"))])


DAILY_BALANCES_SQL = LEDGER_VIEW_SQL + """
, days AS (
  SELECT date,
    CAST(CASE WHEN count(*) FILTER (WHERE signed IS NULL) > 0 THEN NULL ELSE sum(signed) END AS BIGINT) AS pl_day,
    CAST(CASE WHEN count(*) FILTER (WHERE cash IS NULL) > 0 THEN NULL ELSE sum(cash) END AS BIGINT) AS cash_day
  FROM cashed GROUP BY date
)
SELECT date, pl_day, cash_day,
  CAST(CASE WHEN sum(CASE WHEN pl_day IS NULL THEN 1 ELSE 0 END) OVER w > 0 THEN NULL ELSE sum(pl_day) OVER w END AS BIGINT) AS pl_close,
  CAST(CASE WHEN sum(CASE WHEN cash_day IS NULL THEN 1 ELSE 0 END) OVER w > 0 THEN NULL ELSE sum(cash_day) OVER w END AS BIGINT) AS cash_close
FROM days WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def reserve_breaches_of(ledger: DataFrame, reserve: int = DEFAULT_RESERVE) -> DataFrame:
    """Months in which running book cash fell below `reserve` after some row."""
    run = running_pl_cash_of(ledger)
    below = F.col("cash_all") < F.lit(reserve)
    return (run.groupBy(F.trunc("date", "month").alias("yearmon"))
            .agg(F.min("cash_all").alias("min_cash"), F.count_if(below).alias("rows_below"))
            .where(F.col("rows_below") > 0))


def reserve_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Months where running book cash dipped below the 180,000 yen reserve."""
    return reserve_breaches_of(load_ledger(spark, root))


RESERVE_BREACHES_SQL = LEDGER_VIEW_SQL + """
, run AS (
  SELECT yearmon,
    CASE WHEN sum(CASE WHEN cash IS NULL THEN 1 ELSE 0 END) OVER w > 0 THEN NULL ELSE sum(cash) OVER w END AS cash_all
  FROM cashed WINDOW w AS (ORDER BY date, src_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT yearmon, CAST(min(cash_all) AS BIGINT) AS min_cash, count(*) FILTER (WHERE cash_all < 180000) AS rows_below
FROM run GROUP BY yearmon HAVING count(*) FILTER (WHERE cash_all < 180000) > 0
"""

# Position date of the example balance and aging reports.
EXAMPLE_AS_OF = dt.date(2020, 6, 30)


def cash_position_as_of_of(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """P&L and book cash over rows dated on or before `as_of`, late entries included."""
    led = with_amounts(ledger).where(F.col("date") <= F.lit(as_of))
    return led.agg(F.lit(as_of).alias("as_of"), F.count(F.lit(1)).alias("rows"),
                   L.strict_sum("signed").alias("pl"), L.strict_sum("cash").alias("cash"))


def cash_position_as_of(spark: SparkSession, root: str, as_of: dt.date = EXAMPLE_AS_OF) -> DataFrame:
    """P&L and book cash as they stood at the end of `as_of`."""
    return cash_position_as_of_of(load_ledger(spark, root), as_of)


CASH_POSITION_AS_OF_SQL = LEDGER_VIEW_SQL + f"""
SELECT DATE '{EXAMPLE_AS_OF.isoformat()}' AS as_of, count(*) AS rows,
  CAST(CASE WHEN count(*) FILTER (WHERE signed IS NULL) > 0 THEN NULL ELSE coalesce(sum(signed), 0) END AS BIGINT) AS pl,
  CAST(CASE WHEN count(*) FILTER (WHERE cash IS NULL) > 0 THEN NULL ELSE coalesce(sum(cash), 0) END AS BIGINT) AS cash
FROM cashed WHERE date <= DATE '{EXAMPLE_AS_OF.isoformat()}'
"""


def running_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The interim ledger, published per booking year and as a dated snapshot.

    Returns the ledger as read back from the yearly outputs.
    """
    from ledgerline.sinks.publish import publish_interim

    return publish_interim(spark, interim_ledger_of(load_ledger(spark, root)), root)


__all__ = ["LEDGER_COLUMNS", "load_source"]
