"""Management reports over the ledger: yearly and monthly totals, payers, counterparties."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import ledger as L
from ledgerline.operators.topk import top_k_per_group
from ledgerline.plans.balances import EXAMPLE_AS_OF
from ledgerline.plans.common import LEDGER_VIEW_SQL, with_amounts
from ledgerline.settings import EXPENSE_SESSION
from ledgerline.sources.ledger import load_ledger



def is_expense():
    """Rows on the expenditure side, label compared exactly."""
    return F.col("session") == F.lit(EXPENSE_SESSION)


def yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per booking year: rows, expenditure, other inflows and net P&L."""
    led = load_ledger(spark, root)
    other = F.col("session").isNotNull() & (F.col("session") != F.lit(EXPENSE_SESSION))
    out = led.groupBy(L.year_text("date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        L.strict_sum("amount", is_expense()).alias("expenditure"),
        L.strict_sum("amount", other).alias("inflow"),
        F.count_if(F.col("session").isNull()).alias("_null_side"))
    net = F.when(F.col("_null_side") > 0, F.lit(None)).otherwise(F.col("inflow") - F.col("expenditure"))
    return out.select("year", "rows", "expenditure", "inflow", net.cast("bigint").alias("net"))


YEARLY_SUMMARY_SQL = LEDGER_VIEW_SQL + """
, y AS (
  SELECT year, count(*) AS rows,
    CASE WHEN count(*) FILTER (WHERE session = 'Expenditure' AND amount IS NULL) > 0 THEN NULL
         ELSE coalesce(sum(amount) FILTER (WHERE session = 'Expenditure'), 0) END AS expenditure,
    CASE WHEN count(*) FILTER (WHERE session <> 'Expenditure' AND amount IS NULL) > 0 THEN NULL
         ELSE coalesce(sum(amount) FILTER (WHERE session <> 'Expenditure'), 0) END AS inflow,
    count(*) FILTER (WHERE session IS NULL) AS null_side
  FROM cashed GROUP BY year
)
SELECT year, rows, CAST(expenditure AS BIGINT) AS expenditure, CAST(inflow AS BIGINT) AS inflow,
       CAST(CASE WHEN null_side > 0 THEN NULL ELSE inflow - expenditure END AS BIGINT) AS net
FROM y
"""


def payer_outstanding(spark: SparkSession, root: str) -> DataFrame:
    """Per payer, the advances still owed at the end of the ledger."""
    led = with_amounts(load_ledger(spark, root))
    unpaid = ((F.col("way").isNull() | L.is_advance("way"))
              & ~F.coalesce(F.col("substitution_paid"), F.lit(False)))
    return (led.where(unpaid).groupBy("name")
            .agg(F.count(F.lit(1)).alias("unpaid_rows"), L.strict_sum("signed").alias("unpaid_total")))


PAYER_OUTSTANDING_SQL = LEDGER_VIEW_SQL + """
SELECT name, count(*) AS unpaid_rows,
  CAST(CASE WHEN count(*) FILTER (WHERE signed IS NULL) > 0 THEN NULL ELSE sum(signed) END AS BIGINT) AS unpaid_total
FROM cashed WHERE (way IS NULL OR way = '立替') AND NOT coalesce(flag, false)
GROUP BY name
"""


def category_spend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Expenditure per account category and booking month."""
    led = load_ledger(spark, root).where(is_expense())
    return (led.groupBy("category", L.month_start("date").alias("yearmon"))
            .agg(F.count(F.lit(1)).alias("rows"), L.strict_sum("amount").alias("spend")))


CATEGORY_SPEND_BY_MONTH_SQL = LEDGER_VIEW_SQL + """
SELECT category, yearmon, count(*) AS rows,
  CAST(CASE WHEN count(*) FILTER (WHERE amount IS NULL) > 0 THEN NULL ELSE sum(amount) END AS BIGINT) AS spend
FROM cashed WHERE session = 'Expenditure' GROUP BY category, yearmon
"""


def expense_rollup_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Expenditure by (year, purpose, type), with purpose, year and grand subtotals."""
    led = load_ledger(spark, root).where(is_expense()).withColumn("year", L.year_text("date"))
    out = led.rollup("year", "purpose", "type").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("rows"), L.strict_sum("amount").alias("spend"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2)
             .otherwise(3).cast("int"))
    return out.select(level.alias("level"), "year", "purpose", "type", "rows", "spend")


EXPENSE_ROLLUP_BY_YEAR_SQL = LEDGER_VIEW_SQL + """
, e AS (SELECT * FROM cashed WHERE session = 'Expenditure')
SELECT CAST(CASE grouping(year, purpose, type) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       year, purpose, type, count(*) AS rows,
       CAST(CASE WHEN count(*) FILTER (WHERE amount IS NULL) > 0 THEN NULL ELSE sum(amount) END AS BIGINT) AS spend
FROM e GROUP BY ROLLUP (year, purpose, type)
"""


def top_targets_by_year(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The `k` counterparties with the most expenditure in each booking year."""
    led = (load_ledger(spark, root)
           .where(is_expense() & F.col("target").isNotNull() & F.col("amount").isNotNull())
           .withColumn("year", L.year_text("date")))
    spend = led.groupBy("year", "target").agg(F.sum("amount").cast("bigint").alias("spend"))
    top = top_k_per_group(spend, ["year"], [F.col("spend").desc(), F.col("target").asc()], k,
                          tie_cols=["target"])
    return top.select("year", F.col("rank").cast("int").alias("rank"), "target", "spend")


TOP_TARGETS_BY_YEAR_SQL = LEDGER_VIEW_SQL + """
, s AS (SELECT year, target, CAST(sum(amount) AS BIGINT) AS spend FROM cashed
        WHERE session = 'Expenditure' AND target IS NOT NULL AND amount IS NOT NULL GROUP BY year, target),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY spend DESC, target ASC) AS rank FROM s)
SELECT year, CAST(rank AS INTEGER) AS rank, target, spend FROM r WHERE rank <= 10
"""


def payer_statement_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per payer and booking month: advances made, reimbursed, still open and of unknown state."""
    led = load_ledger(spark, root).where(L.is_advance("way"))
    flag = F.col("substitution_paid")
    return led.groupBy("name", L.month_start("date").alias("yearmon")).agg(
        F.count(F.lit(1)).alias("advances"),
        L.strict_sum("amount").alias("advanced"),
        L.strict_sum("amount", flag == F.lit(True)).alias("reimbursed"),
        L.strict_sum("amount", flag == F.lit(False)).alias("open"),
        L.strict_sum("amount", flag.isNull()).alias("unknown"))


PAYER_STATEMENT_MONTHLY_SQL = LEDGER_VIEW_SQL + """
SELECT name, yearmon, count(*) AS advances,
  CAST(CASE WHEN count(*) FILTER (WHERE amount IS NULL) > 0 THEN NULL ELSE sum(amount) END AS BIGINT) AS advanced,
  CAST(CASE WHEN count(*) FILTER (WHERE flag AND amount IS NULL) > 0 THEN NULL
            ELSE coalesce(sum(amount) FILTER (WHERE flag), 0) END AS BIGINT) AS reimbursed,
  CAST(CASE WHEN count(*) FILTER (WHERE NOT flag AND amount IS NULL) > 0 THEN NULL
            ELSE coalesce(sum(amount) FILTER (WHERE NOT flag), 0) END AS BIGINT) AS open,
  CAST(CASE WHEN count(*) FILTER (WHERE flag IS NULL AND amount IS NULL) > 0 THEN NULL
            ELSE coalesce(sum(amount) FILTER (WHERE flag IS NULL), 0) END AS BIGINT) AS unknown
FROM cashed WHERE way = '立替' GROUP BY name, yearmon
"""


def advance_aging(spark: SparkSession, root: str, as_of: dt.date = EXAMPLE_AS_OF) -> DataFrame:
    """Unreimbursed advances open at `as_of`, with their age in days."""
    led = load_ledger(spark, root)
    open_ = L.is_advance("way") & (F.col("substitution_paid") == F.lit(False)) & (F.col("date") <= F.lit(as_of))
    return led.where(open_).select("src_row", "name", "amount",
                                   F.datediff(F.lit(as_of), F.col("date")).cast("int").alias("age_days"))


ADVANCE_AGING_SQL = LEDGER_VIEW_SQL + f"""
SELECT src_row, name, amount, CAST(DATE '{EXAMPLE_AS_OF.isoformat()}' - date AS INTEGER) AS age_days
FROM cashed WHERE way = '立替' AND flag = false AND date <= DATE '{EXAMPLE_AS_OF.isoformat()}'
"""


def expense_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of expenditure amounts per category.

    Quantile sketches are merged map-side, so a large category costs no more
    than its sketch; the rank error is at most ``rows / accuracy``.
    """
    led = load_ledger(spark, root).where(is_expense() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = led.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("category", "rows", *[F.col("_q")[i].cast("bigint").alias(n)
                                            for i, n in enumerate(["p50", "p90", "p99"])])


def distinct_counterparties_by_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct counterparties paid per booking month (HyperLogLog++)."""
    led = load_ledger(spark, root).where(is_expense() & F.col("target").isNotNull())
    return led.groupBy(L.month_start("date").alias("yearmon")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("target", rsd).alias("approx_targets"))
