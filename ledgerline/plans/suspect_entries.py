"""Entries to look into before reconciliation blames a gap on advances: claimed twice, or never made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import ledger as L
from ledgerline.operators.topk import top_k_per_group
from ledgerline.settings import EXPENSE_SESSION
from ledgerline.sources.ledger import load_ledger

CLAIM_DAYS = 7
REGULAR_MONTHS = 3


def double_claims_of(ledger: DataFrame, days: int = CLAIM_DAYS) -> DataFrame:
    """Advances with another expense of the same amount and counterparty at most `days` days away.

    Expenses without a counterparty or a positive amount take no part. `matches` counts
    the other expenses, whoever paid them; `nearest_src_row` is the fewest days away, the
    smallest row number on a tie. Expenses are first reduced to one row for each
    amount, counterparty and day, so a frequent payment is compared by days, not by rows.
    """
    spent = ledger.where((F.col("session") == EXPENSE_SESSION) & (F.col("amount") > 0) & F.col("target").isNotNull())
    same = ["target", "amount"]
    counts = spent.groupBy(*same, "date").agg(F.count(F.lit(1)).alias("_rows"))
    two = (top_k_per_group(spent.select(*same, "date", "src_row"), [*same, "date"], [F.col("src_row")], 2, "_place", ["src_row"])
           .groupBy(*same, "date").agg(F.min("src_row").alias("_first"),
                                       F.max(F.when(F.col("_place") == 2, F.col("src_row"))).alias("_second")))
    by_day = Window.partitionBy(*same).orderBy("_day")
    daily = counts.join(two, [*same, "date"]).withColumn("_day", F.unix_date("date"))

    def neighbour(step: int):
        day, row = F.lag("_day", step).over(by_day), F.lag("_first", step).over(by_day)
        return F.when(day.isNotNull(), F.struct(F.abs(F.col("_day") - day).alias("away"), row.alias("row")))

    daily = daily.select(*same, "date", "_rows", "_first", "_second",
                         F.sum("_rows").over(by_day.rangeBetween(-days, days)).alias("_near"),
                         F.array_min(F.array(neighbour(1), neighbour(-1)))["row"].alias("_other_day"))
    own_day = F.when(F.col("src_row") == F.col("_first"), F.col("_second")).otherwise(F.col("_first"))
    return (spent.where(L.is_advance("way")).join(daily, [*same, "date"]).where(F.col("_near") > 1)
            .select("src_row", "date", "name", "amount", "target", F.col("substitution_paid").alias("reimbursed"),
                    (F.col("_near") - 1).alias("matches"),
                    F.coalesce(own_day, F.col("_other_day")).alias("nearest_src_row")))


def double_claims(spark: SparkSession, root: str) -> DataFrame:
    """Advances that may be paid out twice."""
    return double_claims_of(load_ledger(spark, root))


DOUBLE_CLAIMS_SQL = f"""
WITH spent AS (SELECT * FROM ledger_entries
               WHERE date IS NOT NULL AND pl = 'Expenditure' AND amount > 0 AND target IS NOT NULL)
SELECT a.src_row, a.date, a.name, a.amount, a.target, a.substitution_paied AS reimbursed, count(*) AS matches,
  arg_min(b.src_row, (abs(a.date - b.date), b.src_row)) AS nearest_src_row
FROM spent a JOIN spent b ON a.amount = b.amount AND a.target = b.target AND a.src_row <> b.src_row
  AND abs(a.date - b.date) <= {CLAIM_DAYS}
WHERE a.pl_payment_way = '立替' GROUP BY ALL
"""


def missing_fixed_costs_of(ledger: DataFrame, regular: int = REGULAR_MONTHS) -> DataFrame:
    """Months without a fixed cost that was entered in each of the `regular` months before, or more.

    A series is the fixed costs of one counterparty and category. A gap ends before the
    series goes on (`resumed`), or with the last month of the ledger.
    """
    month = F.year("date") * 12 + F.month("date") - 1
    series = ["target", "category"]
    last = ledger.agg(F.max(month).alias("last")).scalar()
    entered = (ledger.where((F.col("session") == EXPENSE_SESSION) & (F.col("type") == "fixed") & F.col("target").isNotNull())
               .select(*series, month.alias("_month")).distinct())
    in_order = Window.partitionBy(*series).orderBy("_month")
    # Consecutive months share their distance from the row number.
    runs = (entered.withColumn("_run", F.col("_month") - F.row_number().over(in_order))
            .groupBy(*series, "_run").agg(F.max("_month").alias("_month"), F.count(F.lit(1)).alias("_months"))
            .withColumn("_next", F.lead("_month").over(in_order) - F.lead("_months").over(in_order) + 1))
    length = F.coalesce(F.col("_next") - 1, last) - F.col("_month")

    def first_day(months):
        return F.make_date(F.floor(months / 12).cast("int"), (months % 12 + 1).cast("int"), F.lit(1))

    return (runs.select(*series, first_day(F.col("_month") + 1).alias("missing_from"), length.cast("int").alias("months"),
                        first_day(F.col("_next")).alias("resumed"), "_months")
            .where((F.col("_months") >= regular) & (F.col("months") > 0)).drop("_months"))


def missing_fixed_costs(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a regular fixed cost, such as rent, was probably never entered."""
    return missing_fixed_costs_of(load_ledger(spark, root))


MISSING_FIXED_COSTS_SQL = f"""
WITH months AS (
  SELECT DISTINCT target, pl_category AS category, CAST(date_trunc('month', date) AS DATE) AS m FROM ledger_entries
  WHERE date IS NOT NULL AND pl = 'Expenditure' AND ex_type = 'fixed' AND target IS NOT NULL
), near AS (
  SELECT *, lead(m) OVER s AS resumed, lag(m, {REGULAR_MONTHS - 1}) OVER s AS earlier
  FROM months WINDOW s AS (PARTITION BY target, category ORDER BY m)
), gaps AS (
  SELECT target, category, CAST(m + INTERVAL 1 MONTH AS DATE) AS missing_from,
    CAST(date_diff('month', m, coalesce(resumed, (SELECT max(date) + INTERVAL 1 MONTH FROM ledger_entries))) - 1 AS INTEGER) AS months,
    resumed
  FROM near WHERE earlier = m - INTERVAL {REGULAR_MONTHS - 1} MONTH
)
SELECT * FROM gaps WHERE months > 0
"""
