"""Cash in the months to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.running import RunningSum, small_running_sums
from ledgerline.plans.bank import latest_reading, load_bank, utc_date
from ledgerline.plans.paid_cash import monthly_paid_cash_flow_of
from ledgerline.session import cut_lineage
from ledgerline.settings import DEFAULT_RESERVE
from ledgerline.sources.ledger import load_ledger

FORECAST_MONTHS = 12
HISTORY_YEARS = 3


def cash_forecast_of(flows: DataFrame, bank: DataFrame, months: int = FORECAST_MONTHS, years: int = HISTORY_YEARS,
                     reserve: int = DEFAULT_RESERVE) -> DataFrame:
    """Expected cash flow and bank balance at the end of each of the `months` after the latest bank reading.

    `flows` holds the cash flow `cf_mon` of each month `yearmon`. A month is expected to
    bring what the same month brought on average in the `years` before the reading, or
    the average of all those months if it had no cash flow then. `first_below_reserve`
    is the first month that ends below the reserve; NULL if none does. Without a
    known bank balance there is no forecast.
    """
    now = latest_reading(bank).where(F.col("bank_balance").isNotNull()).select(
        "bank_balance", F.trunc(utc_date("observed_at"), "month").alias("_now"))
    this_month = now.select("_now").scalar()
    past = flows.where((F.col("yearmon") < this_month) & (F.col("yearmon") >= F.add_months(this_month, -12 * years)))
    usual = past.groupBy(F.month("yearmon").alias("_month")).agg(F.avg("cf_mon").alias("_usual"))
    coming = (now.select("bank_balance", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(months)), lambda n: F.add_months("_now", n))).alias("month"))
        .withColumn("_month", F.month("month")).join(usual, "_month", "left"))
    expected = F.round(F.coalesce("_usual", past.agg(F.avg("cf_mon").alias("any")).scalar(), F.lit(0.0))).cast("bigint")
    coming = small_running_sums(coming.withColumn("expected_flow", expected), ["month"],
                                [RunningSum("_change", F.col("expected_flow"))])
    balance = F.col("bank_balance") + F.col("_change")
    low = F.min(F.when(F.col("expected_balance") < reserve, F.col("month"))).over(Window.partitionBy("bank_balance"))
    return (coming.withColumn("expected_balance", balance)
            .select("month", "expected_flow", "expected_balance", low.alias("first_below_reserve")))


def cash_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Cash in the coming twelve months, and the first month in which it would fall below the reserve."""
    flows = cut_lineage(monthly_paid_cash_flow_of(load_ledger(spark, root)))
    return cash_forecast_of(flows, load_bank(spark, root))
