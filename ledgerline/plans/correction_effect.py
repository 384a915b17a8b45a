"""Did a correction of reimbursement flags bring book cash closer to the bank balance?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import ledger as L
from ledgerline.operators.running import RunningSum, small_running_sums
from ledgerline.plans.audit import dedupe_log_of, load_log
from ledgerline.plans.bank import load_bank
from ledgerline.sources.ledger import load_source

DAY = 86_400_000_000


def _signed() -> Column:
    return F.coalesce(L.signed_amount("pl", "amount"), F.lit(0))


def write_back_effect_of(source: DataFrame, log: DataFrame, bank: DataFrame) -> DataFrame:
    """Per correction run, book cash and its gap to the bank just before and just after.

    The log holds each row as it was, so cash after a run is today's cash without the
    effects of later runs, over rows dated up to the run's day (UTC). A row's effect is
    taken off from its date and put back from its correction, whichever of the two is later.
    All of this is one running sum over time. Its table has one row for each day, run and reading.
    """
    direct = L.is_direct("pl_payment_way")
    dated = (F.unix_date("date").cast("long") * DAY).alias("at")
    cash = source.where(F.col("date").isNotNull() & (direct | F.col("substitution_paied"))).select(dated, _signed().alias("value"))

    run = F.unix_micros("updated_at")
    effect = F.when(direct | F.col("substitution_paied").isNull(), 0).when(F.col("substitution_paied"), -_signed()).otherwise(_signed())
    entries = dedupe_log_of(log).select("updated_at", run.alias("run"), dated, effect.alias("effect"))
    # Added up by day first: the steps below then read a small table.
    daily = entries.groupBy("updated_at", "run", "at").agg(F.sum("effect").alias("effect"), F.count(F.lit(1)).alias("rows"))
    known = F.col("at") <= F.col("run")
    runs = daily.groupBy("updated_at", "run").agg(
        F.coalesce(F.sum(F.when(known, F.col("rows"))), F.lit(0)).alias("corrections"),
        F.coalesce(F.sum(F.when(known, F.col("effect"))), F.lit(0)).alias("own"))
    taken_off = daily.where("at is not null").select("at", (-F.col("effect")).alias("value"))
    put_back = daily.where("at is not null").select(F.greatest("at", "run").alias("at"), F.col("effect").alias("value"))
    steps = cash.groupBy("at").agg(F.sum("value").alias("value"))
    for more in (taken_off, put_back, runs.select(F.col("run").alias("at"), F.lit(0).alias("value"))):
        steps = steps.unionByName(more)

    read = bank.where(F.col("balance").isNotNull()).select(
        F.unix_micros("observed_at").alias("at"), F.lit(0).alias("value"), F.struct("snapshot_id", "balance").alias("reading"))
    timeline = (steps.unionByName(read, allowMissingColumns=True).groupBy("at")
                .agg(F.sum("value").alias("value"), F.max("reading")["balance"].alias("balance")))
    timeline = small_running_sums(timeline, ["at"], [RunningSum("cash_after", F.col("value"))]).withColumn(
        "bank_balance", F.last("balance", ignorenulls=True).over(Window.orderBy("at")))
    before = F.col("cash_after") - F.col("own")
    return runs.join(timeline, F.col("run") == F.col("at")).select(
        "updated_at", "corrections", before.alias("cash_before"), "cash_after", "bank_balance",
        (before - F.col("bank_balance")).alias("gap_before"), (F.col("cash_after") - F.col("bank_balance")).alias("gap_after"))


def write_back_effect(spark: SparkSession, root: str) -> DataFrame:
    """The gap between book cash and the bank just before and just after each past correction run."""
    return write_back_effect_of(load_source(spark, root), load_log(spark, root), load_bank(spark, root))


WRITE_BACK_EFFECT_SQL = """
WITH log AS (
  SELECT updated_at, date, CASE WHEN pl IS NULL OR amount IS NULL OR substitution_paied IS NULL
                                  OR coalesce(pl_payment_way, '立替') <> '立替' THEN 0
                                WHEN substitution_paied = (pl = 'Expenditure') THEN amount ELSE -amount END AS effect
  FROM (SELECT DISTINCT * FROM correction_log)
), cash AS (
  SELECT date, CASE WHEN pl IS NULL OR amount IS NULL THEN 0 WHEN pl = 'Expenditure' THEN -amount ELSE amount END AS signed
  FROM ledger_entries WHERE coalesce(pl_payment_way, '立替') <> '立替' OR substitution_paied
), runs AS (SELECT DISTINCT updated_at, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM log),
after AS (
  SELECT r.*, (SELECT count(*) FROM log l WHERE l.updated_at = r.updated_at AND l.date <= r.day) AS corrections,
    (SELECT coalesce(sum(effect), 0) FROM log l WHERE l.updated_at = r.updated_at AND l.date <= r.day) AS own,
    (SELECT coalesce(sum(signed), 0) FROM cash c WHERE c.date <= r.day)
      - (SELECT coalesce(sum(effect), 0) FROM log l WHERE l.updated_at > r.updated_at AND l.date <= r.day) AS cash,
    (SELECT arg_max(balance, (observed_at, snapshot_id)) FROM bank_snapshots b
     WHERE balance IS NOT NULL AND b.observed_at <= r.updated_at) AS bank
  FROM runs r
)
SELECT updated_at, corrections, CAST(cash - own AS BIGINT) AS cash_before, CAST(cash AS BIGINT) AS cash_after,
  bank AS bank_balance, CAST(cash - own - bank AS BIGINT) AS gap_before, CAST(cash - bank AS BIGINT) AS gap_after
FROM after
"""
