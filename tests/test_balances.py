from pyspark.sql import functions as F

from ledgerline.operators.running import running_sums, RunningSum, Key
from ledgerline.plans import balances as B
from ledgerline.sources.ledger import load_ledger
from tests.compare import assert_same


def test_running_pl_cash_matches_sql(spark, medium):
    assert_same(B.running_pl_cash(spark, medium), B.RUNNING_PL_CASH_SQL, medium)


def test_running_pl_cash_on_odd_rows(spark, odd):
    assert_same(B.running_pl_cash(spark, odd), B.RUNNING_PL_CASH_SQL, odd)


def test_hot_dates_split_into_buckets(spark, medium):
    """Forcing tiny buckets splits every date; the sums must not change."""
    led = load_ledger(spark, medium)
    out = B.running_pl_cash_of(led, ranges=3).select("src_row", "date", "pl_all", "cash_all")
    assert_same(out, B.RUNNING_PL_CASH_SQL, medium)


def test_session_totals(spark, medium):
    assert_same(B.running_session_totals(spark, medium), B.RUNNING_SESSION_TOTALS_SQL, medium)


def test_year_to_date(spark, odd):
    assert_same(B.year_to_date_balances(spark, odd), B.YEAR_TO_DATE_BALANCES_SQL, odd)


def test_small_tables(spark, odd):
    for fn, sql in [(B.signed_amounts, B.SIGNED_AMOUNTS_SQL), (B.ledger_years, B.LEDGER_YEARS_SQL),
                    (B.closing_balances, B.CLOSING_BALANCES_SQL), (B.daily_balances, B.DAILY_BALANCES_SQL),
                    (B.reserve_breaches, B.RESERVE_BREACHES_SQL),
                    (B.cash_position_as_of, B.CASH_POSITION_AS_OF_SQL)]:
        assert_same(fn(spark, odd), sql, odd)


def test_descending_and_grouped_hot_buckets(spark, odd):
    """Descending dates, a middle order column and grouped sums, against plain windows."""
    from pyspark.sql import Window
    led = load_ledger(spark, odd).withColumn("v", F.col("amount"))
    order = [Key("date", desc=True), Key("session"), Key("src_row")]
    got = running_sums(led, order, [RunningSum("a", F.col("v")), RunningSum("b", F.col("v"), ("name",))],
                       ranges=2).select("src_row", "a", "b")
    rows = [k.sort() for k in order]
    wa = Window.orderBy(*rows).rowsBetween(Window.unboundedPreceding, 0)
    wb = Window.partitionBy("name").orderBy(*rows).rowsBetween(Window.unboundedPreceding, 0)
    nulls = F.col("v").isNull().cast("long")
    want = led.select("src_row",
                      F.when(F.sum(nulls).over(wa) > 0, None).otherwise(F.sum("v").over(wa)).alias("a"),
                      F.when(F.sum(nulls).over(wb) > 0, None).otherwise(F.sum("v").over(wb)).alias("b"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_period_sums_match_plain_windows(spark, odd):
    """Sums restarting each year or month, ascending and descending, with split buckets and NULL dates last."""
    from pyspark.sql import Window
    led = (load_ledger(spark, odd).withColumn("v", F.col("amount"))
           .withColumn("d2", F.when(F.col("src_row") % 7 == 0, None).otherwise(F.col("date")))
           .withColumn("y", F.date_format("d2", "yyyy")).withColumn("m", F.trunc("d2", "month")))
    nulls = F.col("v").isNull().cast("long")
    for desc in (False, True):
        order = [Key("d2", desc=desc), Key("session"), Key("src_row")]
        got = running_sums(led, order, [RunningSum("a", F.col("v"), (), ("y",)),
                                        RunningSum("b", F.col("v"), ("session",), ("m",)),
                                        RunningSum("c", F.col("v"), ("session",))],
                           ranges=3).select("src_row", "a", "b", "c")
        rows = [k.sort() for k in order]
        cols = []
        for name, part in (("a", ["y"]), ("b", ["session", "m"]), ("c", ["session"])):
            w = Window.partitionBy(*part).orderBy(*rows).rowsBetween(Window.unboundedPreceding, 0)
            cols.append(F.when(F.sum(nulls).over(w) > 0, None).otherwise(F.sum("v").over(w)).alias(name))
        want = led.select("src_row", *cols)
        assert sorted(got.collect()) == sorted(want.collect())
