import datetime as dt

from ledgerline.plans import series as V
from ledgerline.plans.balances import interim_ledger_of
from ledgerline.plans.settlement import settled_ledger_of
from tests.compare import assert_same
from tests.golden import golden_ledger


def test_track_series_matches_sql(spark, odd):
    assert_same(V.track_series(spark, odd), V.TRACK_SERIES_SQL, odd)


def test_balance_series_golden(spark):
    out = V.balance_series_of(interim_ledger_of(golden_ledger(spark)), "before").collect()
    by = {(r["series"], r["x"]): (r["first"], r["last"], r["lowest"], r["highest"]) for r in out}
    assert len(by) == len(out)
    assert by["PL_all", dt.date(2022, 11, 1)] == (210000, 180000, 180000, 210000)
    assert by["PL_all", dt.date(2023, 2, 1)] == (189000, 170000, 170000, 189000)
    assert by["Income_2023", dt.date(2023, 3, 1)] == (25000, 25000, 25000, 25000)
    assert by["Cash_2024", dt.date(2024, 2, 1)] == (-40000, -40000, -40000, -40000)


def test_balances_are_stored_without_texts(spark):
    balances = interim_ledger_of(golden_ledger(spark), columns=V.BALANCE_COLUMNS)
    assert balances.columns == V.BALANCE_COLUMNS
    stored = {c for file in balances.inputFiles() for c in spark.read.parquet(file).columns}
    assert "amount" in stored and not {"name", "category", "details", "target"} & stored


def test_settlement_series_golden(spark):
    out = V.settlement_series_of(settled_ledger_of(golden_ledger(spark))).collect()
    by = {(r["src_row"], r["axis"]): (r["series"], r["x"], r["value"]) for r in out}
    assert by[3, "date"] == ("sub paid", dt.date(2022, 11, 10), -20000)
    assert by[3, "settled_at"] == ("sub paid", dt.date(2022, 12, 31), -20000)
    assert by[8, "settled_at"] == ("sub paid", dt.date(2023, 3, 31), -60000)
    assert (15, "date") in by and (15, "settled_at") not in by


def test_balance_series_stages(spark, small):
    df = V.balance_series(spark, small)
    assert {r["stage"] for r in df.select("stage").distinct().collect()} == {"before", "after"}
    assert df.count() == df.select("stage", "series", "x").distinct().count()
