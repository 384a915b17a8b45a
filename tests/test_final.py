import datetime as dt
from ledgerline.plans.balances import interim_ledger_of
from ledgerline.plans.settlement import settled_ledger_of
from tests.golden import golden_ledger

D = dt.date

# src_row: date_paidat, is_paid, pl_total, pl_year, pl_yearmon, cash_total, cash_year, cash_yearmon, unpaid_each
FINAL = {
    2: (D(2022, 11, 1), "paid", 210000, 210000, 210000, 210000, 210000, 210000, None),
    3: (D(2022, 12, 31), "paid", 190000, 190000, 190000, 230000, 230000, 30000, None),
    4: (D(2022, 11, 20), "paid", 180000, 180000, 180000, 200000, 200000, 200000, None),
    5: (D(2022, 12, 15), "paid", 230000, 230000, 50000, 250000, 250000, 50000, None),
    11: (D(2022, 12, 20), "unpaid", 224000, 224000, 44000, -6000, -6000, -6000, -6000),
    7: (D(2023, 2, 28), "paid", 194000, -30000, -30000, 190000, -40000, -40000, None),
    8: (D(2023, 3, 31), "paid", 184000, -40000, -40000, 200000, -30000, 10000, None),
    10: (D(2023, 2, 5), "paid", 169000, -55000, -15000, 215000, -15000, -15000, None),
    9: (D(2023, 2, 5), "paid", 174000, -50000, -10000, 220000, -10000, -10000, None),
    12: (D(2023, 2, 20), "unpaid", 170000, -54000, -14000, -10000, -4000, -4000, -4000),
    13: (D(2023, 3, 3), "unpaid", 160000, -64000, -10000, -20000, -14000, -10000, -16000),
    14: (D(2023, 3, 25), "paid", 180000, -44000, 10000, 210000, -20000, 20000, None),
    15: (None, "paid", 140000, -40000, -40000, 160000, -40000, -40000, None),
}

# src_row: cum_all, cum_year, pl_all, pl_year, cash_all, cash_year (source rule)
INTERIM = {
    2: (210000, 210000, 210000, 210000, 210000, 210000), 3: (20000, 20000, 190000, 190000, 190000, 210000),
    4: (30000, 30000, 180000, 180000, 180000, 200000), 5: (260000, 260000, 230000, 230000, 230000, 250000),
    11: (36000, 36000, 224000, 224000, 230000, 250000), 7: (66000, 30000, 194000, -30000, 200000, 0),
    8: (76000, 40000, 184000, -40000, 190000, 0), 9: (265000, 5000, 189000, -35000, 195000, 5000),
    10: (91000, 55000, 174000, -50000, 180000, -10000), 12: (95000, 59000, 170000, -54000, 180000, -10000),
    13: (105000, 69000, 160000, -64000, 180000, -10000), 14: (285000, 25000, 180000, -44000, 200000, 10000),
    15: (145000, 40000, 140000, -40000, 160000, -40000),
}


def test_golden_interim(spark):
    for ranges in (None, 7):
        rows = interim_ledger_of(golden_ledger(spark), ranges=ranges).collect()
        got = {r["src_row"]: (r["cum_all"], r["cum_year"], r["pl_all"], r["pl_year"], r["cash_all"], r["cash_year"])
               for r in rows}
        assert got == INTERIM
    row = [r for r in rows if r["src_row"] == 4][0]
    assert row["substitution_paid"] is False and row["ym"] == "Nov 2022"


def test_golden_rowwise_cash_year(spark):
    rows = interim_ledger_of(golden_ledger(spark), rowwise_cash_year=True).collect()
    got = {r["src_row"]: r["cash_year"] for r in rows}
    assert got[3] == 190000 and got[7] == -30000 and got[15] == -40000


def test_golden_settlement(spark):
    rows = settled_ledger_of(golden_ledger(spark)).collect()
    got = {r["src_row"]: r["settled_at"] for r in rows if r["settled_at"] is not None}
    assert got == {3: D(2022, 12, 31), 7: D(2023, 2, 28), 8: D(2023, 3, 31)}
