"""Cash that moved and advances that can be paid back."""

import datetime as dt

import pytest

from ledgerline.plans import paid_cash as P
from ledgerline.sources.tables import BANK_SNAPSHOT_SCHEMA
from tests.compare import assert_same
from tests.golden import golden_ledger, ledger_rows

JOBS = {
    P.monthly_paid_cash_flow: P.MONTHLY_PAID_CASH_FLOW_SQL,
    P.repayment_run: P.REPAYMENT_RUN_SQL,
    P.reconcile_flips_as_of_reading: P.RECONCILE_FLIPS_AS_OF_READING_SQL,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_same_as_reference_sql(spark, small, odd, job):
    for tables in (small, odd):
        assert_same(job(spark, tables), JOBS[job], tables)


def reading(spark, balance):
    return spark.createDataFrame([(1, dt.datetime(2024, 3, 1), balance, None, None)], BANK_SNAPSHOT_SCHEMA)


def test_repayment_stops_at_the_first_advance_that_does_not_fit(spark):
    rows = [dict(src_row=i, date=dt.date(2024, 1, i), name="A", session="Expenditure", amount=a, way="立替",
                 substitution_paid=False) for i, a in ((2, 100), (3, 5000), (4, 1))]
    paid = P.repayment_run_of(ledger_rows(spark, rows), reading(spark, 1200), reserve=1000).collect()
    assert [(r["src_row"], r["balance_after"]) for r in paid] == [(2, 1100)]
    assert P.repayment_run_of(ledger_rows(spark, rows), reading(spark, None), reserve=1000).count() == 0


def test_report_after_reconciliation(spark):
    """The books hold 160,000 and the bank 150,000, so B's advance of December turns out to be repaid, in February."""
    report = P.reconciled_monthly_report_of(golden_ledger(spark), 150_000).orderBy("yearmon").collect()
    assert [tuple(r) for r in report] == [
        (dt.date(2022, 11, 1), 180_000, 180_000, 200_000, 200_000),
        (dt.date(2022, 12, 1), 44_000, 224_000, 30_000, 230_000),
        (dt.date(2023, 2, 1), -14_000, 170_000, -50_000, 180_000),
        (dt.date(2023, 3, 1), 10_000, 180_000, 0, 180_000),
    ]
