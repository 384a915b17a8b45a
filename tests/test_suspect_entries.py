"""Checks of entries, the journal and the effect of corrections."""

import datetime as dt

import pytest

from ledgerline.plans import correction_effect, journal, suspect_entries
from ledgerline.sources.ledger import load_source
from tests.compare import assert_same
from tests.golden import ledger_rows

JOBS = {
    correction_effect.write_back_effect: correction_effect.WRITE_BACK_EFFECT_SQL,
    journal.double_entry_journal: journal.DOUBLE_ENTRY_JOURNAL_SQL,
    suspect_entries.double_claims: suspect_entries.DOUBLE_CLAIMS_SQL,
    suspect_entries.missing_fixed_costs: suspect_entries.MISSING_FIXED_COSTS_SQL,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_same_as_reference_sql(spark, small, odd, job):
    for tables in (small, odd):
        assert_same(job(spark, tables), JOBS[job], tables)


def test_journal_entries_balance_and_no_row_is_lost(spark, odd):
    source = load_source(spark, odd)
    lines = journal.double_entry_journal_of(source)
    assert lines.groupBy("src_row", "entry").sum("amount").where("`sum(amount)` <> 0").isEmpty()
    unposted = journal.unposted_rows_of(source)
    assert lines.select("src_row").distinct().count() + unposted.count() == source.count()


def claims(spark, days):
    rows = [dict(src_row=i, date=dt.date(2024, 1, day), session="Expenditure", amount=500, way=way, substitution_paid=False)
            for i, (day, way) in enumerate(days, start=2)]
    return {r["src_row"]: (r["matches"], r["nearest_src_row"])
            for r in suspect_entries.double_claims_of(ledger_rows(spark, rows)).collect()}


def test_nearest_claim(spark):
    assert claims(spark, [(1, "立替"), (9, "立替")]) == {}
    assert claims(spark, [(5, "立替"), (2, "card"), (8, "bank")]) == {2: (2, 3)}
    assert claims(spark, [(5, "立替"), (5, "立替"), (4, "立替")]) == {2: (2, 3), 3: (2, 2), 4: (2, 2)}


def test_months_of_a_missing_rent(spark):
    months = [1, 2, 3, 6, 8, 9, 10]
    rows = [dict(src_row=m, date=dt.date(2024, m, 5), session="Expenditure", amount=1, way="bank", type="fixed") for m in months]
    rows.append(dict(src_row=99, date=dt.date(2025, 1, 31), session="Income", amount=1, way="bank"))
    found = suspect_entries.missing_fixed_costs_of(ledger_rows(spark, rows)).orderBy("missing_from").collect()
    assert [(r["missing_from"], r["months"], r["resumed"]) for r in found] == [
        (dt.date(2024, 4, 1), 2, dt.date(2024, 6, 1)), (dt.date(2024, 11, 1), 3, None)]
