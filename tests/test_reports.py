import math

from ledgerline.plans import audit as A
from ledgerline.plans import bank as BK
from ledgerline.plans import quality as Q
from ledgerline.plans import reports as R
from tests.compare import assert_same, duck_rows


def test_reports_match_sql(spark, odd):
    for fn, sql in [(R.yearly_summary, R.YEARLY_SUMMARY_SQL), (R.payer_outstanding, R.PAYER_OUTSTANDING_SQL),
                    (R.category_spend_by_month, R.CATEGORY_SPEND_BY_MONTH_SQL),
                    (R.expense_rollup_by_year, R.EXPENSE_ROLLUP_BY_YEAR_SQL),
                    (R.top_targets_by_year, R.TOP_TARGETS_BY_YEAR_SQL),
                    (R.payer_statement_monthly, R.PAYER_STATEMENT_MONTHLY_SQL),
                    (R.advance_aging, R.ADVANCE_AGING_SQL)]:
        assert_same(fn(spark, odd), sql, odd)


def test_quality_matches_sql(spark, odd):
    for fn, sql in [(Q.undated_rows, Q.UNDATED_ROWS_SQL), (Q.ledger_quality_report, Q.LEDGER_QUALITY_REPORT_SQL),
                    (Q.duplicate_entries, Q.DUPLICATE_ENTRIES_SQL), (Q.late_entries, Q.LATE_ENTRIES_SQL),
                    (Q.flag_date_mismatch, Q.FLAG_DATE_MISMATCH_SQL)]:
        assert_same(fn(spark, odd), sql, odd)


def test_late_entries_across_blocks(spark, odd):
    from ledgerline.sources.ledger import load_source
    assert_same(Q.late_entries_of(load_source(spark, odd), block=64), Q.LATE_ENTRIES_SQL, odd)


def test_bank_matches_sql(spark, odd):
    for fn, sql in [(BK.daily_bank_balance, BK.DAILY_BANK_BALANCE_SQL),
                    (BK.reconcile_at_latest_snapshot, BK.RECONCILE_AT_LATEST_SNAPSHOT_SQL),
                    (BK.cash_gap_by_snapshot, BK.CASH_GAP_BY_SNAPSHOT_SQL)]:
        assert_same(fn(spark, odd), sql, odd)


def test_audit_matches_sql(spark, odd):
    for fn, sql in [(A.first_source_match, A.FIRST_SOURCE_MATCH_SQL),
                    (A.correction_history, A.CORRECTION_HISTORY_SQL),
                    (A.audit_retry_duplicates, A.AUDIT_RETRY_DUPLICATES_SQL),
                    (A.dedupe_audit_log, A.DEDUPE_AUDIT_LOG_SQL),
                    (A.payer_flip_history, A.PAYER_FLIP_HISTORY_SQL)]:
        assert_same(fn(spark, odd), sql, odd)


def test_dedupe_is_idempotent(spark, odd):
    once = A.dedupe_log_of(A.load_log(spark, odd))
    twice = A.dedupe_log_of(once)
    assert once.count() == twice.count() == A.load_log(spark, odd).distinct().count()


def test_quantiles_within_rank_error(spark, odd):
    got = {r["category"]: r for r in R.expense_amount_quantiles(spark, odd).collect()}
    _, rows = duck_rows("""SELECT pl_category, list(amount ORDER BY amount) FROM ledger_entries
                           WHERE date IS NOT NULL AND pl = 'Expenditure' AND amount IS NOT NULL
                           GROUP BY pl_category""", odd)
    assert len(rows) == len(got)
    for cat, amounts in rows:
        n = len(amounts)
        r = got[cat]
        assert r["rows"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = max(1, math.ceil(q * n))
            lo = sum(1 for a in amounts if a < r[col]) + 1
            hi = sum(1 for a in amounts if a <= r[col])
            tol = 0.01 * n
            assert lo - tol <= exact <= hi + tol, (cat, col)


def test_distinct_counterparties_within_error(spark, odd):
    got = {r["yearmon"]: r for r in R.distinct_counterparties_by_month(spark, odd).collect()}
    _, rows = duck_rows("""SELECT CAST(date_trunc('month', date) AS DATE), count(*), count(DISTINCT target)
                           FROM ledger_entries WHERE date IS NOT NULL AND pl = 'Expenditure' AND target IS NOT NULL
                           GROUP BY 1""", odd)
    assert len(rows) == len(got)
    good = sum(1 for m, n, d in rows if got[m]["rows"] == n and abs(got[m]["approx_targets"] - d) <= 0.05 * d)
    assert good >= 0.95 * len(rows)


def test_name_variants(spark):
    # Made-up payer names for the test.
    rows = [(2, "Owner"), (3, "owner "), (4, "ｏｗｎｅｒ"), (5, "owner"), (6, "staff_001"), (7, None)]
    df = spark.createDataFrame(rows, "src_row BIGINT, name STRING")
    got = Q.name_variants_of(df).collect()
    assert len(got) == 1
    assert got[0]["key"] == "owner" and got[0]["rows"] == 4
    assert got[0]["variants"] == sorted(["Owner", "owner ", "ｏｗｎｅｒ", "owner"], key=lambda s: s.encode())


def test_flag_date_mismatch_labels(spark):
    import datetime as dt
    from ledgerline.sources.tables import SOURCE_LEDGER_SCHEMA
    d = dt.date
    adv, bank = "立替", "bank"

    def row(n, date, way, flag, paid):
        return (n, date, "p", "Expenditure", 100, way, None, None, None, None, None, flag, paid)

    rows = [row(2, d(2024, 1, 5), adv, True, None),              # flag without date
            row(3, d(2024, 1, 5), adv, False, d(2024, 2, 1)),    # date without flag
            row(4, d(2024, 1, 5), adv, True, d(2023, 12, 31)),   # repaid before booking
            row(5, d(2024, 1, 5), adv, True, d(2024, 1, 31)),    # consistent
            row(6, d(2024, 1, 5), adv, None, d(2024, 1, 31)),    # unknown flag
            row(7, d(2024, 1, 5), "立替 ", True, None),          # not the advance label
            row(8, None, adv, True, None),                       # undated
            row(9, d(2024, 1, 5), bank, True, None)]             # direct row
    got = {r["src_row"]: r["issue"] for r in Q.flag_date_mismatch_of(
        spark.createDataFrame(rows, SOURCE_LEDGER_SCHEMA)).collect()}
    assert got == {2: "flag_without_date", 3: "date_without_flag", 4: "repaid_before_booking"}
