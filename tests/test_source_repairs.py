"""Exported sheets, label repairs, undone corrections and the cash forecast."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

from ledgerline.plans import repairs
from ledgerline.plans.forecast import cash_forecast_of
from ledgerline.sources.ledger import load_source
from ledgerline.sources.sheet import read_exported_sheet
from ledgerline.sources.tables import BANK_SNAPSHOT_SCHEMA, CORRECTION_LOG_SCHEMA, SOURCE_LEDGER_SCHEMA
from tests.compare import assert_same

HEADER = ("amount,date,name,pl,pl-payment-way,pl-category,pl-detail,target,pl-purpose,ex-type,"
          "substitution-paied,substitution-paid-date\n")


def test_sheet_records_are_numbered_across_files_before_undated_ones_go(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text(
        HEADER + '5,2024-01-02, A ,Income,bank,,"two\nlines, ""quoted""",,,,TRUE,\n7,,B,Income,,,,,,,,\n')
    (tmp_path / "part-1.csv").write_text(HEADER + '9,2024-01-03,"",Expenditure,立替,,,,,,false,2024-02-01\n')
    rows = sorted(map(tuple, read_exported_sheet(spark, str(tmp_path), line_end="\n").collect()))
    assert rows == [
        (2, dt.date(2024, 1, 2), " A ", "Income", 5, "bank", None, 'two\nlines, "quoted"', None, None, None, True),
        (4, dt.date(2024, 1, 3), None, "Expenditure", 9, "立替", None, None, None, None, None, False),
    ]


def plain_repairs(rows):
    """(src_row, column, old, new) of every label that is not in its standard spelling."""
    out = set()
    for c in repairs.LABEL_COLUMNS:
        spelt = defaultdict(Counter)
        for r in rows:
            if r[c] is not None:
                spelt[unicodedata.normalize("NFKC", r[c]).strip().lower()][r[c]] += 1
        standard = {k: min(v, key=lambda s: (-v[s], s.encode())) for k, v in spelt.items()}
        standard |= {"pl": {"expenditure": "Expenditure"}, "pl_payment_way": {"立替": "立替"}}.get(c, {})
        new = {s: standard[k] for k, v in spelt.items() for s in v}
        out |= {(r["src_row"], c, r[c], new[r[c]]) for r in rows if r[c] is not None and new[r[c]] != r[c]}
    return out


def test_label_repairs_equal_a_plain_version_and_leave_nothing_to_repair(spark, small, tmp_path):
    source = load_source(spark, small)
    repaired, changes = repairs.repair_labels_of(source, str(tmp_path))
    found = [tuple(r) for r in changes.collect()]
    assert found and len(found) == len(set(found))
    assert set(found) == plain_repairs(source.collect())
    assert repairs.misspelt_labels_of(repaired).isEmpty()
    kept = [c for c in source.columns if c not in repairs.LABEL_COLUMNS]
    assert source.select(kept).exceptAll(repaired.select(kept)).isEmpty()
    assert source.count() == repaired.count()


def test_undone_corrections_match_reference_sql(spark, small):
    assert_same(repairs.undo_corrections(spark, small), repairs.UNDO_CORRECTIONS_SQL, small)


def test_earliest_undone_entry_counts_unless_entries_disagree(spark, tmp_path):
    def entry(name, flag):
        return (dt.date(2024, 1, 1), name, "Expenditure", 5, "立替", None, None, None, None, None, flag, None)

    source = spark.createDataFrame([(n, *entry(name, flag)) for n, name, flag in
                                    ((2, "A", True), (3, "B", True), (4, "C", None), (5, "D", True))], SOURCE_LEDGER_SCHEMA)
    first, second = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    log = spark.createDataFrame([(*entry(name, flag), at) for name, flag, at in (
        ("A", False, first), ("A", False, first), ("A", True, second),
        ("B", False, first), ("B", None, first), ("C", True, second))], CORRECTION_LOG_SCHEMA)
    restored, changes = repairs.undo_corrections_of(source, log, str(tmp_path), since=first)
    assert sorted(map(tuple, changes.collect())) == [(2, True, False), (4, None, True)]
    assert repairs.undo_corrections_of(restored, log, str(tmp_path), since=first)[1].isEmpty()


def test_forecast_repeats_the_usual_year(spark):
    flows = spark.createDataFrame([(dt.date(2023, 2, 1), 100), (dt.date(2022, 2, 1), 300), (dt.date(2023, 3, 1), -500),
                                   (dt.date(2024, 1, 1), 9_999), (None, 7)], "yearmon date, cf_mon long")
    read = spark.createDataFrame([(1, dt.datetime(2024, 1, 20), 1_000, None, None)], BANK_SNAPSHOT_SCHEMA)
    rows = [tuple(r) for r in cash_forecast_of(flows, read, months=3, reserve=750).orderBy("month").collect()]
    low = dt.date(2024, 3, 1)
    assert rows == [(dt.date(2024, 2, 1), 200, 1_200, low), (low, -500, 700, low), (dt.date(2024, 4, 1), -33, 667, low)]
    unknown = spark.createDataFrame([(1, dt.datetime(2024, 1, 20), None, None, None)], BANK_SNAPSHOT_SCHEMA)
    assert cash_forecast_of(flows, unknown).isEmpty()
