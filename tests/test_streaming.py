import datetime as dt
import os
import tempfile

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerline.plans.balances import RUNNING_PL_CASH_SQL
from ledgerline.sources.tables import SOURCE_LEDGER_SCHEMA, read_source_ledger, table_path
from ledgerline.streaming import ledger_stream as S
from tests.compare import assert_same


def _split_source(spark, root, parts=4):
    """Copy the ledger into `parts` files by entry order, as if entered over time."""
    folder = tempfile.mkdtemp(prefix="ledgerline-stream-src-")
    src = read_source_ledger(spark, table_path(root, "ledger_entries"))
    bounds = src.agg(F.min("src_row"), F.max("src_row")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = src.where((F.col("src_row") >= lo + i * step) & (F.col("src_row") < lo + (i + 1) * step))
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return folder, paths


def _stage(paths, upto):
    """A source folder holding the first `upto` part files."""
    import glob
    import shutil
    folder = tempfile.mkdtemp(prefix="ledgerline-stream-in-")
    for i, p in enumerate(paths[:upto]):
        for f in glob.glob(os.path.join(p, "*.parquet")):
            shutil.copy(f, os.path.join(folder, f"p{i}.parquet"))
    return folder


def test_streams_resume_and_count_once(spark, odd):
    _, paths = _split_source(spark, odd)
    work = tempfile.mkdtemp(prefix="ledgerline-stream-work-")
    live = _stage(paths, 2)

    def run_all():
        S.ingest_stream(S.ledger_stream(spark, live, max_files_per_trigger=1), f"{work}/ingest", f"{work}/ck1")
        S.running_ledger_stream(S.ledger_stream(spark, live, max_files_per_trigger=1), f"{work}/rows",
                                f"{work}/ck2")
        S.monthly_pl_stream(S.ledger_stream(spark, live), f"{work}/monthly", f"{work}/ck3")
        S.outstanding_advances_stream(S.ledger_stream(spark, live), f"{work}/open", f"{work}/ck4")

    run_all()
    # More files arrive, back-dated rows among them; the jobs restart from their checkpoints.
    import glob
    import shutil
    for i, p in enumerate(paths[2:], start=2):
        for f in glob.glob(os.path.join(p, "*.parquet")):
            shutil.copy(f, os.path.join(live, f"p{i}.parquet"))
    run_all()
    run_all()

    ingested = S.read_ingested(spark, f"{work}/ingest", S.INGEST_COLUMNS)
    assert ingested.count() == ingested.select("src_row").distinct().count()
    assert_same(ingested, """SELECT src_row, date, name, pl AS session, amount, pl_payment_way AS way,
                             substitution_paied AS substitution_paid FROM ledger_entries WHERE date IS NOT NULL""", odd)

    view = S.running_ledger_view(spark, f"{work}/rows")
    assert_same(view, "SELECT src_row, pl_all, cash_all FROM (" + RUNNING_PL_CASH_SQL + ")", odd)

    monthly = spark.read.parquet(f"{work}/monthly").select("yearmon", "rows", "pl_mon")
    assert_same(monthly, """SELECT CAST(date_trunc('month', date) AS DATE) AS yearmon, count(*) AS rows,
        CAST(CASE WHEN count(*) FILTER (WHERE s IS NULL) > 0 THEN NULL ELSE sum(s) END AS BIGINT) AS pl_mon
        FROM (SELECT date, CASE WHEN pl = 'Expenditure' THEN -amount WHEN pl IS NOT NULL THEN amount END AS s
              FROM ledger_entries WHERE date IS NOT NULL) GROUP BY 1""", odd)

    open_ = spark.read.parquet(f"{work}/open").select("name", "open_rows", "open_amount")
    assert_same(open_, """SELECT name, count(*) AS open_rows,
        CAST(CASE WHEN count(*) FILTER (WHERE amount IS NULL) > 0 THEN NULL ELSE sum(amount) END AS BIGINT) AS open_amount
        FROM ledger_entries WHERE date IS NOT NULL AND pl_payment_way = '立替' AND substitution_paied = false
        GROUP BY name""", odd)


def test_replayed_batch_adds_nothing(spark, small):
    src = read_source_ledger(spark, table_path(small, "ledger_entries"))
    target = tempfile.mkdtemp(prefix="ledgerline-replay-") + "/t"
    S.append_new_rows(src.where(F.col("src_row") < 1000), 0, target, S.INGEST_COLUMNS)
    S.append_new_rows(src, 1, target, S.INGEST_COLUMNS)
    S.append_new_rows(src, 1, target, S.INGEST_COLUMNS)
    out = S.read_ingested(spark, target, S.INGEST_COLUMNS)
    dated = src.where(F.col("date").isNotNull()).count()
    assert out.count() == dated == out.select("src_row").distinct().count()


def test_first_rows_are_sorted_once_to_find_copies(spark, small, tmp_path, monkeypatch):
    """They are neither sorted before they are shuffled nor kept in memory."""
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (
        plans.append(self._df._jdf.queryExecution().executedPlan().initialPlan().toString()), write(self, *a, **k))[1])
    src = read_source_ledger(spark, table_path(small, "ledger_entries"))
    S.append_new_rows(src, 0, str(tmp_path / "rows"), S.BALANCE_COLUMNS)
    assert [(p.count("Sort ["), p.count("Exchange"), p.count("InMemoryTableScan")) for p in plans] == [(1, 1, 0)]


def test_a_row_number_is_stored_once(spark, tmp_path):
    """Whatever else differs between rows of one number, in a batch or between batches; undated rows never count."""
    def batch(*rows):
        blank = [None] * 6
        return spark.createDataFrame([(n, day, name, "Expenditure", 5, None, *blank, None) for n, day, name in rows], SOURCE_LEDGER_SCHEMA)

    day, target = dt.date(2024, 1, 1), str(tmp_path / "rows")
    for number, rows in enumerate([
            batch((1, day, "a"), (1, day, None), (2, None, "a"), (3, day, "a"), (3, day, "a")),
            batch((2, None, "b")),
            batch((3, day, "b"), (2, day, "b"), (2, day, "c"), (4, None, "b"))]):
        S.append_new_rows(rows.repartition(3), number, target, S.INGEST_COLUMNS)
    stored = S.read_ingested(spark, target, S.INGEST_COLUMNS).orderBy("src_row").collect()
    assert [r["src_row"] for r in stored] == [1, 2, 3]
    assert stored[1]["name"] in ("b", "c") and stored[2]["name"] == "a"


def test_back_dated_row_rewrites_one_day(spark, small):
    src = read_source_ledger(spark, table_path(small, "ledger_entries")).where(F.col("date").isNotNull())
    late = src.agg(F.max("src_row")).first()[0]
    store = tempfile.mkdtemp(prefix="ledgerline-days-")
    for batch, rows in enumerate([src.where(F.col("src_row") < late), src]):
        S.append_new_rows(rows, batch, f"{store}/rows", S.INGEST_COLUMNS)
        S.revise_days(spark, store, batch)
    day = src.where(F.col("src_row") == late).first()["date"]
    assert [r["date"] for r in spark.read.parquet(f"{store}/totals/batch=1").collect()] == [day]
    assert [r["date"] for r in spark.read.parquet(f"{store}/days/batch=1").select("date").distinct().collect()] == [day]
    assert_same(S.running_ledger_view(spark, store), "SELECT src_row, pl_all, cash_all FROM (" + RUNNING_PL_CASH_SQL + ")", small)
