"""Running sums against a brute-force Python computation on generated ledgers."""

import datetime as dt

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F
from ledgerline.operators.running import Key, RunningSum, in_ranges, running_sums
from ledgerline.sources.ledger import load_ledger

DAYS = [dt.date(2023, 12, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 2, 1)]

row = st.tuples(st.sampled_from(DAYS + [None]), st.sampled_from(["a", "b", None]),
                st.one_of(st.none(), st.integers(-5, 5)))


def brute(rows, desc, part, period):
    """Sum of the partition's earlier rows, restarting per period; NULL after any NULL term."""
    def sort_key(r):
        d = r["date"]
        day = (d is None, -(d.toordinal()) if (desc and d) else (d.toordinal() if d else 0))
        return (day, r["side"] is None, r["side"] or "", r["src_row"])

    ordered = sorted(rows, key=sort_key)
    out = {}
    for i, r in enumerate(ordered):
        same = [x for x in ordered[: i + 1]
                if all(x[c] == r[c] for c in part) and all(x[c] == r[c] for c in period)]
        vals = [x["v"] for x in same]
        out[r["src_row"]] = None if any(v is None for v in vals) else sum(vals)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=25), st.booleans(), st.integers(1, 4))
def test_running_sums_match_brute_force(spark, rows, desc, ranges):
    data = [{"src_row": i + 2, "date": d, "side": s, "v": v,
             "year": d.strftime("%Y") if d else None} for i, (d, s, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "src_row BIGINT, date DATE, side STRING, v BIGINT, year STRING")
    order = [Key("date", desc), Key("side"), Key("src_row")]
    got = running_sums(df, order, [RunningSum("all", F.col("v")),
                                   RunningSum("per_side", F.col("v"), ("side",)),
                                   RunningSum("side_year", F.col("v"), ("side",), ("year",))],
                       ranges=ranges).collect()
    want_all = brute(data, desc, [], [])
    want_side = brute(data, desc, ["side"], [])
    want_year = brute(data, desc, ["side"], ["year"])
    for r in got:
        assert r["all"] == want_all[r["src_row"]]
        assert r["per_side"] == want_side[r["src_row"]]
        assert r["side_year"] == want_year[r["src_row"]]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(row, st.sampled_from(DAYS + [None])), min_size=1, max_size=25), st.integers(1, 4))
def test_a_sum_may_run_in_the_order_of_another_date(spark, rows, ranges):
    data = [{"src_row": i + 2, "date": paid, "booked": d, "side": s, "v": v, "year": paid.strftime("%Y") if paid else None}
            for i, ((d, s, v), paid) in enumerate(rows)]
    df = spark.createDataFrame(data, "src_row BIGINT, date DATE, booked DATE, side STRING, v BIGINT, year STRING")
    got = running_sums(df, ["booked", "date", "side", "src_row"], [
        RunningSum("booked_all", F.col("v"), lead=("booked",)),
        RunningSum("paid_all", F.col("v"), lead=("date", "booked")),
        RunningSum("paid_year", F.col("v"), ("side",), ("year",), ("date", "booked"))], ranges=ranges).collect()

    def order(r, *dates):
        return [*[(r[d] is None, r[d] or DAYS[0]) for d in dates], r["side"] is None, r["side"] or "", r["src_row"]]

    def total(r, dates, same):
        terms = [x["v"] for x in data if order(x, *dates) <= order(r, *dates) and all(x[c] == r[c] for c in same)]
        return None if None in terms else sum(terms)

    for r in got:
        assert r["booked_all"] == total(r, ("booked", "date"), [])
        assert r["paid_all"] == total(r, ("date", "booked"), [])
        assert r["paid_year"] == total(r, ("date", "booked"), ["side", "year"])


def test_ranges_are_even_and_cut_hot_dates(spark, tables_root):
    ledger = load_ledger(spark, f"{tables_root}/sf0.01").withColumn("date", F.lit(DAYS[0]))  # one date for all rows
    sizes = in_ranges(ledger, ["date", "way", "session", "src_row"], 20).groupBy("_range").count()
    largest, ranges, rows = sizes.agg(F.max("count"), F.count("*"), F.sum("count")).first()
    assert (ranges, rows) == (20, ledger.count())
    assert largest <= 2 * rows / 20


def test_rows_are_shuffled_once(spark, small):
    """The rows are shuffled when they are stored in ranges; reading the sums shuffles none of their columns."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sums = [RunningSum("all", F.col("amount")), RunningSum("year", F.col("amount"), ("session",), ("y",))]
        ledger = load_ledger(spark, small).withColumn("y", F.year("date"))
        plan = running_sums(ledger, ["date", "session", "src_row"], sums)._jdf.queryExecution().executedPlan()
        nodes = [n for n in physical_nodes(plan.initialPlan()) if n.nodeName() == "Exchange"]
        assert sum("details#" in n.output().mkString(",") for n in nodes) == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def physical_nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from physical_nodes(children.apply(i))
