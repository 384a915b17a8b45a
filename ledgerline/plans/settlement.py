"""Settlement tracks, inferred reimbursement dates and cash dates.

Rows are ordered by date, then ledger side, then entry order, and split into
three tracks: direct rows, advances marked reimbursed, and advances not yet
reimbursed. The reimbursed-advances track and the direct track feed the
inference of when each advance could have been repaid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import ledger as L
from ledgerline.operators.running import Key, RunningSum, running_sums
from ledgerline.operators.settlement import with_settlement
from ledgerline.plans.common import LEDGER_VIEW_SQL, with_amounts
from ledgerline.settings import ADVANCE_WAY, DEFAULT_RESERVE
from ledgerline.sources.ledger import load_ledger, load_source

# Settlement order: date, ledger side (text by bytes, NULL last), entry order.
SETTLEMENT_ORDER = [Key("date"), Key("session"), Key("src_row")]
# What dating reimbursements takes from the ledger.
SETTLEMENT_COLUMNS = ["src_row", "date", "session", "way", "amount", "substitution_paid"]


def settlement_tracks_of(ledger: DataFrame, ranges: int | None = None,
                         all_balances: bool = True, unknown_as_zero: bool = False) -> DataFrame:
    """Every dated row with its running balances in settlement order.

    cum: unsigned amount per (side, way); pl: signed overall; cum_with_sub:
    signed per track kind; cum_along_with_sub: signed per (kind, paid) track.
    Only cum_along_with_sub dates reimbursements; without `all_balances` it
    is the only balance computed. With `unknown_as_zero`, a row of unknown
    amount or side adds nothing instead of making later balances NULL.
    """
    flag = L.normalized_flag("way", "substitution_paid")
    signed = L.signed_amount("session", "amount")
    if unknown_as_zero:
        signed = F.coalesce(signed, F.lit(0))
    kind, paid = L.track_kind("way"), L.paid_track(flag)
    sums = [RunningSum("cum_along_with_sub", signed, (kind, paid))]
    if all_balances:
        sums = [RunningSum("cum", F.col("amount"), ("session", "way")), RunningSum("pl", signed),
                RunningSum("cum_with_sub", signed, (kind,)), *sums]
    # What follows from a row's own values is added afterwards, so that it is neither shuffled nor stored.
    return (with_amounts(running_sums(ledger, SETTLEMENT_ORDER, sums, ranges)).withColumn("signed", signed)
            .withColumn("substitution_paid", flag).withColumn("is_sub", kind)
            .withColumn("paid_track", L.paid_track("substitution_paid")))


def settled_ledger_of(ledger: DataFrame, reserve: int = DEFAULT_RESERVE,
                      ranges: int | None = None, unknown_as_zero: bool = False) -> DataFrame:
    """Settlement tracks plus `settled_at` on reimbursed advances; recorded dates are ignored.

    All columns of `ledger` are shuffled and stored, so leave out those that aren't
    needed; `SETTLEMENT_COLUMNS` are.
    """
    tracks = settlement_tracks_of(ledger, ranges, all_balances=False, unknown_as_zero=unknown_as_zero)
    return with_settlement(tracks, "cum_along_with_sub", reserve)


def settlement_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Running balances of the three settlement tracks per dated row."""
    return settlement_tracks_of(load_ledger(spark, root).select(SETTLEMENT_COLUMNS)).select(
        "src_row", "is_sub", "paid_track", "cum", "pl", "cum_with_sub", "cum_along_with_sub")


SETTLEMENT_TRACKS_BASE_SQL = LEDGER_VIEW_SQL + """
, tr AS (
  SELECT *, CASE WHEN way = '立替' THEN 'sub' WHEN way IS NOT NULL THEN 'others' END AS is_sub,
         CASE WHEN nflag THEN 'paid' WHEN NOT nflag THEN 'others' END AS paid_track
  FROM cashed
), tracks AS (
  SELECT *,
    CAST(CASE WHEN sum(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) OVER w1 > 0 THEN NULL ELSE sum(amount) OVER w1 END AS BIGINT) AS cum,
    CAST(CASE WHEN sum(CASE WHEN signed IS NULL THEN 1 ELSE 0 END) OVER w2 > 0 THEN NULL ELSE sum(signed) OVER w2 END AS BIGINT) AS pl,
    CAST(CASE WHEN sum(CASE WHEN signed IS NULL THEN 1 ELSE 0 END) OVER w3 > 0 THEN NULL ELSE sum(signed) OVER w3 END AS BIGINT) AS cum_with_sub,
    CAST(CASE WHEN sum(CASE WHEN signed IS NULL THEN 1 ELSE 0 END) OVER w4 > 0 THEN NULL ELSE sum(signed) OVER w4 END AS BIGINT) AS cum_along_with_sub
  FROM tr
  WINDOW w1 AS (PARTITION BY session, way ORDER BY date, session NULLS LAST, src_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (ORDER BY date, session NULLS LAST, src_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w3 AS (PARTITION BY is_sub ORDER BY date, session NULLS LAST, src_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w4 AS (PARTITION BY is_sub, paid_track ORDER BY date, session NULLS LAST, src_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

SETTLEMENT_TRACKS_SQL = SETTLEMENT_TRACKS_BASE_SQL + """
SELECT src_row, is_sub, paid_track, cum, pl, cum_with_sub, cum_along_with_sub FROM tracks
"""

# Plain theta-join form of the settlement date, for checking the calendar lookup.
SETTLED_BASE_SQL = SETTLEMENT_TRACKS_BASE_SQL + """
, adv AS (SELECT src_row, date, name, amount, 180000 - cum_along_with_sub AS t FROM tracks
          WHERE way = '立替' AND flag),
  dir AS (SELECT date, cum_along_with_sub AS b FROM tracks WHERE way IS NOT NULL AND way <> '立替'),
  settled AS (
    SELECT a.src_row, a.date, a.name, a.amount, last_day(min(d.date)) AS settled_at
    FROM adv a LEFT JOIN dir d ON d.date >= a.date AND d.b > a.t
    GROUP BY a.src_row, a.date, a.name, a.amount)
"""


def infer_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Month end by which each reimbursed advance could first have been repaid."""
    out = settled_ledger_of(load_ledger(spark, root).select(*SETTLEMENT_COLUMNS))
    return (out.where(L.is_advance("way") & F.col("substitution_paid"))
            .select("src_row", "date", "settled_at"))


INFER_SETTLEMENTS_SQL = SETTLED_BASE_SQL + "SELECT src_row, date, settled_at FROM settled"


def unfunded_advances(spark: SparkSession, root: str) -> DataFrame:
    """Reimbursed advances that the balance never covers with the reserve."""
    out = settled_ledger_of(load_ledger(spark, root).select(*SETTLEMENT_COLUMNS, "name"))
    return (out.where(L.is_advance("way") & F.col("substitution_paid") & F.col("settled_at").isNull())
            .select("src_row", "date", "name", "amount"))


UNFUNDED_ADVANCES_SQL = SETTLED_BASE_SQL + \
    "SELECT src_row, date, name, amount FROM settled WHERE settled_at IS NULL"


def settlement_delay_by_payer(spark: SparkSession, root: str) -> DataFrame:
    """Per payer: reimbursed advances, how many were funded, and the mean months to funding."""
    out = settled_ledger_of(load_ledger(spark, root).select(*SETTLEMENT_COLUMNS, "name")).where(L.is_advance("way") & F.col("substitution_paid"))
    months = ((F.year("settled_at") * 12 + F.month("settled_at"))
              - (F.year("date") * 12 + F.month("date")))
    return out.groupBy("name").agg(F.count(F.lit(1)).alias("advances"),
                                   F.count("settled_at").alias("settled"),
                                   F.avg(months).cast("double").alias("avg_months"))


SETTLEMENT_DELAY_BY_PAYER_SQL = SETTLED_BASE_SQL + """
SELECT name, count(*) AS advances, count(settled_at) AS settled,
       CAST(avg((year(settled_at) * 12 + month(settled_at)) - (year(date) * 12 + month(date))) AS DOUBLE) AS avg_months
FROM settled GROUP BY name
"""


def cash_dates_of(settled: DataFrame) -> DataFrame:
    """Add `date_paidat` (the day a row moved cash) and `is_paid` to a settled ledger."""
    flag = F.col("substitution_paid")
    return (settled
            .withColumn("date_paidat", F.when(~flag, F.col("date")).when(flag, F.col("settled_at")))
            .withColumn("is_paid", L.cash_status("way", "substitution_paid")))


def dated_ledger_of(ledger: DataFrame, reserve: int = DEFAULT_RESERVE, ranges: int | None = None) -> DataFrame:
    """`ledger` with its flag normalized and `date_paidat`, the day a row moved cash.

    The same dates as `cash_dates_of` gives, for ledgers with many columns: only reimbursed
    advances are shuffled and stored with all of them. Direct rows are stored with their
    balance alone, and other rows need no balance.
    """
    signed, repaid = L.signed_amount("session", "amount"), L.is_advance("way") & F.col("substitution_paid")
    funds = running_sums(ledger.where(L.is_direct("way")).select("date", "session", "src_row", "amount"),
                         SETTLEMENT_ORDER, [RunningSum("_balance", signed)], ranges)
    advances = running_sums(ledger.where(repaid), SETTLEMENT_ORDER, [RunningSum("_balance", signed)], ranges)
    advances = with_settlement(advances, "_balance", reserve, funds=funds).withColumnRenamed("settled_at", "date_paidat")
    flag = L.normalized_flag("way", "substitution_paid")
    others = (ledger.where(~F.coalesce(repaid, F.lit(False))).withColumn("substitution_paid", flag)
              .withColumn("date_paidat", F.when(~F.col("substitution_paid"), F.col("date"))))
    return advances.drop("_balance").unionByName(others)


def cash_dates(spark: SparkSession, root: str) -> DataFrame:
    """The date each dated row moved cash, and whether it counts as paid."""
    return cash_dates_of(settled_ledger_of(load_ledger(spark, root).select(*SETTLEMENT_COLUMNS))).select("src_row", "date_paidat", "is_paid")


CASH_DATES_SQL = SETTLED_BASE_SQL + """
SELECT t.src_row,
       CASE WHEN NOT t.nflag THEN t.date WHEN t.nflag THEN s.settled_at END AS date_paidat,
       CASE WHEN t.way IS NOT NULL AND t.way <> '立替' THEN 'paid' WHEN t.flag THEN 'paid' ELSE 'unpaid' END AS is_paid
FROM tracks t LEFT JOIN settled s USING (src_row)
"""


def recorded_vs_inferred_of(ledger: DataFrame, source: DataFrame, reserve: int = DEFAULT_RESERVE) -> DataFrame:
    """Per reimbursed advance, the recorded pay-back date beside the inferred month end.

    months_apart is the recorded month minus the inferred month; agreement is
    same_month, recorded_earlier, recorded_later, not_recorded (no date on
    file) or never_funded (no month end could be inferred). Both sides are
    reduced to reimbursed advances before they are joined on the unique row
    number.
    """
    settled = (settled_ledger_of(ledger.select(*SETTLEMENT_COLUMNS, "name"), reserve).where(L.is_advance("way") & F.col("substitution_paid"))
               .select("src_row", "date", "name", "amount", "settled_at"))
    recorded = (source.where((F.col("pl_payment_way") == F.lit(ADVANCE_WAY)) & F.col("substitution_paied"))
                .select("src_row", F.col("substitution_paid_date").alias("recorded_at")))
    out = settled.join(recorded, "src_row", "left")
    months = ((F.year("recorded_at") * 12 + F.month("recorded_at"))
              - (F.year("settled_at") * 12 + F.month("settled_at"))).cast("int")
    agreement = (F.when(F.col("settled_at").isNull(), F.lit("never_funded"))
                 .when(F.col("recorded_at").isNull(), F.lit("not_recorded"))
                 .when(months == 0, F.lit("same_month"))
                 .when(months < 0, F.lit("recorded_earlier"))
                 .otherwise(F.lit("recorded_later")))
    return out.select("src_row", "date", "name", "amount", "recorded_at", "settled_at",
                      months.alias("months_apart"), agreement.alias("agreement"))


def recorded_vs_inferred_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Recorded pay-back dates of reimbursed advances against the inferred month ends."""
    return recorded_vs_inferred_of(load_ledger(spark, root), load_source(spark, root))


RECORDED_VS_INFERRED_SETTLEMENT_SQL = SETTLED_BASE_SQL + """
, joined AS (
  SELECT s.src_row, s.date, s.name, s.amount, e.substitution_paid_date AS recorded_at, s.settled_at,
         CAST((year(e.substitution_paid_date) * 12 + month(e.substitution_paid_date))
              - (year(s.settled_at) * 12 + month(s.settled_at)) AS INTEGER) AS months_apart
  FROM settled s LEFT JOIN ledger_entries e ON e.src_row = s.src_row
)
SELECT src_row, date, name, amount, recorded_at, settled_at, months_apart,
  CASE WHEN settled_at IS NULL THEN 'never_funded' WHEN recorded_at IS NULL THEN 'not_recorded'
       WHEN months_apart = 0 THEN 'same_month' WHEN months_apart < 0 THEN 'recorded_earlier'
       ELSE 'recorded_later' END AS agreement
FROM joined
"""
