from ledgerline.plans import settlement as S
from tests.compare import assert_same


def test_tracks(spark, odd):
    assert_same(S.settlement_tracks(spark, odd), S.SETTLEMENT_TRACKS_SQL, odd)


def test_settlement_dates_match_theta_join(spark, medium):
    assert_same(S.infer_settlements(spark, medium), S.INFER_SETTLEMENTS_SQL, medium)


def test_settlement_on_odd_rows(spark, odd):
    for fn, sql in [(S.infer_settlements, S.INFER_SETTLEMENTS_SQL), (S.unfunded_advances, S.UNFUNDED_ADVANCES_SQL),
                    (S.settlement_delay_by_payer, S.SETTLEMENT_DELAY_BY_PAYER_SQL),
                    (S.cash_dates, S.CASH_DATES_SQL),
                    (S.recorded_vs_inferred_settlement, S.RECORDED_VS_INFERRED_SETTLEMENT_SQL)]:
        assert_same(fn(spark, odd), sql, odd)
