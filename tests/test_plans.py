"""Plan checks: no Python in the running-sum jobs and no single-partition window over ledger rows."""

from ledgerline.plans.balances import interim_ledger_of, running_pl_cash_of
from ledgerline.plans.settlement import settlement_tracks_of
from ledgerline.sources.ledger import load_ledger

PASS_THROUGH = {"Sort", "Exchange", "Project", "Filter", "ShuffleQueryStage", "AQEShuffleRead",
                "WholeStageCodegen", "InputAdapter", "Window"}
AGGREGATES = {"HashAggregate", "ObjectHashAggregate", "SortAggregate"}


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _nodes(node):
    yield node
    for child in _children(node):
        yield from _nodes(child)


def _name(node):
    return node.nodeName().split(" ")[0].lstrip("*")


def _feeds_from_aggregate(node) -> bool:
    """Below pass-through operators, does every input come from an aggregate?"""
    kids = _children(node)
    if not kids:
        return False
    for child in kids:
        name = _name(child)
        if name in AGGREGATES:
            continue
        if name in PASS_THROUGH and _feeds_from_aggregate(child):
            continue
        return False
    return True


def _physical(df):
    plan = df._jdf.queryExecution().executedPlan()
    return plan.initialPlan() if plan.nodeName().startswith("AdaptiveSparkPlan") else plan


def _check(df):
    plan = _physical(df)
    names = {_name(n) for n in _nodes(plan)}
    assert not names & {"BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"}, names
    windows = [n for n in _nodes(plan) if _name(n) == "Window"]
    assert windows
    for w in windows:
        if w.partitionSpec().size() == 0:
            assert _feeds_from_aggregate(w), w.toString()


def test_running_sum_plans_stay_on_the_jvm_and_parallel(spark, small):
    led = load_ledger(spark, small)
    _check(running_pl_cash_of(led))
    _check(interim_ledger_of(led))
    _check(settlement_tracks_of(led))
