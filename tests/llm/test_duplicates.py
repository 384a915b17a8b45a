import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import simhash, topk_search, vector_dedup
from ledgerline.llm.components import connected_components
from ledgerline.session import cut_lineage


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_a_chain_a_star_and_nulls(spark):
    links = [(i, i + 1) for i in range(20, 50)] + [(100, i) for i in range(101, 140)] + [(3, 3), (None, 4), (7, 5)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    known = [(a, b) for a, b in links if a is not None and a != b]
    assert got == smallest_reachable({n for pair in known for n in pair}, known)


def test_any_few_bits_are_missed_by_a_mask():
    draw = random.Random(5)
    masks = simhash.covering_masks(4)
    for _ in range(3000):
        flipped = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(m & flipped == 0 for m in masks)


def test_fingerprint_links_equal_brute_force(spark):
    draw = random.Random(9)
    prints = [draw.getrandbits(64) for _ in range(30)] + [0, (1 << 64) - 1]
    for _ in range(220):  # a dense group around the first one and some loose pairs
        base = prints[0] if draw.random() < 0.7 else draw.choice(prints)
        prints.append(base ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 6))))
    prints += prints[:5]
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)] + [(None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, print long")
    want = smallest_reachable(range(len(prints)), [
        (i, j) for i, j in itertools.combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4])
    for block in (20, 4000):
        found = simhash.near_duplicates(table, "doc_id", "print", block=block)
        assert {r["doc_id"]: r["component_id"] for r in found.collect()} == want
    assert simhash.near_duplicates(table.limit(0), "doc_id", "print").count() == 0


def test_fingerprints_are_not_broadcast(spark):
    """Each one has a row in every table, which is far more than its stored size tells."""
    nodes = cut_lineage(spark.range(1000).select(F.col("id").alias("_node"), F.xxhash64("id").alias("_print")))
    plan = simhash._dealt(nodes, 4, 4000)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprints_of_odd_texts():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n\t") == 0
    assert simhash.fingerprint("One  TWO\nthree") == simhash.fingerprint("one two three") != 0
    assert simhash.fingerprint("A b c d e " * 300) == simhash.fingerprint("a b c d e " * 300)


def odd_vectors():
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((6, 16))
    near = [c + 0.05 * draw.standard_normal(16) for c in centres for _ in range(25)]
    rows = [(i, [float(x) for x in np.float32(v)]) for i, v in enumerate([*near, *draw.standard_normal((60, 16))])]
    n = len(rows)
    return rows + [(n, rows[3][1]), (n + 1, None), (n + 2, [0.0] * 16), (n + 3, [float("nan")] * 16),
                   (n + 4, [None, 1.0]), (n + 5, [float("inf")] + [1.0] * 15), (n + 6, [1.0, 0.0]), (n + 7, [2.0, 0.0])]


def able(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


def test_the_mean_direction_counts_all_vectors(spark):
    x = np.random.default_rng(6).standard_normal((5000, 4)) + np.arange(4)
    rows = [(4, v.tobytes()) for v in x] + [(2, np.array([3.0, 4.0]).tobytes())]
    centres = vector_dedup._centres(spark.createDataFrame(rows, "dims int, packed binary"))
    assert np.allclose(centres[4], (x / np.linalg.norm(x, axis=1)[:, None]).mean(axis=0), atol=1e-8)
    assert np.allclose(centres[2], [0.6, 0.8])


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_BYTES", 10 * 16 * 8)
    rows = odd_vectors()
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, component_id int")
    links = []
    for (i, a), (j, b) in itertools.combinations([r for r in rows if able(r[1]) and any(r[1])], 2):
        if len(a) == len(b) and np.dot(a, b) >= 0.95 * np.linalg.norm(a) * np.linalg.norm(b):
            links.append((i, j))
    want = smallest_reachable([i for i, _ in rows], links)
    degree = {i: sum(i in pair for pair in links) for i, _ in rows}
    got = vector_dedup.near_duplicate_vectors(table).collect()
    assert {r["vec_id"]: (r["component_id"], r["n_links"], r["kept"]) for r in got} == {
        i: (want[i], degree[i], want[i] == i) for i, _ in rows}
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("task_cost", [vector_dedup.TASK_COST, 1_000_000])
def test_links_within_a_dense_cluster_are_found(spark, monkeypatch, task_cost):
    monkeypatch.setattr(vector_dedup, "TASK_COST", task_cost)  # small tasks have many borders
    draw = np.random.default_rng(8)
    centre, own = np.eye(64)[0], draw.standard_normal((3000, 64))
    own[:, 0] = 0
    own[1500:] = own[:1500] + 0.75 * own[1500:]  # each vector of the second half is near one of the first
    own /= np.linalg.norm(own, axis=1)[:, None]
    x = np.sqrt(0.9) * centre + np.sqrt(0.1) * own
    spread = draw.standard_normal((3000, 64))
    x = np.vstack([x, spread / np.linalg.norm(spread, axis=1)[:, None]])
    linked = np.triu(x @ x.T >= 0.95, 1)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    want = smallest_reachable_of(linked)
    got = np.array([r[0] for r in vector_dedup.near_duplicate_vectors(table).orderBy("vec_id").select("component_id").collect()])
    assert (want != np.arange(len(x))).sum() > 1000
    assert (got == want).mean() > 0.99


def smallest_reachable_of(linked):
    label, (a, b) = np.arange(len(linked)), np.nonzero(linked)
    while True:
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        if (label == before).all():
            return label


def test_crowded_vectors_need_more_passes():
    same_side, rows = 0.9, np.array([100.0])
    few, many = (vector_dedup.passes_needed(np.array([bits]), rows, same_side, 0.99) for bits in (3, 20))
    assert vector_dedup.passes_needed(np.array([0]), rows, same_side, 0.99) == 1 < few < many


def test_rows_outside_the_window_are_not_compared():
    x = np.ones((50, 1))
    x[1:30] = -1  # rows 0 and 30 are alike, but stand 30 rows apart
    x[31:] = 0

    def found(window):
        return [pair for frame in vector_dedup._window_links(np.arange(50), x, window, 0.95) for pair in frame.to_numpy().tolist()]

    assert not any(set(pair) == {0, 30} for pair in found(29))
    assert any(set(pair) == {0, 30} for pair in found(30))


def test_few_vectors_are_fully_scored():
    x = np.floor(64 * np.random.default_rng(6).standard_normal((4000, 64)) / 8).astype(np.int64)
    ids = np.arange(4000)
    scored = sum(inside.sum() for _, inside in topk_search.possible_matches(x[:100], ids[:100], x, ids, 20))
    assert scored < 0.1 * 100 * 4000


def test_top_products_equal_brute_force(spark):
    rows = odd_vectors() + [(900, [0.1] * 16), (901, [0.1] * 16), (902, [0.1] * 16)]  # ties
    table = spark.createDataFrame(rows + [rows[0]], "vec_id long, embedding array<float>")
    whole = {i: np.floor(64 * np.array(v, "f8")).astype(int) for i, v in rows if able(v)}
    found = topk_search.top_k_inner_products(table.where("vec_id % 5 = 0"), table, 7, query_block=20, vector_block=50)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in [i for i in whole if i % 5 == 0]:
        scores = [(i, int(v @ whole[q])) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        assert got.pop(q, []) == sorted(scores, key=lambda x: (-x[1], x[0]))[:7]
    assert not got
    assert topk_search.top_k_inner_products(table.where(F.lit(False)), table, 7).count() == 0
