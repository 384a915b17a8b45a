"""Exact search for the highest integer inner products, without random access.

Each dimension is a list of all vectors, sorted by the size of that component. The
lists are read from their largest entries on, all to the same depth. What has been read
gives each vector a lower and an upper bound of its score: its unread components are
small, and they add at most their norm times the query's. Reading goes deeper until few
vectors can still be among a query's best; only then are the scores of these worked out.
Bounds of many queries are taken at once, as matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Shares of the lists after which bounds are compared.
DEPTHS = (0.75, 0.9, 0.97, 1.0)
#: Share of all vectors whose scores are worked out sooner than the lists are read on.
FEW = 1 / 16
TILE = 256


def possible_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
                     depths: tuple[float, ...] = DEPTHS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some queries' positions and, for each of them, which vectors can be among its `k` best with another id."""
    n = len(vectors)
    sizes = np.abs(vectors)
    largest = int(np.abs(queries).max(initial=0)) * int(sizes.max(initial=0)) * vectors.shape[1]
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64  # exact sums
    lists = np.sort(sizes, axis=0)
    norms = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    # What each depth adds to the entries read, and the norm of what it leaves unread of each vector.
    parts, rests, unread = [], [], np.ones(vectors.shape, bool)
    for depth in depths:
        new = unread & (sizes >= lists[n - int(np.ceil(n * depth))])
        unread &= ~new
        parts.append(np.where(new, vectors, 0).astype(kind).T)
        rests.append(np.sqrt(np.where(unread, vectors.astype(np.float64) ** 2, 0).sum(axis=1)))
    for at in range(0, len(queries), TILE):
        tile = np.arange(at, min(at + TILE, len(queries)))
        reached = np.zeros((len(tile), n), kind)
        for part, rest in zip(parts, rests):
            reached += queries[tile].astype(kind) @ part
            # Rounded up, so that no bound is too tight.
            slack = np.ceil(norms[tile, None] * rest * (1 + 1e-6)) if rest.any() else 0
            own = query_ids[tile][:, None] == ids[None, :]
            low = np.where(own, np.iinfo(np.int64).min if kind is np.int64 else -np.inf, reached - slack)
            kth = np.partition(low, n - k, axis=1)[:, n - k] if k < n else low.min(axis=1)
            inside = (reached + slack >= kth[:, None]) & ~own
            done = (inside.sum(axis=1) <= max(4 * k, FEW * n)) | (part is parts[-1])
            yield tile[done], inside[done]
            tile, reached = tile[~done], reached[~done]
            if not tile.size:
                break


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
                 depths: tuple[float, ...] = DEPTHS) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query's position, vector's position, score) of each query's `k` best vectors with another id.

    Ties go to the smaller id. The last of `depths` has to be 1.
    """
    out = []
    for tile, inside in possible_matches(queries, query_ids, vectors, ids, k, depths):
        row, column = np.nonzero(inside)
        score = np.einsum("ij,ij->i", queries[tile[row]], vectors[column])
        first = np.lexsort((ids[column], -score, row))
        row, column, score = row[first], column[first], score[first]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        out.append((tile[row[keep]], column[keep], score[keep]))
    return out


def top_k_inner_products(queries: DataFrame, vectors: DataFrame, k: int, scale: int = 64, key: str = "vec_id",
                         value: str = "embedding", query_block: int = 16384, vector_block: int = 16384) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's `k` vectors of the highest integer inner product.

    Components count as floor(`scale` * x), x as a double. Ties go to the smaller
    key, and a vector is never its own result. Every block of queries meets every
    block of vectors in a task of bounded size, and each returns `k` rows a query
    at most. Vectors that are null, or hold null or non-finite components, take no
    part; nor do vectors of another number of dimensions than a query in that
    query's result. Rows that repeat a key count as one vector, the smallest.
    """
    def clean(df: DataFrame) -> DataFrame:
        whole = F.transform(F.col(value), lambda x: F.floor(x.cast("double") * scale).cast("long"))
        finite = F.forall(F.col(value), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return df.where(F.col(key).isNotNull() & F.col(value).isNotNull() & finite).select(
            F.col(key).alias("id"), whole.alias("x"), F.size(value).alias("dims"))

    q, v = clean(queries), clean(vectors)
    q_blocks, v_blocks = max(1, -(-queries.count() // query_block)), max(1, -(-vectors.count() // vector_block))

    def block(n: int):
        return F.expr(f"pmod(xxhash64(id), {n})").cast("int")

    def others(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    pairs = ["dims", "q_block", "v_block"]
    q = q.withColumn("q_block", block(q_blocks)).withColumn("v_block", others(v_blocks))
    v = v.withColumn("v_block", block(v_blocks)).withColumn("q_block", others(q_blocks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(left) and len(right):
            (q_ids, q_x), (v_ids, v_x) = _distinct(left), _distinct(right)
            parts = [pd.DataFrame({"query_id": q_ids[i], "vec_id": v_ids[j], "score": score})
                     for i, j, score in search_block(q_x, q_ids, v_x, v_ids, k)]
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = q.groupBy(*pairs).cogroup(v.groupBy(*pairs)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _distinct(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    ids, x = frame["id"].to_numpy(), np.stack(frame["x"].to_numpy()).astype(np.int64)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*x.T[::-1], ids))
        first = order[np.append(True, ids[order][1:] != ids[order][:-1])]
        ids, x = ids[first], x[first]
    return ids, x
