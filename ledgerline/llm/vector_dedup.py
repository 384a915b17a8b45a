"""Near-duplicate embeddings by sorted passes over random projections.

Each pass gives every vector a code: on which side of random hyperplanes it lies, one
bit after the other. Vectors are sorted by code and each is compared with a bounded number
of those that follow. Similar vectors share long prefixes, so they stand close
together in some pass. How far apart depends on how crowded their neighbourhood is. The
window and the number of passes are therefore chosen from how many of all vectors share
prefixes. Links that the passes find are united, and all pairs inside a component
are then checked to count each vector's links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, FloatType

from ledgerline.llm.components import connected_components
from ledgerline.llm.runs import complete_groups, group_bounds
from ledgerline.session import cut_lineage

SIMILARITY = 0.95
RECALL = 0.995
CODE_BITS = 60
WINDOWS = tuple(1 << i for i in range(5, 10))
MOST_PASSES = 200
BLOCK_BYTES = 1 << 25
TILE = 1_000
ROW_COST = 5_000  # comparisons that take as long as coding, sorting and reading a row
TASK_COST = 200_000_000  # comparisons
MOST_TASKS = 10_000


def passes_needed(bits: np.ndarray, rows: np.ndarray, same_side: float, recall: float) -> int:
    """Passes after which a pair at the threshold has met with probability `recall`, on average over all rows.

    `rows` of the vectors share their first `bits` bits with no more others than the
    window has room for; `same_side` is the chance that a pair shares one bit.
    """
    met, share = same_side ** bits, rows / max(rows.sum(), 1)
    for passes in range(1, MOST_PASSES):
        if share @ (1 - (1 - met) ** passes) >= recall:
            return passes
    return MOST_PASSES


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, only finite components, one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _packed(kind: str) -> Callable[[Column], Column]:
    """Vectors as the bytes of their components, which numpy calls `kind`."""
    @F.pandas_udf(BinaryType())
    def packed(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda x: np.asarray(x, kind).tobytes())

    return packed


def _units(packed: pd.Series, dims: int) -> np.ndarray:
    """Packed vectors as the rows of a matrix, each of length one."""
    raw = b"".join(packed)
    x = np.frombuffer(raw, f"<f{len(raw) // (dims * len(packed))}").reshape(-1, dims).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # else squares of extreme components overflow or vanish
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest of `size` rows that each one is connected to by the links between `a` and `b`."""
    label = np.arange(size)
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _window_links(nodes: np.ndarray, x: np.ndarray, window: int, similarity: float, new: int = 0) -> Iterator[pd.DataFrame]:
    """Links that connect rows at most `window` apart whose cosine reaches `similarity`; one end is at `new` or later."""
    for i in range(max(0, new - window), len(x), TILE):
        a, b = np.nonzero(x[i:i + TILE] @ x[i:i + TILE + window].T >= similarity)
        near = (a < b) & (b - a <= window) & (b + i >= new)
        a, b = a[near] + i, b[near] + i
        if len(a):
            rows, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
            label = _forest(ends[:len(a)], ends[len(a):], len(rows))
            linked = np.flatnonzero(label != np.arange(len(rows)))
            yield pd.DataFrame({"a": nodes[rows[linked]], "b": nodes[rows[label[linked]]]})


def _coded(vectors: DataFrame, passes: int, centres: dict[int, np.ndarray], seed: int, *carried: str) -> DataFrame:
    """(turn, dims, code) and the columns `carried` of each vector for each pass. A code's first bit is its highest."""
    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = 1 << np.arange(CODE_BITS, dtype=np.int64)[::-1]
        for batch in batches:
            for dims, rows in batch.groupby("dims"):
                x = _units(rows["packed"], int(dims)) - centres.get(int(dims), 0)
                draw = np.random.default_rng([seed, int(dims)])
                for turn in range(passes):
                    code = (x @ draw.standard_normal((int(dims), CODE_BITS)) > 0) @ weights
                    yield rows[list(carried)].assign(turn=turn, dims=dims, code=code)

    kinds = "".join(f"{c} {vectors.schema[c].dataType.simpleString()}, " for c in carried)
    return vectors.select("dims", "packed", *[c for c in carried if c != "packed"]).mapInPandas(
        codes, f"{kinds}turn int, dims int, code long")


def _centres(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The mean direction of all vectors for each number of dimensions; hyperplanes go through it."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, part in batch.groupby("dims"):
                total = _units(part["packed"], int(dims)).sum(axis=0)
                yield pd.DataFrame({"dims": dims, "rows": len(part), "place": np.arange(int(dims)), "total": total})

    means = (vectors.select("dims", "packed").mapInPandas(sums, "dims int, rows long, place int, total double")
             .groupBy("dims", "place").agg((F.sum("total") / F.sum("rows")).alias("mean")).toPandas())
    # Rounded, since the order in which rows are added up may differ from run to run.
    return {int(dims): part.sort_values("place")["mean"].to_numpy().round(9) for dims, part in means.groupby("dims")}


def _plan_passes(vectors: DataFrame, centres: dict[int, np.ndarray], similarity: float, recall: float,
                 seed: int) -> tuple[int, int, int]:
    """(window, passes, tasks) that find the links at the least cost, from how many of all vectors share prefixes."""
    lengths = range(0, CODE_BITS + 1, 3)
    sizes = (_coded(vectors, 1, centres, seed).groupBy("dims", "code").agg(F.count(F.lit(1)).alias("n"))
             .select("dims", "code", "n", F.explode(F.array(*[F.lit(b) for b in lengths])).alias("bits"))
             .groupBy("bits", "dims", F.expr(f"shiftright(code, {CODE_BITS} - bits)").alias("prefix"))
             .agg(F.sum("n").alias("n")))
    fitting = [F.sum(F.when(F.col("n") <= w, F.col("n")).otherwise(F.lit(0))).alias(str(w)) for w in WINDOWS]
    table = sizes.groupBy("bits").agg(F.sum("n").alias("all"), *fitting).orderBy("bits").toPandas()
    if table.empty:
        return WINDOWS[0], 1, 1
    vectors_in_all = int(table["all"].iloc[0])
    spread = max(0.05, 1 - max((float(c @ c) for c in centres.values()), default=0.0))
    same_side = 1 - math.acos(max(-1.0, 1 - (1 - similarity) / spread)) / math.pi
    costs = []
    for window in WINDOWS:
        rows = np.diff(table[str(window)].to_numpy(float), prepend=0, append=vectors_in_all)
        passes = passes_needed(np.append(table["bits"], CODE_BITS + 3), rows, same_side, recall)
        costs.append((passes * vectors_in_all * (ROW_COST + window), window, passes))
    cost, window, passes = min(costs)
    return window, passes, max(1, min(MOST_TASKS, 1 + int(cost / TASK_COST), passes * vectors_in_all // (4 * window)))


def _pass_links(vectors: DataFrame, similarity: float, recall: float, seed: int) -> DataFrame:
    """(a, b) links between nodes that stood within the window in some pass.

    The rows of all passes are range-partitioned by code. Each task also returns the
    rows at both of its ends, and those that meet at a border are compared afterwards.
    """
    centres = _centres(vectors)
    window, passes, tasks = _plan_passes(vectors, centres, similarity, recall, seed)
    order, run = ["turn", "dims", "code"], ["turn", "dims"]

    def links(frame: pd.DataFrame, keys: list[str], new: int = 0) -> Iterator[pd.DataFrame]:
        bounds = group_bounds(frame, keys)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start > 1 and end > new:
                part = frame.iloc[start:end]
                yield from _window_links(part["node"].to_numpy(), _units(part["packed"], int(part["dims"].iloc[0])),
                                         window, similarity, max(0, new - start))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, held = TaskContext.get().partitionId(), None
        for batch in batches:
            if held is None:
                yield batch.iloc[:window].assign(border=task)
            frame = batch if held is None else pd.concat([held, batch], ignore_index=True)
            yield from links(frame, run, len(frame) - len(batch))
            held = frame.iloc[-window:]
        if held is not None:
            yield held.assign(border=task + 1)

    def compare_borders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in complete_groups(batches, ["border"]):
            yield from links(frame, ["border", *run])

    columns = "a long, b long, border int, turn int, dims int, code long, node long, packed binary"
    names = [c.split()[0] for c in columns.split(", ")]
    found = cut_lineage(
        _coded(vectors, passes, centres, seed, "node", "packed").repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order, "node")
        .mapInPandas(lambda batches: (_filled(x, names) for x in compare(batches)), columns))
    across = (found.where("border is not null").select("border", *order, "node", "packed").repartition("border")
              .sortWithinPartitions("border", *order, "node").mapInPandas(compare_borders, "a long, b long"))
    return found.where("a is not null").select("a", "b").union(across)


def _filled(frame: pd.DataFrame, names: list[str]) -> pd.DataFrame:
    """The columns `names`, with nulls for those that `frame` lacks."""
    return frame.reindex(columns=names).astype({c: "Int64" for c in names if c != "packed"}).astype({"packed": object}).replace(
        {"packed": {np.nan: None}})


def _link_counts(members: DataFrame, similarity: float) -> DataFrame:
    """(node, links): by how many vectors outside itself a node of a component is linked.

    A component is compared in pairs of blocks of up to `BLOCK_BYTES`.
    """
    size = F.sum(F.col("dims") * 8)
    sizes = members.groupBy("component").agg(F.ceil(size / BLOCK_BYTES).cast("int").alias("blocks"))
    own = F.expr("pmod(xxhash64(node), blocks)").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda j: (F.least(j, "own") * F.col("blocks") + F.greatest(j, "own")).cast("int"))
    keys = ["component", "pair"]
    dealt = (members.join(sizes, "component").withColumn("own", own)
             .select("component", F.explode(pairs).alias("pair"), "own", "node", "copies", "dims", "packed"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in complete_groups(batches, keys):
            bounds, links = group_bounds(frame, keys), np.zeros(len(frame), np.int64)
            copies, own = frame["copies"].to_numpy(), frame["own"].to_numpy()
            for start, end in zip(bounds[:-1], bounds[1:]):
                x = _units(frame["packed"].iloc[start:end], int(frame["dims"].iloc[start]))
                block = own[start:end]
                across = block.min() != block.max()  # pairs within a block are counted where it meets itself
                for i in range(0, len(x), TILE):
                    linked = x[i:i + TILE] @ x.T >= similarity
                    linked[np.arange(len(linked)), np.arange(i, i + len(linked))] = False
                    if across:
                        linked &= block[i:i + TILE, None] != block[None, :]
                    links[start + i:start + i + len(linked)] = linked @ copies[start:end]
            yield pd.DataFrame({"node": frame["node"], "links": links})

    counted = (dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(count, "node long, links long"))
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", value: str = "embedding",
                           similarity: float = SIMILARITY, recall: float = RECALL, seed: int = 11) -> DataFrame:
    """(key, n_links, component_id, kept) for each row whose key is not null.

    n_links counts the other vectors of the component with a cosine of at least
    `similarity`, component_id is the smallest key reached by links, and kept
    marks that row. Equal vectors are one node from the start. Vectors that are
    null, zero, or hold null or non-finite components link with nothing, and
    neither do vectors of different numbers of dimensions. Rows that repeat a key
    are copies of each other if their vectors are equal.
    """
    rows = vectors.where(F.col(key).isNotNull()).select(F.col(key).alias("_id"), F.col(value).alias("_vector"))
    able = rows.where(usable(F.col("_vector")))
    single = isinstance(vectors.schema[value].dataType.elementType, FloatType)
    pack = _packed("<f4" if single else "<f8")
    nodes = cut_lineage(able.groupBy("_vector").agg(F.min("_id").alias("node"), F.count(F.lit(1)).alias("copies"))
                        .select("node", "copies", F.size("_vector").alias("dims"), F.col("_vector").alias("vector"),
                                pack("_vector").alias("packed")))
    links = _pass_links(nodes, similarity, recall, seed)
    components = connected_components(links, "a", "b")
    members = cut_lineage(nodes.drop("vector").join(components, "node"))
    counts = _link_counts(members, similarity)
    found = nodes.join(members.select("node", "component"), "node", "left").join(counts, "node", "left").select(
        F.col("vector").alias("_v"), F.coalesce("component", "node").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = F.when(usable(F.col("_vector")), F.col("_vector"))
    out = rows.withColumn("_own", own).join(found, F.col("_own") == F.col("_v"), "left")
    return (out.select(F.col("_id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                       F.coalesce("component_id", "_id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
