"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Each of 2^(r+1) - 1 tables keeps the fingerprint bits that its mask selects. The
masks are the inner products of the table's number with a number drawn for each
bit. Any r differing bits leave at least one table whose mask misses all of them,
so two fingerprints at most r bits apart always meet in some table: no near
duplicate is lost, whatever the draw.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.runs import complete_groups, group_bounds
from ledgerline.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
BUCKET_BLOCK = 4_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's shingles of `words` words, repeats included; 0 without words.

    A-Z count as a-z; words stand between ASCII white space. A text of fewer
    words is one shingle. A bit is set if it is set in over half of the shingles'
    XXH64 hashes (seed 42).
    """
    parts = (text or "").encode("utf-8").translate(_LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    if len(parts) <= words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, 42)], np.uint64)
    else:
        starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
        digest, n = xxhash.xxh64_intdigest, len(parts) - words + 1
        hashes = np.fromiter((digest(joined[i:j], 42) for i, j in
                              zip(starts[:n].tolist(), (starts[words:] - 1).tolist())), np.uint64, n)
    # Eight bits at a time are counted in the eight bytes of a number, 255 hashes before they overflow.
    counts, cuts = np.zeros(64, np.int64), np.arange(0, len(hashes), 255)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, cuts)
        counts[bit::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """`fingerprint` of a text column, as a signed 64-bit number."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, words) for x in texts], np.uint64).view(np.int64))
    return of(text)


def covering_masks(radius: int, seed: int = 7) -> list[int]:
    """Masks of 64 bits of which at least one misses any `radius` bits."""
    draw = random.Random(seed)
    bits = [draw.randrange(1, 1 << (radius + 1)) for _ in range(64)]
    return [sum(1 << i for i, b in enumerate(bits) if (b & table).bit_count() % 2)
            for table in range(1, 1 << (radius + 1))]


def _link_group(prints: np.ndarray, radius: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join all fingerprints within `radius` of each other, without listing all pairs.

    Each one is compared with those not reached yet, so a dense group is soon used up.
    """
    rest, ends, heads = np.arange(len(prints)), [], []
    queue: list[int] = []
    while rest.size:
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
        at = queue.pop()
        near = np.bitwise_count(prints[rest] ^ prints[at]) <= radius
        if near.any():
            found, rest = rest[near], rest[~near]
            heads.append(np.full(len(found), at))
            ends.append(found)
            queue += found.tolist()
    return heads, ends


def _linked(radius: int, short: int = 12):
    keys = ["table", "key", "pair"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in complete_groups(batches, keys):
            prints, ids = frame["print"].to_numpy().view(np.uint64), frame["id"].to_numpy()
            bounds = group_bounds(frame, keys)
            sizes = np.diff(bounds)
            heads, ends = [], []
            # Small groups: all pairs at one distance in the sort order at a time.
            last = np.repeat(np.where(sizes <= short, bounds[1:], 0), sizes)
            at = np.arange(len(frame))
            for step in range(1, short):
                at = at[at + step < last[at]]
                near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= radius]
                heads.append(near)
                ends.append(near + step)
            for g in np.flatnonzero(sizes > short):
                start = bounds[g]
                for head, end in zip(*_link_group(prints[start:bounds[g + 1]], radius)):
                    heads.append(head + start)
                    ends.append(end + start)
            a, b = ids[np.concatenate(heads)], ids[np.concatenate(ends)]
            yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()
    return link


def _dealt(nodes: DataFrame, radius: int, block: int) -> DataFrame:
    """(table, key, pair, id, print): each fingerprint in all pairs of blocks of the buckets that it shares with others."""
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in covering_masks(radius)])
    met = (nodes.select("_node", "_print", F.posexplode(masks).alias("table", "mask"))
           .select("table", F.col("_print").bitwiseAND(F.col("mask")).alias("key"),
                   F.col("_node").alias("id"), F.col("_print").alias("print")))
    sizes = met.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.expr("pmod(xxhash64(print), blocks)").cast("int")
    # Block i meets block j in the group numbered by both.
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda j: (F.least(j, "own") * F.col("blocks") + F.greatest(j, "own")).cast("int"))
    # Spark expects no more rows here than there are fingerprints. The hint keeps it from broadcasting them.
    return (met.join(sizes.hint("merge"), ["table", "key"]).withColumn("blocks", blocks).withColumn("own", own)
            .select("table", "key", F.explode(pairs).alias("pair"), "id", "print"))


def near_duplicates(prints: DataFrame, key: str, value: str, radius: int = MAX_BITS,
                    block: int = BUCKET_BLOCK) -> DataFrame:
    """(key, fingerprint, component_id) for each row of `prints`.

    Rows whose fingerprints (column `value`, a signed 64-bit number) differ in at
    most `radius` bits are linked, and component_id is the smallest key that links
    reach. `prints` should be a stored table: it is read more than once. Equal
    fingerprints are one node from the start, so copies cost nothing. A table's
    bucket of more than `block` fingerprints is compared in pairs of blocks, each
    in a task of its own. Rows with a null key are left out; a repeated key counts
    once for each of its fingerprints.
    """
    rows = prints.select(F.col(key).alias("_id"), F.col(value).alias("_print")).where(F.col("_id").isNotNull())
    nodes = cut_lineage(rows.groupBy("_print").agg(F.min("_id").alias("_node")))
    dealt = _dealt(nodes, radius, block)
    links = (dealt.repartition("table", "key", "pair").sortWithinPartitions("table", "key", "pair")
             .mapInPandas(_linked(radius), "a long, b long"))
    found = connected_components(links, "a", "b")
    component = nodes.join(found, F.col("_node") == F.col("node"), "left").select(
        F.col("_print").alias("_p"), F.coalesce("component", "_node").alias("component_id"))
    return rows.join(component, F.col("_print") == F.col("_p")).select(
        F.col("_id").alias(key), F.col("_print").alias("fingerprint"), "component_id")
