"""Packing documents into training sequences of a fixed number of tokens.

Best-two-fit: a sequence is filled greedily, largest fitting piece first. Then
its smallest piece is replaced by two unpacked pieces whenever two fit the gap
more tightly.

The choice depends only on which lengths are left, and there are no more lengths
than tokens in a sequence. So the plan is made on the histogram of lengths: each
layout found is repeated for as long as its lengths last. The plan stays small
however many documents there are, and Spark deals the pieces out to its places.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.pretokens import worker_tokenizer
from ledgerline.session import cut_lineage

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
BLOCK_ROWS = 200_000
_PLACE = 1 << 44  # more pieces of one length than any corpus holds


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of each document, `end` last, in pieces of at most `capacity` tokens.

    Only a longer document is cut. Columns: doc_id, piece (from 0), start (the
    document's tokens before it), length, ids (little-endian unsigned 32-bit
    numbers). A null text counts as empty and gives one piece that holds `end`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(worker_tokenizer(Path(tokenizer_file).read_bytes()))
    last, step = np.array([end], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = shared.value
        for batch in batches:
            for part in range(0, len(batch), 1000):
                rows = []
                for doc, x in batch.iloc[part:part + 1000].itertuples(index=False):
                    ids = (tokenizer.ids(x) if x else b"") + last
                    rows += [(doc, i // step, i // 4, min(step, len(ids) - i) // 4, ids[i:i + step])
                             for i in range(0, len(ids), step)]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def plan_layouts(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Layouts that hold all pieces: ({length: pieces of it in a sequence}, number of such sequences).

    `counts` has the number of pieces of each length from 1 to `capacity`.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    layouts = []
    while (open_ := np.flatnonzero(left)).size:
        used: Counter = Counter()
        gap = capacity
        for length in open_[::-1].tolist():
            if length <= gap:
                used[length] = take = min(int(left[length]), gap // length)
                gap -= take * length
            if gap < open_[0]:
                break
        while gap and sum(used.values()) > 1:
            # Two unpacked pieces in place of the smallest one, if they leave a smaller gap.
            smallest = min(used)
            free = left.copy()
            for length, n in used.items():
                free[length] -= n
            room, a = gap + smallest, np.flatnonzero(free)
            a = a[a < room]
            if not a.size:
                break
            b = a[np.maximum(np.searchsorted(a, room - a, "right") - 1, 0)]
            fits = (a + b <= room) & ((a != b) | (free[a] > 1))
            both = np.where(fits, a + b, 0)
            best = int(both.argmax())
            if both[best] <= smallest:
                break
            used[smallest] -= 1
            used[int(a[best])] += 1
            used[int(b[best])] += 1
            used = +used
            gap = room - int(both[best])
        repeats = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= repeats * n
        layouts.append((dict(used), repeats))
    return layouts


def _places(layouts: list[tuple[dict[int, int], int]]) -> tuple[np.ndarray, ...]:
    """For runs of equally long pieces: key of the first one, first sequence, pieces a sequence, first offset."""
    rows, next_place, sequence = [], Counter(), 0
    for used, repeats in layouts:
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            rows.append((length * _PLACE + next_place[length], sequence, n, offset))
            next_place[length] += repeats * n
            offset += n * length
        sequence += repeats
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T.copy())


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, keys: tuple[str, ...] = ("doc_id", "piece"),
         block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add sequence_id and offset to `pieces`, which has a length column from 1 to `capacity`.

    `pieces` should be a stored table: it is read twice. Columns already named
    sequence_id or offset are replaced. Pieces are numbered among those of the
    same length in blocks of about `block_rows`, so a length that many pieces
    share is dealt out over many tasks. Equal pieces may swap places, and no
    result depends on which of them goes first. An empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    blocks = max(1, -(-pieces.count() // block_rows))
    dealt = pieces.withColumn("_block", F.expr(f"pmod(xxhash64({', '.join(f'`{k}`' for k in keys)}), {blocks})"))
    sizes = cut_lineage(dealt.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_n")))
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("_n")).toLocalIterator()}
    shared = spark.sparkContext.broadcast(_places(plan_layouts(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        first, sequence, each, offset = shared.value
        wanted = length.to_numpy() * _PLACE + number.to_numpy()
        run = np.searchsorted(first, wanted, "right") - 1
        n = wanted - first[run]
        return pd.DataFrame({"sequence_id": sequence[run] + n // each[run],
                             "offset": offset[run] + n % each[run] * length.to_numpy()})

    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    number = F.row_number().over(Window.partitionBy("length", "_block").orderBy(*keys))
    return (dealt.withColumn("_number", number).join(first, ["length", "_block"])
            .withColumn("_place", place("length", F.col("_first") + F.col("_number") - 1))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that still have their ids column."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit("").cast("binary"), lambda done, x: F.concat(done, x["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
