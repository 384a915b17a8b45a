"""Top rows per group without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", tie_cols: Sequence[str] = (), salt_buckets: int = 64) -> DataFrame:
    """The first `k` rows of each group in `order`, ranked 1..k.

    Two rounds: each group is first cut to its top `k` within salted
    sub-groups (a hash of `tie_cols`, which must make rows unique within a
    group), then the survivors, at most ``k * salt_buckets`` per group, are
    ranked. A group holding most rows is spread over the salt buckets.
    """
    salt = F.abs(F.xxhash64(*[F.col(c) for c in tie_cols])) % salt_buckets if tie_cols else F.lit(0)
    first = Window.partitionBy(*[F.col(c) for c in group], F.col("_salt")).orderBy(*order)
    survivors = (df.withColumn("_salt", salt)
                 .withColumn("_r", F.row_number().over(first))
                 .where(F.col("_r") <= k).drop("_r", "_salt"))
    final = Window.partitionBy(*[F.col(c) for c in group]).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
