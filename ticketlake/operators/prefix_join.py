"""Longest-prefix match of a key against a small set of prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.sources.tables import bounded_broadcast, is_small


def longest_prefix(df: DataFrame, key: Column, prefixes: DataFrame, prefix_col: str, out: str,
                   lengths: tuple[int, ...] = (3, 2)) -> DataFrame:
    """Adds ``out``: the longest value of ``prefixes[prefix_col]`` that starts ``key``.

    Prefixes have a few known lengths, so this is one broadcast equi-join per
    length on ``substring(key, 1, length)`` and a coalesce, longest first.
    """
    keys = prefixes.select(F.col(prefix_col).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    keys = bounded_broadcast(keys, is_small(prefixes))
    picks = []
    for n in sorted(lengths, reverse=True):
        name = f"_{out}_{n}"
        side = keys.where(F.length("_p") == n).select(F.col("_p").alias(name))
        df = df.join(side, F.substring(key, 1, n) == F.col(name), "left")
        picks.append(F.col(name))
    return df.withColumn(out, F.coalesce(*picks)).drop(*[f"_{out}_{n}" for n in lengths])
