"""Lookups against small rule tables: value fixes, keyed defaults, aliases.

Rule tables have a fixed size that does not grow with the feeds, so each
lookup is a broadcast equi-join behind a row-count check. Rules with
wildcards (a NULL ``match_key`` or ``old_value`` matches any row) are split
by specificity into separate equi-joins and combined most specific first,
so no lookup degenerates into a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.sources.tables import bounded_broadcast, is_small, keep_small


def rules_for(fix_rules: DataFrame, dataset: str, field: str) -> DataFrame:
    """Active rules of one dataset and field (a NULL new_value makes a rule inert)."""
    return keep_small(fix_rules, lambda d: d.where(
        (F.col("dataset") == dataset) & (F.col("field") == field) & F.col("new_value").isNotNull()
    ).select("match_key", "old_value", "new_value", "reason"))


def _one_per(rules: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """At most one rule per lookup key (ties broken by the smallest new value)."""
    picked = rules.groupBy(*keys).agg(F.min(F.struct("new_value", "reason")).alias("_pick"))
    return picked.select(
        *[F.col(k).alias(f"{prefix}_{k}") for k in keys],
        F.col("_pick.new_value").alias(f"{prefix}_new"),
        F.col("_pick.reason").alias(f"{prefix}_reason"),
    )


def fix_by_value(df: DataFrame, rules: DataFrame, value: Column, out: str) -> DataFrame:
    """Adds ``{out}_new`` / ``{out}_reason`` from the rule whose old_value equals ``value``."""
    table = _one_per(rules.where(F.col("old_value").isNotNull()), ["old_value"], out)
    table = bounded_broadcast(table, is_small(rules))
    return df.join(table, value == F.col(f"{out}_old_value"), "left").drop(f"{out}_old_value")


def fix_by_key_and_value(df: DataFrame, rules: DataFrame, key: Column, value: Column, out: str) -> DataFrame:
    """Adds ``{out}_new`` / ``{out}_reason`` from the most specific matching rule.

    A rule matches when its match_key is NULL or equals ``key`` and its
    old_value is NULL or equals ``value``. Key-and-value rules beat key-only
    rules, which beat value-only rules, which beat catch-all rules.
    """
    shapes = [
        ("kv", F.col("match_key").isNotNull() & F.col("old_value").isNotNull(), ["match_key", "old_value"]),
        ("k", F.col("match_key").isNotNull() & F.col("old_value").isNull(), ["match_key"]),
        ("v", F.col("match_key").isNull() & F.col("old_value").isNotNull(), ["old_value"]),
        ("a", F.col("match_key").isNull() & F.col("old_value").isNull(), []),
    ]
    news, reasons = [], []
    for tag, cond, keys in shapes:
        prefix = f"_{out}_{tag}"
        subset = rules.where(cond)
        if keys:
            table = bounded_broadcast(_one_per(subset, keys, prefix), is_small(rules))
            on = None
            for k in keys:
                probe = key if k == "match_key" else value
                c = probe == F.col(f"{prefix}_{k}")
                on = c if on is None else on & c
            df = df.join(table, on, "left").drop(*[f"{prefix}_{k}" for k in keys])
        else:
            # A catch-all rule: one row at most, joined on a constant.
            table = bounded_broadcast(_one_per(subset.withColumn("_all", F.lit(1)), ["_all"], prefix), is_small(rules))
            df = df.withColumn(f"{prefix}__all", F.lit(1)).join(table, f"{prefix}__all", "left").drop(f"{prefix}__all")
        news.append(F.col(f"{prefix}_new"))
        reasons.append(F.col(f"{prefix}_reason"))
    picked_new = F.coalesce(*news)
    picked_reason = None
    for n, r in zip(news, reasons):
        picked_reason = F.when(n.isNotNull(), r) if picked_reason is None else picked_reason.when(n.isNotNull(), r)
    df = df.withColumn(f"{out}_new", picked_new).withColumn(f"{out}_reason", picked_reason)
    return df.drop(*[f"_{out}_{t}_{s}" for t, _, _ in shapes for s in ("new", "reason")])


def lookup(df: DataFrame, table: DataFrame, probe: Column, key: str, columns: dict[str, str]) -> DataFrame:
    """Broadcast left join of a small keyed table; ``columns`` maps table column -> output name."""
    small = table.select(F.col(key).alias("_lk"), *[F.col(c).alias(o) for c, o in columns.items()])
    small = bounded_broadcast(small.dropDuplicates(["_lk"]), is_small(table))
    return df.join(small, probe == F.col("_lk"), "left").drop("_lk")
