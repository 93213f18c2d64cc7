"""Ordered validation with a repair log (first failing rule wins).

A cleaning job is a list of steps evaluated on every row at once:

* ``Rule`` - a check; the first rule that fails is the row's only reason and
  the row is rejected.
* ``Duplicate`` - a row repeats a key already claimed by an earlier row of the
  same scope (file) that passed every other rule.
* ``Fix`` - a repair entry (field, old value, new value, reason). It is logged
  when its condition holds and no rule *before* it failed, so a repair stays
  logged even if a later rule rejects the row.

The whole chain is a handful of projections plus, for ``Duplicate``, one
aggregate of repeated keys joined back on the key. The aggregate combines
map-side, so a key that holds a large share of the rows does not end up as
one huge sort.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.sources.tables import bounded_broadcast, is_small, prove_small

REPAIR_TYPE = "array<struct<field:string,old_value:string,new_value:string,reason:string>>"


@dataclass
class Rule:
    fails: Column
    message: Column


@dataclass
class Duplicate:
    key: str
    # Made from ``key`` alone.
    message: Column


@dataclass
class Fix:
    field: str
    old_value: Column
    new_value: Column
    reason: Column
    applies: Column


@dataclass
class Chain:
    steps: Sequence[Rule | Duplicate | Fix]
    scope: Sequence[str] = ("source_file",)
    order: Sequence[str] = ("source_row",)


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def order_of(order: Sequence[str]) -> Column:
    return F.col(order[0]) if len(order) == 1 else F.struct(*order)


def first_claims(df: DataFrame, claim: Column, scope: Sequence[str], key: str, order: Sequence[str], stage=None) -> DataFrame:
    """(scope, key, ``_first_claim``): the smallest ``order`` of a claiming row, for keys that have later rows.

    Most keys occur once, so the repeated ones are few next to the rows; with ``stage`` they are written and
    counted, and the rows themselves need no shuffle to meet them.
    """
    claims = (
        df.where(F.col(key).isNotNull())
        .groupBy(*scope, key)
        .agg(F.min(F.when(claim, order_of(order))).alias("_first_claim"), F.max(order_of(order)).alias("_last"))
        .where(F.col("_last") > F.col("_first_claim"))
        .drop("_last")
    )
    return claims if stage is None else prove_small(stage(claims))


def run_chain(df: DataFrame, chain: Chain, stage=None, values: dict[str, Column] | None = None) -> DataFrame:
    """Evaluate the chain; adds ``reason`` (NULL when clean), ``repairs`` and ``is_duplicate``.

    ``values`` are the columns to return with them, besides those that identify a row; all of ``df`` by default.
    ``stage``, when given, materialises this result before duplicates are judged. Rules then run once, though
    duplicates take a second look at the rows, and what a duplicate changes is worked out on reading: it loses the
    repairs logged after the duplicate check, and rules that fail there no longer give the reason.
    """
    steps = list(chain.steps)
    flags = {f"_fail{i}": _flag(step.fails) for i, step in enumerate(steps) if isinstance(step, Rule)}
    dup = next((s for s in steps if isinstance(s, Duplicate)), None)
    before_dup = steps.index(dup) if dup is not None else 0
    df = df.withColumns(flags)

    reason: Column | None = None
    failed: Column = F.lit(False)
    failed_early: Column = F.lit(False)
    n_early: Column = F.lit(0)
    repairs: list[Column] = []
    for i, step in enumerate(steps):
        if isinstance(step, Rule):
            fails = F.col(f"_fail{i}")
            reason = F.when(fails, step.message) if reason is None else reason.when(fails, step.message)
            failed = failed | fails
        elif isinstance(step, Fix):
            logged = ~failed & _flag(step.applies) & step.reason.isNotNull()
            entry = F.struct(
                F.lit(step.field).alias("field"),
                step.old_value.cast("string").alias("old_value"),
                step.new_value.cast("string").alias("new_value"),
                step.reason.cast("string").alias("reason"),
            )
            repairs.append(F.when(logged, entry))
            if i < before_dup:
                n_early = n_early + logged.cast("int")
        else:
            failed_early = failed
    if values is None:
        values = {c: F.col(c) for c in df.columns if c not in flags}
    result = {
        **values,
        "reason": F.lit(None).cast("string") if reason is None else reason,
        "repairs": F.filter(F.array(*repairs), lambda r: r.isNotNull()) if repairs else F.array().cast(REPAIR_TYPE),
    }
    if dup is not None:
        kept = {c: F.col(c) for c in (*chain.scope, *chain.order, dup.key)}
        result = {**kept, **result, "_failed_early": failed_early, "_n_early": n_early, "_claims": ~failed}
    df = df.select(*[column.alias(name) for name, column in result.items()])
    if stage is not None:
        df = stage(df)
    if dup is None:
        return df.withColumn("is_duplicate", F.lit(False))

    claims = first_claims(df, F.col("_claims"), chain.scope, dup.key, chain.order, stage)
    df = df.join(bounded_broadcast(claims), [*chain.scope, dup.key], "left")
    df = df.withColumn("is_duplicate", _flag(order_of(chain.order) > F.col("_first_claim")))
    decides = F.col("is_duplicate") & ~F.col("_failed_early")
    df = df.withColumns({
        "reason": F.when(decides, dup.message).otherwise(F.col("reason")),
        "repairs": F.when(decides, F.slice("repairs", 1, F.col("_n_early"))).otherwise(F.col("repairs")),
    }).drop("_first_claim", "_failed_early", "_n_early", "_claims")
    # A join that shuffles all rows should not be done again by everyone who reads the result.
    return df if stage is None or is_small(claims) else stage(df)
