"""Applying ordered batches to tables: type 2 history, type 1 upserts, append-once logs.

Loads arrive as files, and each file is a batch applied in order. Instead of
looping over batches, each operator computes in one pass what applying them
one after another would leave behind:

* ``scd2_apply`` - a key opens a new version in a batch whose record hash
  differs from the key's previous one (a ``lag`` over the key's batches);
  versions close when the next one opens (``lead``). Per-file de-duplication
  leaves at most one row per key and batch, so a key's window holds at most
  one row per batch, whatever the data volume.
* ``upsert_latest`` - the last batch's row wins per key (``max_by``, which
  combines map-side, so hot keys do not pile into one task).
* ``append_first`` - the first row per event key is stored unless the log
  already holds that key (``min_by`` then a left anti join).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.sources.tables import bounded_broadcast, is_small, prove_small


def surrogate_key(*cols: Column | str) -> Column:
    """A stable 64-bit surrogate key from business columns (no global sort needed)."""
    return F.xxhash64(*cols)


def scd2_apply(current: DataFrame, changes: DataFrame, key: str, attrs: Sequence[str], sk: str,
               check_order: bool = True) -> DataFrame:
    """Apply ordered batches of (key, attrs, record_hash, batch_id, effective_from) to a type 2 table.

    ``current`` holds all versions (``sk``, key, attrs, effective_from,
    effective_to, is_current, record_hash, batch_id). Returns the new table;
    each version keeps the ``batch_id`` that opened it.
    A key absent from a batch keeps its current version. A batch dated no
    later than a key's stored current version (a replayed or stale file)
    leaves that key unchanged, so re-running a load changes nothing.
    If ``changes`` are proven small, only the versions of their keys are shuffled.
    """
    cols = [key, *attrs, "record_hash", "effective_from", "batch_id"]
    base = current.where(F.col("is_current")).select(*cols, F.lit(True).alias("_stored"))
    if is_small(changes):
        base = base.join(F.broadcast(changes.select(key)), key, "left_semi")
    # Several files delivered at one instant: the last of them wins for that instant.
    same_time = changes.groupBy(key, "effective_from").agg(
        F.max_by(F.struct(*attrs, "record_hash", "batch_id"), F.col("batch_id")).alias("_last"))
    incoming = same_time.select(key, *[F.col(f"_last.{c}").alias(c) for c in (*attrs, "record_hash")],
                                "effective_from", F.col("_last.batch_id").alias("batch_id"),
                                F.lit(False).alias("_stored"))
    timeline = base.unionByName(incoming)
    stored_from = F.max(F.when(F.col("_stored"), F.col("effective_from"))).over(Window.partitionBy(key))
    timeline = timeline.withColumn("_stored_from", stored_from).where(
        F.col("_stored") | F.col("_stored_from").isNull() | (F.col("effective_from") > F.col("_stored_from"))
    )
    w = Window.partitionBy(key).orderBy(F.col("_stored").desc(), "batch_id")
    timeline = timeline.withColumn("_prev_hash", F.lag("record_hash").over(w))
    opened = timeline.where(
        F.col("_stored") | F.col("_prev_hash").isNull() | (F.col("_prev_hash") != F.col("record_hash"))
    )
    w2 = Window.partitionBy(key).orderBy(F.col("_stored").desc(), "batch_id")
    opened = opened.withColumn("_next_from", F.lead("effective_from").over(w2)).withColumn(
        "_prev_from", F.lag("effective_from").over(w2)
    )
    effective_from = F.col("effective_from")
    if check_order:
        # Refuse a change that is not later than the version it would close.
        effective_from = F.when(
            ~F.col("_stored") & (F.col("_prev_from") >= F.col("effective_from")),
            F.raise_error(F.format_string(
                "change of %s %s at %s is not later than its current version",
                F.lit(key), F.col(key).cast("string"), F.col("effective_from").cast("string"))),
        ).otherwise(F.col("effective_from"))
    new_rows = opened.where(~F.col("_stored")).select(
        surrogate_key(F.col(key), F.col("effective_from")).alias(sk),
        *attrs,
        key,
        effective_from.alias("effective_from"),
        F.col("_next_from").alias("effective_to"),
        F.col("_next_from").isNull().alias("is_current"),
        "record_hash",
        "batch_id",
    )
    closes = opened.where(F.col("_stored") & F.col("_next_from").isNotNull()).select(
        key, F.col("_next_from").alias("_close_at")
    )
    kept = current.join(bounded_broadcast(closes, is_small(changes)), key, "left").select(
        *[c for c in current.columns if c not in ("effective_to", "is_current")],
        F.when(F.col("is_current") & F.col("_close_at").isNotNull(), F.col("_close_at"))
        .otherwise(F.col("effective_to"))
        .alias("effective_to"),
        (F.col("is_current") & F.col("_close_at").isNull()).alias("is_current"),
    )
    return kept.unionByName(new_rows, allowMissingColumns=True)


def outdated_per_batch(current: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """(batch_id, rows_outdated): changes that ``scd2_apply`` leaves out because they came too late.

    They differ from the key's current version but are dated no later than it.
    """
    stored = current.where("is_current").select(
        key, F.col("record_hash").alias("_hash"), F.col("effective_from").alias("_from"))
    late = stored.join(bounded_broadcast(changes), key).where((F.col("effective_from") <= F.col("_from"))
                                           & (F.col("record_hash") != F.col("_hash")))
    return late.groupBy("batch_id").agg(F.count("*").alias("rows_outdated"))


def upsert_latest(existing: DataFrame, incoming: DataFrame, key: str | Sequence[str],
                  order: Sequence[str] = ("batch_id", "source_row"), stage=None) -> DataFrame:
    """Type 1 upsert of ordered batches: the latest row per key overwrites.

    The result keeps ``first_batch_id``, the batch that first carried the
    key, so the rows a run loaded (keys new to the table) can be counted per
    batch from the written table. ``existing`` must have ``first_batch_id``.

    Where keys are never null and seldom repeat, ``stage``, which materialises the repeated ones, spares the other
    rows the shuffle that finds the latest.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in incoming.columns if c not in keys]
    alone = None
    if stage is not None:
        repeated = prove_small(stage(incoming.groupBy(*keys).count().where("count > 1").select(*keys)))
        if is_small(repeated):
            alone = incoming.join(bounded_broadcast(repeated), keys, "left_anti").withColumn("_first_batch", F.col("batch_id"))
            incoming = incoming.join(bounded_broadcast(repeated), keys, "left_semi")
    latest = incoming.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias("_row"),
        F.min("batch_id").alias("_first_batch"),
    )
    rows = latest.select(*keys, "_row.*", "_first_batch")
    if alone is not None:
        rows = rows.unionByName(alone)
    loaded = rows.select(*keys)
    old = existing.select(*keys, F.col("first_batch_id").alias("_old_first"))
    rows = rows.join(old, keys, "left").withColumn(
        "first_batch_id", F.coalesce(F.col("_old_first"), F.col("_first_batch"))).drop("_old_first", "_first_batch")
    return existing.join(loaded, keys, "left_anti").unionByName(rows, allowMissingColumns=True)


def loaded_per_batch(table: DataFrame, batches: DataFrame, column: str = "first_batch_id") -> DataFrame:
    """(batch_id, rows_loaded): rows of ``table`` first carried by one of ``batches``."""
    ids = batches.select(F.col("batch_id").alias(column))
    return table.join(ids, column).groupBy(F.col(column).alias("batch_id")).agg(F.count("*").alias("rows_loaded"))


def append_first(log: DataFrame, incoming: DataFrame, key: Sequence[str],
                 order: Sequence[str] = ("batch_id", "source_row")) -> DataFrame:
    """Rows of ``incoming`` to append: the first per ``key`` in ``order``, unless the log holds the key."""
    others = [c for c in incoming.columns if c not in key]
    first = incoming.groupBy(*key).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_row"))
    first = first.select(*key, "_row.*")
    return first.join(log.select(*key).distinct(), list(key), "left_anti")


def latest_per_key(events: DataFrame, key: str, value_cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key (``max_by`` combines map-side)."""
    best = events.groupBy(key).agg(F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_v"))
    return best.select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
