"""Mixing sources to target weights, by the cube method of balanced sampling.

A source's target is a share of all words, of which it can give at most ``MOST_COPIES``
times its own. Every document is taken equally often in expectation: a whole number
of times, plus once more with some probability. The cube method settles these
probabilities so that both the number of documents and the number of words of
each source keep their expected totals. Its flight phase moves the probabilities of
three documents at a time along the null space of the two constraints until one
of them is 0 or 1. Blocks of bounded size fly in parallel and leave at most two open
documents each; those fly again together, and the landing phase
rounds the last two and evens out what the rounding cost.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
BLOCK = 5_000
#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)


def word_count(text: str) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float]) -> list[float]:
    """Targets in proportion to the weights that add up to all sizes, none above ``MOST_COPIES`` times its size.

    What a capped source cannot give is shared by the others, by weight.
    """
    targets = [0.0] * len(sizes)
    left, open_sources = float(sum(sizes)), set(range(len(sizes)))
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if unit * weights[i] > MOST_COPIES * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(MOST_COPIES * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_sources -= full
    return targets


def fly(chances: list[float], sizes: list[int], seed: str) -> None:
    """Move ``chances`` to 0 or 1 in place, all but two at most, keeping their sum and their sum weighted by size."""
    draw, trio = random.Random(seed).random, []
    for i, chance in enumerate(chances):
        if 0 < chance < 1:
            trio.append(i)
        while len(trio) == 3:
            a, b, c = trio
            step = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
            if not any(step):
                step = (1, -1, 0)
            ahead = min((1 - chances[k] if s > 0 else chances[k]) / abs(s) for k, s in zip(trio, step, strict=True) if s)
            back = min((chances[k] if s > 0 else 1 - chances[k]) / abs(s) for k, s in zip(trio, step, strict=True) if s)
            move = ahead if draw() * (ahead + back) < back else -back
            for k, s in zip(trio, step, strict=True):
                moved = chances[k] + move * s
                chances[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
            trio = [k for k in trio if 0 < chances[k] < 1]


def land(chances: np.ndarray, sizes: np.ndarray, expected: float) -> np.ndarray:
    """Round the open chances, then turn over single documents while that brings the words taken closer to ``expected``."""
    ends = np.round(chances)
    while len(ends):
        off = float(ends @ sizes) - expected
        after = np.abs(off + sizes * (1 - 2 * ends))
        best = int(after.argmin())
        if after[best] >= abs(off):
            break
        ends[best] = 1 - ends[best]
    return ends


def flight(order: list[str], landing: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """The work on one block of one source: fly, and land if asked to. Rows are put in a fixed order first, so reruns agree."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, kind="stable", ignore_index=True)
        chances, sizes = rows["chance"].tolist(), rows["size"].tolist()
        fly(chances, sizes, f"{key}")
        if landing:
            chances = land(np.array(chances), rows["size"].to_numpy(), float(rows["chance"] @ rows["size"]))
        return rows.assign(chance=chances)

    return run


def mix_sources(spark: SparkSession, units: DataFrame, key: str, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``key``, source, size, source_size, target and copies for each row of ``units`` (``key``, source, size).

    Sources weigh ``weights`` in the order of their names by code point, the null source last. There is one row
    per source on Spark's driver. Rows of size 0 are taken as often as others, at no cost. Equal rows are
    interchangeable. An empty table gives an empty mix.
    """
    units = materialize(spark, units.select(key, "source", "size"), "units")
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    targets = share_out([r.source_size for r in sources], [weights[i % len(weights)] for i in range(len(sources))])
    table = [(r.source, r.source_size, t, -(-r.n // BLOCK)) for r, t in zip(sources, targets, strict=True)]
    plan = spark.createDataFrame(table, "source string, source_size long, target double, blocks long").withColumnRenamed("source", "name")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = units.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).withColumn("whole", F.floor(rate + 1e-9))
    planned = planned.withColumn("chance", F.greatest(rate - F.col("whole"), F.lit(0.0))).withColumn("block", F.pmod(F.xxhash64(key, "size"), "blocks"))
    columns = [key, "source", "size", "source_size", "target", "whole", "chance", "block"]
    open_rows, done, blocks = planned.select(columns), None, max((row[3] for row in table), default=1)
    while True:
        last = blocks == 1
        flown = open_rows.groupBy("source", "block").applyInPandas(flight([key, "size", "chance"], last), open_rows.schema)
        if last:
            done = flown if done is None else done.union(flown)
            break
        flown = materialize(spark, flown, "flown")
        settled = flown.filter("chance in (0, 1)")
        done = settled if done is None else done.union(settled)
        blocks = -(-2 * blocks // BLOCK)
        open_rows = flown.filter("chance not in (0, 1)").withColumn("block", F.pmod(F.xxhash64(key, "size"), F.lit(blocks).cast("long")))
    return done.select(key, "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def mix_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document of ``docs`` as often as the mix takes it, all columns as they were.

    Rows equal in id, source and text are taken together.
    """
    row_key = F.xxhash64("doc_id", "source", "text").alias("row_key")
    units = docs.select(row_key, "source", word_count("text").alias("size")).groupBy("row_key", "source").agg(F.sum("size").alias("size"))
    copies = mix_sources(spark, units, "row_key").filter("copies > 0").select("row_key", "copies")
    # As one struct, the document's own columns cannot clash with these.
    taken = docs.select(row_key, F.struct("*").alias("document")).join(copies, "row_key")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mix_sources(spark, docs.select("doc_id", "source", word_count("text").alias("size")), "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
