"""Near-duplicate embeddings, by Euclidean p-stable hashing and exact cosines.

Unit vectors are projected on random normal directions, and each projection is cut
into steps of ``STEP``; vectors that agree in all projections of a table share a
bucket. For unit vectors a cosine of 0.9 is a distance of 0.447, so the chance of
agreeing is known. The number of projections per table grows with the logarithm of the
number of vectors, which keeps buckets small, and the number of tables follows from the
recall asked for at the threshold; closer pairs are found more surely.

Equal vectors become one node first. Large buckets are compared in pairs of blocks, so no
task holds more than two blocks, and a block returns counts and one link per
vector instead of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.components import connected_components
from ticketlake.llm.text_arrays import mix64
from ticketlake.session import materialize

STEP = 2.0
BLOCK = 1500
RECALL = 0.99


def agreement(distance: float) -> float:
    """The chance that one projection puts two vectors at this distance into the same step."""
    ratio = STEP / distance
    return math.erf(ratio / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-(ratio**2) / 2))


def table_plan(vectors: int, cosine: float) -> tuple[int, int]:
    """(projections per table, tables) that keep buckets of unrelated vectors near a thousand and reach ``RECALL`` at ``cosine``."""
    projections = max(2, math.ceil(math.log(max(vectors, 1) / 1000) / -math.log(agreement(math.sqrt(2)))))
    together = agreement(math.sqrt(2 - 2 * cosine)) ** projections
    return projections, math.ceil(math.log(1 - RECALL) / math.log(1 - together))


def with_buckets(nodes: DataFrame, projections: int, tables: int) -> DataFrame:
    """Adds ``buckets``, one key per table. Vectors of different lengths never share one."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_numpy(zero_copy_only=False)
            lengths = np.array([len(v) for v in vectors], dtype=np.int64)
            buckets = np.zeros((len(vectors), tables), dtype=np.uint64)
            for length in np.unique(lengths):
                some = np.flatnonzero(lengths == length)
                units = np.stack(vectors[some]).astype(np.float64)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                random = np.random.default_rng(int(length))
                lines, shifts = random.normal(size=(length, projections * tables)), random.uniform(0, STEP, projections * tables)
                steps = np.floor((units @ lines + shifts) / STEP).astype(np.int64).view(np.uint64).reshape(len(some), tables, projections)
                seeds = mix64(np.arange(1, projections + 1, dtype=np.uint64)) | np.uint64(1)
                buckets[some] = mix64((mix64(steps) * seeds).sum(axis=2, dtype=np.uint64) + mix64(np.arange(tables, dtype=np.uint64) + np.uint64(length << 20)))
            offsets = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * tables)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(buckets.view(np.int64).reshape(-1)))], names=[*batch.schema.names, "buckets"])

    return nodes.mapInArrow(place, f"{', '.join(f'{name} {kind}' for name, kind in nodes.dtypes)}, buckets array<long>")


def compare_blocks(cosine: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Links between two blocks of one bucket (or within one): per vector, the copies it links to and one linked root."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table, _, left, right = key
        rows = rows.sort_values("node", ignore_index=True)
        units = np.stack(rows["vector"]).astype(np.float64)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        first = np.flatnonzero(rows["block"] == left)
        second = np.flatnonzero(rows["block"] == right)
        a, b = np.nonzero(units[first] @ units[second].T >= cosine)
        a, b = first[a], second[b]
        # A pair counts in the first table that brings it together, and once if both come from one block.
        buckets = np.stack(rows["buckets"])
        new = (a < b) if left == right else np.ones(len(a), dtype=bool)
        for earlier in range(table):
            new &= buckets[a, earlier] != buckets[b, earlier]
        a, b = a[new], b[new]
        copies = rows["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        root, before = np.arange(len(rows)), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            root = root[root]
        linked = links > 0
        return pd.DataFrame({"node": rows["node"][linked], "links": links[linked].astype(np.int64), "root": rows["node"].to_numpy()[root[linked]]})

    return run


def embedding_groups(spark: SparkSession, vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """vec_id, n_links and component_id for each row of ``vectors`` (vec_id, embedding); other columns are not read.

    ``n_links`` counts the other rows at that cosine or above, ``component_id`` is the smallest id reachable over
    links. Embeddings that are null, empty, zero or hold null, NaN or infinite components link with nothing.
    """
    usable = F.coalesce(F.size("embedding") > 0, F.lit(False)) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    keyed = vectors.select("vec_id", F.col("embedding").alias("vector"), F.when(usable, F.xxhash64("embedding")).alias("node"))
    nodes = materialize(spark, keyed.filter("node is not null").groupBy("node").agg(F.any_value("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")), "vectors")
    projections, tables = table_plan(nodes.count(), cosine)
    nodes = materialize(spark, with_buckets(nodes, projections, tables), "buckets")

    placed = nodes.select("node", F.posexplode("buckets").alias("table", "bucket"))
    shared = placed.groupBy("table", "bucket").agg(F.count("*").alias("size")).filter("size > 1").withColumn("blocks", F.ceil(F.col("size") / BLOCK))
    blocks = placed.join(shared, ["table", "bucket"]).withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), "blocks"))
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda o: F.struct(F.least("block", o).alias("left"), F.greatest("block", o).alias("right")))
    meetings = blocks.select("node", "table", "bucket", "block", F.explode(others).alias("pair")).select("node", "table", "bucket", "block", "pair.*")
    compared = meetings.join(nodes.select("node", "vector", "copies", "buckets"), "node").groupBy("table", "bucket", "left", "right").applyInPandas(compare_blocks(cosine), "node long, links long, root long")
    compared = materialize(spark, compared, "links")

    components = connected_components(spark, compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    grouped = nodes.select("node", "copies", "first_id").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    summary = grouped.join(least, "component").join(links, "node", "left").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = keyed.select("vec_id", "node").join(summary, "node", "left")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table; the vector with the smallest id of each group is kept."""
    groups = embedding_groups(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))
    return groups.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
