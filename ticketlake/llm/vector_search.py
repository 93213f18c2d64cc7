"""Nearest vectors by inner product, with randomly rotated one-bit codes.

Each vector is turned by a random rotation and only the signs of its coordinates are kept,
packed into bits. Two numbers go with them: the vector's length, and how well the signs
agree with it. From these follow an estimate of its inner product with any query and a bound on the
estimate's error. Only vectors whose upper bound reaches the best results known are compared exactly.

Every query meets every vector, in blocks of bounded size: queries and vectors are dealt into blocks, and a task holds one
block of each. A block returns its best few rows a query, and the best of those are the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.session import materialize

#: Short vectors get this many bits all the same, since the error shrinks with the root of their number.
LEAST_BITS = 256
#: Standard deviations of the estimate's error that the bound covers; one neighbour in 160 lies beyond it.
CERTAINTY = 2.5
#: Components of all vectors in one block (32 MB), and the least number of blocks.
BLOCK_VALUES = 4 << 20
LEAST_BLOCKS = 16
QUERIES_AT_ONCE = 64


@lru_cache(maxsize=8)
def rotation(length: int) -> np.ndarray:
    """A random rotation of vectors of this length into as many dimensions as their codes have bits."""
    bits = max(LEAST_BITS, -(-length // 8) * 8)
    return np.linalg.qr(np.random.default_rng(length).normal(size=(bits, length)))[0].astype(np.float32)


def with_codes(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``code`` (packed signs), ``scale`` and ``spread``.

    The sum of a rotated query's coordinates, each with the code's sign, times ``scale`` estimates the inner product;
    ``spread`` times the query's length is the standard deviation of its error.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("vector").to_numpy(zero_copy_only=False)
            lengths = np.array([len(v) for v in rows], dtype=np.int64)
            codes, scale, spread = np.empty(len(rows), dtype=object), np.zeros(len(rows)), np.zeros(len(rows))
            for length in np.unique(lengths):
                some = np.flatnonzero(lengths == length)
                values = np.stack(rows[some])
                # Scaled by the largest component first, so that the square of a very large one stays finite.
                largest = np.abs(values).max(axis=1)
                size = np.linalg.norm(values / largest[:, None], axis=1) * largest
                turned = (values / size[:, None]) @ rotation(int(length)).T
                bits = turned.shape[1]
                agreement = np.abs(turned).sum(axis=1) / math.sqrt(bits)
                codes[some] = [code.tobytes() for code in np.packbits(turned > 0, axis=1)]
                scale[some] = size / agreement / math.sqrt(bits)
                spread[some] = size * np.sqrt(np.maximum(1 / agreement**2 - 1, 0) / (bits - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary()), pa.array(scale), pa.array(spread)], names=[*batch.schema.names, "code", "scale", "spread"])

    return vectors.mapInArrow(encode, f"{', '.join(f'{name} {kind}' for name, kind in vectors.dtypes)}, code binary, scale double, spread double")


def exact(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products, each summed in the same order, so that equal vectors get equal scores."""
    return (vectors * query).sum(axis=1)


def best_in_block(neighbours: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """For each query of one block, its nearest rows of the other."""

    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []})]
        for length, asked in queries.groupby(queries["vector"].map(len)):
            held = rows[rows["vector"].map(len) == length]
            if not len(held):
                continue
            vectors, wanted = np.stack(held["vector"]), np.stack(asked["vector"])
            ids, numbers = held["vec_id"].to_numpy(), held["row"].to_numpy()
            scale, spread = held["scale"].to_numpy(np.float32), held["spread"].to_numpy(np.float32)
            signs = np.unpackbits(np.frombuffer(b"".join(held["code"]), dtype=np.uint8).reshape(len(held), -1), axis=1).astype(np.float32) * 2 - 1
            for first in range(0, len(wanted), QUERIES_AT_ONCE):
                some = wanted[first : first + QUERIES_AT_ONCE]
                estimates = (some @ rotation(int(length)).T).astype(np.float32) @ signs.T * scale
                for query, number, name, estimate in zip(some, asked["row"].iloc[first:], asked["vec_id"].iloc[first:], estimates, strict=False):
                    estimate[numbers == number] = -np.inf
                    likely = np.argpartition(-estimate, min(neighbours, len(held) - 1))[:neighbours]
                    likely = likely[estimate[likely] > -np.inf]
                    # No row whose upper bound is below the last of these can be among the nearest.
                    least = exact(vectors[likely], query).min() if len(likely) == neighbours else -np.inf
                    close = np.flatnonzero((estimate + CERTAINTY * np.linalg.norm(query) * spread >= least) & (estimate > -np.inf))
                    close = np.union1d(close, likely)
                    scores = exact(vectors[close], query)
                    order = np.lexsort((ids[close], -scores))[:neighbours]
                    found.append(pd.DataFrame({"query": number, "query_id": name, "vec_id": ids[close[order]], "score": scores[order]}))
        return pd.concat(found).astype({"query": "int64", "query_id": "int64", "vec_id": "int64", "score": "float64"})

    return run


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: Column, neighbours: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows of ``vectors`` (vec_id long, embedding) that meet ``is_query``.

    Each query is compared with every row but itself, by inner product in double precision; ranks start at 1, and
    ties go to the smaller id. There are fewer than ``neighbours`` results only if there are fewer rows. Embeddings that are null, empty,
    zero or hold null, NaN or infinite components take no part, nor do rows without an id; only embeddings of one length are compared.
    Rows that repeat an id are queries and results of their own. Other columns are read only by ``is_query``.
    """
    usable = F.coalesce(F.size("embedding") > 0, F.lit(False)) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.filter(usable & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    index = materialize(spark, with_codes(rows).withColumn("row", F.monotonically_increasing_id()), "codes")

    size = F.size("vector").cast("long")
    held, asked = index.agg(F.coalesce(F.sum(size), F.lit(0)), F.coalesce(F.sum(F.when(F.col("is_query"), size)), F.lit(0))).first()
    row_blocks, query_blocks = max(LEAST_BLOCKS, math.ceil(held / BLOCK_VALUES)), max(1, math.ceil(asked / BLOCK_VALUES))

    def block(count: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    queries = index.filter("is_query").select("row", "vec_id", "vector", block(query_blocks, 1).alias("query_block"), every(row_blocks).alias("row_block"))
    others = index.select("row", "vec_id", "vector", "code", "scale", "spread", block(row_blocks, 2).alias("row_block"), every(query_blocks).alias("query_block"))
    keys = ("query_block", "row_block")
    found = queries.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(best_in_block(neighbours), "query long, query_id long, vec_id long, score double")
    ranked = found.selectExpr("*", "row_number() over (partition by query order by score desc, vec_id) as rank")
    return ranked.filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    return nearest_vectors(spark, spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
