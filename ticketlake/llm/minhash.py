"""Near-duplicate documents by one-permutation MinHash.

1. Every text becomes its set of hashed word shingles. One permutation fills
   ``BINS`` bins with the smallest hash that falls into each; empty bins borrow
   from a randomly chosen filled one (optimal densification), so two texts
   agree in a bin with a probability equal to their Jaccard similarity.
2. Exact copies of a set collapse into one node before anything is compared.
3. Bins are read in bands; nodes that agree on a whole band share a bucket. Each
   bucket links its members to one hub only (a star), never to each other,
   so the number of candidate pairs grows with the nodes, not with the square
   of a bucket. Candidates are confirmed on their full shingle sets, and
   confirmed links are contracted to connected components.
4. Buckets that still hold several components are compared in full across these,
   in pairs of bounded blocks, so every pair that shares a bucket is either
   compared or known to be connected.

At similarity 0.8 a pair shares at least one of the 48 bands with a probability
above 0.999. Node ids are 64-bit set fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.llm.components import connected_components
from ticketlake.llm.text_arrays import mix64, shingle_sets
from ticketlake.session import materialize

BINS, BAND_ROWS = 256, 8
#: Nodes, and hashes of their sets, that a block of a large bucket holds on average at most.
BLOCK, BLOCK_HASHES = 1000, 1_000_000

_BIN = np.arange(BINS, dtype=np.uint64)
#: The bins of each band: all of them in order, then half of them dealt anew.
_BAND_BINS = np.concatenate([np.arange(BINS), np.arange(BINS).reshape(BAND_ROWS, -1).T.reshape(-1)[: BINS // 2]])
_BAND_SEEDS = mix64(np.arange(1, len(_BAND_BINS) + 1, dtype=np.uint64)) | np.uint64(1)


def densified(values: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill the empty bins of each row (texts x bins) from filled ones, drawn alike for all texts."""
    out = values.copy()
    rows, bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    attempt = 0
    while len(rows):
        attempt += 1
        donors = (mix64(_BIN * np.uint64(0x10001) + np.uint64(attempt << 20)) % np.uint64(BINS)).astype(np.int64)[bins]
        found = filled[rows, donors]
        out[rows[found], bins[found]] = values[rows[found], donors[found]]
        rows, bins = rows[~found], bins[~found]
    return out


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (texts x bands, int64) and one-bit sketches (texts x 4, int64) of sorted hash sets."""
    values = np.zeros((len(sets), BINS), dtype=np.uint64)
    filled = np.zeros((len(sets), BINS), dtype=bool)
    hashes = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    cell = np.repeat(np.arange(len(sets)) * BINS, [len(s) for s in sets]) + (hashes >> np.uint64(56)).astype(np.int64)
    least = np.flatnonzero(np.diff(cell, prepend=-1))
    values.reshape(-1)[cell[least]] = hashes[least]
    filled.reshape(-1)[cell[least]] = True
    values = densified(values, filled)
    bands = (values[:, _BAND_BINS] * _BAND_SEEDS).reshape(len(sets), -1, BAND_ROWS).sum(axis=2, dtype=np.uint64)
    bands = mix64(bands + _BIN[: bands.shape[1]])
    bits = np.packbits((mix64(values + np.uint64(1)) & np.uint64(1)).astype(np.uint8), axis=1)
    return bands.view(np.int64), bits.view(np.int64)


def fingerprint(hashes: np.ndarray) -> int | None:
    """One signed 64-bit id for a whole set; None for the empty set."""
    if not len(hashes):
        return None
    total = mix64(hashes + np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(hashes))
    return int(mix64(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def with_signatures(docs: DataFrame, text: str, shingle_words: int) -> DataFrame:
    """``docs`` without its text, plus node, n_shingles, bands and sketch. Null texts count as empty."""
    kept = [c for c in docs.columns if c != text]
    schema = T.StructType([*(docs.schema[c] for c in kept)]).add("node", "long").add("n_shingles", "long")
    schema = schema.add("bands", T.ArrayType(T.LongType())).add("sketch", T.ArrayType(T.LongType()))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column(text), shingle_words):
                bands, bits = signatures(sets)
                own = batch.slice(row, len(sets))
                lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.reshape(-1))) for x in (bands, bits)]
                columns = [pa.array([fingerprint(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in kept), *columns], names=schema.names)

    return docs.select(*kept, text).mapInArrow(sign, schema)


def with_sets(docs: DataFrame, text: str, shingle_words: int) -> DataFrame:
    """(node, hashes) of every text that has words."""

    def hash_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in shingle_sets(batch.column(text), shingle_words):
                sets = [s for s in sets if len(s)]
                flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, dtype=np.int64)
                ends = np.cumsum([0, *(len(s) for s in sets)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([fingerprint(s) for s in sets], pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names=["node", "hashes"])

    return docs.select(text).mapInArrow(hash_sets, "node long, hashes array<long>")


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """(node, bucket) for every bucket that more than one node falls into."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first <> last")
    return members.join(shared.select("bucket"), "bucket").select("node", "bucket")


def alike(one: Column, other: Column, similarity: float) -> Column:
    """Whether the set sizes and sketches of two nodes (structs of n_shingles and sketch) allow the similarity."""
    differ = sum((F.bit_count(one["sketch"][i].bitwiseXOR(other["sketch"][i])) for i in range(BINS // 64)), F.lit(0))
    # Bits of bins that disagree are equal half of the time. Small sets fill few bins, so their estimate is coarser.
    expected = (1 - similarity) / 2
    smaller, larger = F.least(one["n_shingles"], other["n_shingles"]), F.greatest(one["n_shingles"], other["n_shingles"])
    bins = BINS * (1 - F.exp(-smaller / BINS))
    allowed = BINS * (expected + 4.5 * F.sqrt(expected * (1 - expected) / bins))
    return (smaller >= larger * F.lit(similarity - 1e-9)) & (differ <= allowed)


def star_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs (a: node, b: hub, n_a, n_b) worth comparing, from members (bucket, traits).

    ``traits`` holds node, n_shingles and sketch. The smallest node of a bucket is its hub. The buckets of a node mostly
    share their hub, so its hubs are merged before they become rows; their number is bounded by that of the bands.
    """
    stars = members.groupBy("bucket").agg(F.min("traits").alias("hub"))
    worth = (F.col("hub.node") < F.col("traits.node")) & alike(F.col("hub"), F.col("traits"), similarity)
    hub = F.when(worth, F.struct(F.col("hub.node").alias("b"), F.col("hub.n_shingles").alias("n_b")))
    met = members.join(stars, "bucket").select(F.col("traits.node").alias("a"), F.col("traits.n_shingles").alias("n_a"), hub.alias("hub"))
    return met.groupBy("a", "n_a").agg(F.collect_set("hub").alias("hubs")).select("a", "n_a", F.inline("hubs"))


def sets_of(spark: SparkSession, docs: DataFrame, nodes: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(node, hashes) of the ``wanted`` nodes; only their texts are hashed again."""
    rows = wanted.join(nodes, "node").select("row_key").distinct()
    sets = with_sets(docs.join(rows, "row_key", "left_semi"), "text", shingle_words).groupBy("node").agg(F.any_value("hashes").alias("hashes"))
    return materialize(spark, sets, "shingle-sets")


def confirmed(spark: SparkSession, docs: DataFrame, nodes: DataFrame, pairs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    pairs = materialize(spark, pairs, "candidates")
    sets = sets_of(spark, docs, nodes, pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), shingle_words)
    both = pairs.join(sets.withColumnsRenamed({"node": "a", "hashes": "hashes_a"}), "a").join(sets.withColumnsRenamed({"node": "b", "hashes": "hashes_b"}), "b")
    shared = F.size(F.array_intersect("hashes_a", "hashes_b"))
    links = both.filter(100 * shared >= round(similarity * 100) * (F.col("n_a") + F.col("n_b") - shared))
    return materialize(spark, links.select("a", "b"), "confirmed")


def joining_links(component: np.ndarray, sets: list[np.ndarray], second: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that join the components of some nodes as all their links would, at most one for each component.

    Nodes marked in ``second`` are compared with all others; the rest are not compared with each other.
    """
    _, group = np.unique(component, return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(distinct), dtype=bool)
    # Of two nodes in different components, one at least is outside the largest.
    outside = group != np.bincount(group).argmax() if second.all() else second
    links = []
    for node in np.flatnonzero(outside):
        if (group == group[node]).all():
            continue
        own = places[starts[node] : starts[node] + sizes[node]]
        marked[own] = True
        shared = np.add.reduceat(marked[places], starts, dtype=np.int64)
        marked[own] = False
        near = 100 * shared >= round(similarity * 100) * (sizes + sizes[node] - shared)
        for other in np.flatnonzero(near & (group != group[node])):
            if group[other] != group[node]:
                links.append((int(node), int(other)))
                group[group == group[other]] = group[node]
    return links


def links_across(spark: SparkSession, docs: DataFrame, nodes: DataFrame, placed: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Links (a, b) that join what is connected within each bucket of ``placed`` (bucket, node, component, n_shingles).

    Large buckets are cut into blocks, those of the largest component apart from the others. Each block meets every
    other, but blocks of the largest component do not meet each other.
    """
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("hashes"))
    largest = F.max(F.struct("size", "hashes", "component"))
    split = parts.groupBy("bucket").agg(F.count("*").alias("parts"), F.sum("size").alias("size"), F.sum("hashes").alias("hashes"), largest.alias("largest")).filter("parts > 1 and size > 2")
    blocks = lambda size, hashes: F.ceil(F.greatest(size / BLOCK, hashes / BLOCK_HASHES))
    large = blocks(F.col("size"), F.col("hashes")) > 1
    split = split.select("bucket", F.when(large, F.col("largest.component")).alias("main"), F.when(large, blocks(F.col("largest.size"), F.col("largest.hashes"))).otherwise(0).alias("mains"), F.when(large, blocks(F.col("size") - F.col("largest.size"), F.col("hashes") - F.col("largest.hashes"))).otherwise(1).alias("others"))
    members = materialize(spark, placed.join(split, "bucket"), "split-buckets")

    in_main = F.coalesce(F.col("component") == F.col("main"), F.lit(False))
    drawn = F.xxhash64("node", F.lit(1))
    block = F.when(in_main, F.pmod(drawn, F.greatest("mains", F.lit(1)))).otherwise(F.col("mains") + F.pmod(drawn, "others"))
    met = F.sequence(F.when(in_main, F.col("mains")).otherwise(0), F.col("mains") + F.col("others") - 1)
    pairs = F.transform(met, lambda other: F.struct(F.least("block", other).alias("left"), F.greatest("block", other).alias("right")))
    meetings = members.withColumn("block", block).select("bucket", "node", "component", "block", F.inline(pairs))
    sets = sets_of(spark, docs, nodes, members.select("node").distinct(), shingle_words)

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        node, component, block = (rows.column(c).to_numpy() for c in ("node", "component", "block"))
        hashes = rows.column("hashes").to_numpy()
        links = joining_links(component, list(hashes), block == key[2].as_py(), similarity)
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": node[a], "b": node[b]})

    return materialize(spark, meetings.join(sets, "node").groupBy("bucket", "left", "right").applyInArrow(compare, "a long, b long"), "confirmed")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, row_key, n_shingles, node and component_id.

    Documents are linked when the Jaccard similarity of their shingle sets
    reaches ``similarity``. ``component_id`` is the smallest id reachable over
    links. Documents without words link with nothing and stand for themselves;
    null ids are ignored in the minimum. ``row_key`` hashes id and text, which
    tells rows apart that repeat an id. Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    signed = materialize(spark, with_signatures(docs, "text", shingle_words), "signatures")
    nodes = signed.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch"))
    nodes = materialize(spark, nodes, "nodes")

    members = materialize(spark, shared_buckets(nodes), "buckets")
    traits = nodes.select("node", F.struct("node", "n_shingles", "sketch").alias("traits"))
    links = confirmed(spark, docs, nodes, star_pairs(members.join(traits, "node").select("bucket", "traits"), similarity), shingle_words, similarity)
    components = connected_components(spark, links)

    # A text can lie just below the threshold from every hub yet reach another member of a bucket.
    labelled = nodes.select("node", "n_shingles").join(components, "node", "left").select("node", "n_shingles", F.coalesce("component", "node").alias("component"))
    late = links_across(spark, docs, nodes, members.join(labelled, "node"), shingle_words, similarity)
    if not late.isEmpty():
        components = connected_components(spark, links.union(late))

    groups = nodes.select("node", "first_id").join(components, "node")
    least = groups.groupBy("component").agg(F.min("first_id").alias("least_id"))
    linked = groups.join(least, "component").select("node", "least_id")
    alone = nodes.join(linked, "node", "left_anti").select("node", F.col("first_id").alias("least_id"))
    found = signed.select("doc_id", "row_key", "n_shingles", "node").join(linked.union(alone), "node", "left")
    return found.select("doc_id", "row_key", "n_shingles", "node", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("least_id")).alias("component_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns as they were.

    The document with the smallest id stays (the smallest text hash among rows
    that repeat an id). Documents without words are no duplicates of each other
    and all stay.
    """
    groups = near_duplicate_groups(spark, docs, shingle_words, similarity)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    chosen = groups.filter("node is not null").groupBy(F.coalesce("component_id", "node").alias("group")).agg(F.min(rank).alias("first"))
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    kept = keyed.join(chosen.select(F.col("first.row_key").alias("_row_key")), "_row_key", "left_semi")
    wordless = keyed.filter(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return kept.dropDuplicates(["_row_key"]).unionByName(wordless).select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` over pairs of words, one row per document."""
    groups = near_duplicate_groups(spark, spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)
    return groups.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
