"""Bounded samples of labelled documents, shared by the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold 0 .. folds-1 of a document, from the CRC-32 of its id as text. A null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, sizes: tuple[int, int], longest: int) -> list[tuple[bytes, int]]:
    """Up to ``sizes`` texts labelled 0 and 1 as UTF-8 bytes, in a fixed pseudo-random order of their ids.

    Texts of more than ``longest`` characters are left to scoring, which bounds
    what the model is fitted on. Ids that carry both labels are not used.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other")).filter("label = other")
    order = F.xxhash64("doc_id")
    chosen = None
    for value in (0, 1):
        some = known.filter(F.col("label") == value).orderBy(order, "doc_id").limit(sizes[value]).select("doc_id", "label")
        chosen = some if chosen is None else chosen.union(some)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter(F.length("text") <= longest)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("text").cast("binary").alias("text"), "label").collect()
    return [(bytes(r.text), r.label) for r in sorted(rows, key=lambda r: (r.doc_id, bytes(r.text)))]
