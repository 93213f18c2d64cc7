"""Fill-in-the-middle training texts: a text cut in three, with the middle moved to the end.

A text is a row of units: runs of A-Z and a-z, and single other characters. Two cuts
between units, drawn from the document's id, give prefix, middle and suffix, which are
written in one of these forms:

    psm     <P>prefix<S>suffix<M>middle
    spm     <S>suffix<P>prefix<M>middle
    plain   the text as it is

Batches are handled as Arrow arrays: units become list arrays, which are flattened with the
text each belongs to, dealt out by their place, and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.llm.text_arrays import chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A byte that UTF-8 never uses, put after each unit to split at.
UNIT_END = b"\xff"
DRAWS = 4
ADDED = T.StructType().add("n_units", "long").add("form", "string").add("prefix_chars", "long").add("middle_chars", "long").add("filled", "string")


def draws(key: str, seed: int) -> Column:
    """Four numbers below 2**32 that depend on the seed and the document's id only. A null id counts as the empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(DRAWS)))


def unit_lists(texts: pa.Array) -> pa.Array:
    """The units of each text as a list, followed by one empty piece."""
    marked = pc.replace_substring_regex(texts, pattern="([A-Za-z]+|[^A-Za-z])", replacement=b"\\1" + UNIT_END)
    return pc.split_pattern(marked.cast(pa.large_binary()), pattern=UNIT_END)


def parts(units: pa.Array, first_cut: np.ndarray, second_cut: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, cut before the units of these numbers."""
    lengths = pc.list_value_length(units).to_numpy(zero_copy_only=False)
    parents = pc.list_parent_indices(units).to_numpy(zero_copy_only=False)
    places = np.arange(len(parents)) - (np.cumsum(lengths) - lengths)[parents]
    role = (places >= first_cut[parents]).astype(np.int8) + (places >= second_cut[parents])
    flat = pc.list_flatten(units)
    joined = []
    for number, count in enumerate((first_cut, second_cut - first_cut, lengths - second_cut)):
        offsets = pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32())
        joined.append(pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(flat, pa.array(role == number))), pa.scalar(b"", pa.large_binary())))
    return joined


def rearranged(texts: pa.Array, numbers: np.ndarray, plain_percent: int, spm_percent: int) -> list[pa.Array]:
    """The columns of ``ADDED`` for some texts and their draws (one row of ``DRAWS`` a text)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    units = unit_lists(texts)
    n_units = pc.list_value_length(units).to_numpy(zero_copy_only=False).astype(np.int64) - 1
    cuts = np.sort(numbers[:, :2] % (n_units + 1)[:, None], axis=1)
    prefix, middle, suffix = (part.cast(pa.large_string()) for part in parts(units, cuts[:, 0], cuts[:, 1]))

    marked = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}").to_numpy(zero_copy_only=False)
    plain = pa.array((n_units == 0) | marked | (numbers[:, 2] % 100 >= 100 - plain_percent))
    spm = pa.array(numbers[:, 3] % 100 < spm_percent)
    tags = [pa.scalar(tag, pa.large_string()) for tag in (PREFIX, SUFFIX, MIDDLE, "")]
    suffix_last = pc.binary_join_element_wise(tags[0], prefix, tags[1], suffix, tags[2], middle, tags[3])
    suffix_first = pc.binary_join_element_wise(tags[1], suffix, tags[0], prefix, tags[2], middle, tags[3])
    lengths = [pc.if_else(plain, None, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
    form = pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm"))
    return [pa.array(n_units), form, *lengths, pc.if_else(plain, texts, pc.if_else(spm, suffix_first, suffix_last)).cast(pa.string())]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", plain_percent: int = 10, spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """``docs`` with the rearranged text as ``filled``, its ``form``, and the sizes n_units, prefix_chars and middle_chars.

    ``plain_percent`` of the texts stay as they are, and ``spm_percent`` of the rest put the suffix first. So do
    texts that are null or empty (``filled`` is then empty) or contain one of the marks. ``prefix_chars`` and ``middle_chars`` are
    null for plain texts. Rows with equal ids are cut by the same draws. Columns of ``docs`` with the name of an added one are replaced.
    """
    kept = [c for c in docs.columns if c not in ADDED.names]
    schema = T.StructType([docs.schema[c] for c in kept] + ADDED.fields)
    # Columns go by number on their way, so that none can clash with the text and its draws.
    rows = docs.select(F.col(text).cast("string"), draws(key, seed), *kept).toDF("text", "draws", *map(str, range(len(kept))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = pc.list_flatten(batch.column(1)).to_numpy(zero_copy_only=False).reshape(-1, DRAWS)
            for first, end, _, _ in chunks(batch.column(0)):
                some = batch.slice(first, end - first)
                added = rearranged(some.column(0), numbers[first:end], plain_percent, spm_percent)
                yield pa.RecordBatch.from_arrays([*some.columns[2:], *added], names=schema.names)

    return rows.mapInArrow(run, schema)


def restored(filled: str, form: str) -> Column:
    """The text that ``fill_in_middle`` was given, from its result alone."""
    pieces = F.split(filled, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(F.col(form) == "psm", F.concat(pieces[1], pieces[3], pieces[2]))
        .when(F.col(form) == "spm", F.concat(pieces[2], pieces[3], pieces[1]))
        .otherwise(F.col(filled))
    )


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged: sizes, form, and digests of the result and of the text restored from it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    filled = fill_in_middle(docs)
    return filled.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("filled", 256).alias("output_sha256"),
        F.sha2(restored("filled", "form"), 256).alias("restored_sha256"),
    )
