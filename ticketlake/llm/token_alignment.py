"""Which tokens of one tokenizer cover which tokens of another, over a corpus.

Both tokenizers cut the bytes of the same text. The places where a token of each ends are
found by a table from end to token number for either side and the intersection of their
entries. These places cut both token lists into groups that cover the same bytes, and within a group
tokens that share a byte are linked. Counts of linked ids over the whole corpus show
which ids stand for each other, as needed to carry embeddings or distributions over to another vocabulary.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.llm.text_arrays import chunks
from ticketlake.session import materialize

#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters from which the fast encoder, which recurses over long white space, leaves a text to the general one.
LONG_TEXT = 50_000
#: Words whose ids a Python worker keeps.
KEPT_WORDS = 300_000
#: Text aligned at a time; tables of its ends then fit in a processor's cache.
SLICE_BYTES = 1 << 17
#: Id pairs (some 40 bytes each) up to which their counts are sent to every task; beyond that they are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000
PAIR = T.StructType().add("left", "integer").add("right", "integer").add("times", "integer")
ALIGNMENT = T.StructType().add("n_left", "long").add("n_right", "long").add("n_groups", "long").add("n_links", "long").add("groups", "string").add("pairs", T.ArrayType(PAIR))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's encoding of a text, and the bytes of each id."""

    encode: Callable[[str], list[int]]
    pieces: list[bytes]


def byte_level_vocabulary(content: bytes) -> Vocabulary:
    """A byte-level BPE from its JSON file. Special tokens in a text are ordinary text."""
    import tiktoken
    from tokenizers import Tokenizer

    settings = json.loads(content)
    # Bytes that print stand for themselves, the others for the characters from 256 on.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(byte): byte for byte in printed} | {chr(256 + i): byte for i, byte in enumerate(sorted({*range(256)} - {*printed}))}
    special = {token["content"] for token in settings["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): number for token, number in settings["model"]["vocab"].items() if token not in special}
    pieces = [b""] * (max(ranks.values(), default=0) + 1)
    for piece, number in ranks.items():
        pieces[number] = piece

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in settings["model"]["merges"]]
    splitter = settings["pre_tokenizer"]
    usual = splitter["type"] == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"] and settings["normalizer"] is None
    if usual and [settings["model"]["vocab"][token] for token in merged] == list(range(256, 256 + len(merged))):
        # Ids in the order of merges can serve as ranks, for which there is a much faster encoder.
        fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        return Vocabulary(lambda text: fast.encode_ordinary(text) if len(text) < LONG_TEXT else encode(text), pieces)
    return Vocabulary(encode, pieces)


class KnownWords(dict[str, list[int]]):
    """The ids of short words seen before; long ones are encoded each time."""

    def __init__(self, encode_all: Callable[[list[str]], list[list[int]]]) -> None:
        super().__init__()
        self.encode_all = encode_all

    def __missing__(self, word: str) -> list[int]:
        return self.encode_all([word])[0]

    def ids(self, words: list[str]) -> list[int]:
        """The ids of these words in a row. New ones are encoded together, which takes a third of the time."""
        if len(self) > KEPT_WORDS:
            self.clear()
        new = [word for word in {*words} if word not in self and len(word) <= 50]
        if new:
            self.update(zip(new, self.encode_all(new), strict=True))
        return list(chain.from_iterable(map(self.__getitem__, words)))


def piece_vocabulary(content: bytes) -> Vocabulary:
    """A sentence-piece model, which puts a space before the text by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    words = KnownWords(lambda some: model.encode(some, num_threads=1))
    # If no piece has a space after another character, none reaches over the space between two words, and each
    # word has the same pieces by itself, where the model puts that space before it.
    separate = not any("▁" in name.lstrip("▁") for name in names)

    def encode(text: str) -> list[int]:
        if separate and "  " not in text and "▁" not in text and text.strip(" ") == text:
            return words.ids(text.split(" "))
        return model.encode(text)

    return Vocabulary(encode, [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)])


@lru_cache(maxsize=2)
def vocabularies(left: bytes, right: bytes) -> tuple[Vocabulary, Vocabulary]:
    """Both tokenizers, built once per Python worker."""
    return byte_level_vocabulary(left), piece_vocabulary(right)


def numbers_by_end(sizes: np.ndarray) -> np.ndarray:
    """For each offset the number, from 1, of the token that ends there; 0 where none does."""
    ends = np.cumsum(sizes)
    numbers = np.zeros(ends[-1] + 1 if len(ends) else 1, dtype=np.int64)
    numbers[ends] = np.arange(1, len(ends) + 1)
    return numbers


class Aligner:
    """Aligns the tokens of two vocabularies."""

    def __init__(self, left: Vocabulary, right: Vocabulary) -> None:
        self.left, self.right = left, right
        self.left_names, self.right_names = (pa.array(map(str, range(len(side.pieces))), pa.large_string()) for side in (left, right))
        self.left_sizes, self.right_sizes = (np.array([len(piece) for piece in side.pieces], dtype=np.int64) for side in (left, right))
        self.links = lru_cache(maxsize=1 << 17)(self.links_within)

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Both token lists of a text; empty if one of them does not give back a space and the text."""
        if not text:
            return [], []
        left, right, spaced = self.left.encode(" " + text), self.right.encode(text), b" " + text.encode()
        same = b"".join(map(self.left.pieces.__getitem__, left)) == spaced == b"".join(map(self.right.pieces.__getitem__, right))
        return (left, right) if same else ([], [])

    def links_within(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[str, tuple[int, ...], tuple[int, ...]]:
        """A group as text, and the left and right id of each of its links."""
        ends = [list(accumulate(sizes[list(ids)].tolist())) for sizes, ids in ((self.left_sizes, left), (self.right_sizes, right))]
        # Between two neighbouring ends of any token lies one token of each side, and each linked pair shares one such stretch.
        marks = sorted({*ends[0], *ends[1]})
        owners = [np.searchsorted(side, marks) for side in ends]
        text = ",".join(map(str, left)) + "|" + ",".join(map(str, right))
        return text, tuple(left[i] for i in owners[0]), tuple(right[i] for i in owners[1])

    def align(self, texts: list[str | None]) -> pa.Array:
        """The alignment of each text, as a struct."""
        lists = [self.tokens(text) for text in texts]
        n_left, n_right = (np.array([len(pair[side]) for pair in lists], dtype=np.int64) for side in (0, 1))
        left_ids, right_ids = (list(chain.from_iterable(pair[side] for pair in lists)) for side in (0, 1))
        left, right = np.array(left_ids, dtype=np.int64), np.array(right_ids, dtype=np.int64)

        # Offsets run on over all texts; both sides end together at the end of each.
        left_at, right_at = numbers_by_end(self.left_sizes[left]), numbers_by_end(self.right_sizes[right])
        shared = np.flatnonzero((left_at > 0) & (right_at > 0))
        left_cuts, right_cuts = (np.concatenate([[0], at[shared]]) for at in (left_at, right_at))
        borders = np.searchsorted(left_cuts, np.concatenate([[0], np.cumsum(n_left)]))
        owner = np.repeat(np.arange(len(texts)), np.diff(borders))

        # Most groups are one token of each side, which is also their only link.
        single = (np.diff(left_cuts) == 1) & (np.diff(right_cuts) == 1)
        lone_left, lone_right = left[left_cuts[:-1][single]], right[right_cuts[:-1][single]]
        larger = np.flatnonzero(~single)
        slices = zip(left_cuts[larger].tolist(), left_cuts[larger + 1].tolist(), right_cuts[larger].tolist(), right_cuts[larger + 1].tolist(), strict=True)
        expanded = [self.links(tuple(left_ids[a:b]), tuple(right_ids[c:d])) for a, b, c, d in slices]
        lefts = np.concatenate([lone_left, np.fromiter(chain.from_iterable(x[1] for x in expanded), np.int64)])
        rights = np.concatenate([lone_right, np.fromiter(chain.from_iterable(x[2] for x in expanded), np.int64)])
        owners = np.concatenate([owner[single], np.repeat(owner[larger], np.array([len(x[1]) for x in expanded], dtype=np.int64))])

        names = pc.binary_join_element_wise(self.left_names.take(pa.array(lone_left)), self.right_names.take(pa.array(lone_right)), pa.scalar("|", pa.large_string()))
        all_names = pc.take(pa.concat_arrays([names, pa.array([x[0] for x in expanded], pa.large_string())]), pa.array(np.argsort(np.concatenate([np.flatnonzero(single), larger]))))
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(borders, pa.int32()), all_names), pa.scalar(";", pa.large_string()))

        widths = len(self.left_sizes), len(self.right_sizes)
        codes, times = np.unique((owners * widths[0] + lefts) * widths[1] + rights, return_counts=True)
        pairs = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (codes // widths[1] % widths[0], codes % widths[1], times)], names=PAIR.names)
        offsets = np.searchsorted(codes, np.arange(len(texts) + 1) * widths[0] * widths[1])
        columns = [pa.array(n_left), pa.array(n_right), pa.array(np.diff(borders)), pa.array(np.bincount(owners, minlength=len(texts))), groups.cast(pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)]
        return pa.StructArray.from_arrays(columns, names=ALIGNMENT.names)


def align_tokens(docs: DataFrame, left: bytes, right: bytes, text: str = "text") -> DataFrame:
    """``docs`` with a column ``alignment``; a column of that name is replaced.

    ``left`` is the content of a byte-level BPE's JSON file, ``right`` that of a sentence-piece model. ``groups`` lists
    the ids of each group as ``a1,a2|b1;a3|b2``, and ``pairs`` the linked ids with the number of their links in the text.
    Texts that are null or empty, or that a tokenizer does not give back exactly, have no tokens.
    """
    kept = [c for c in docs.columns if c != "alignment"]
    schema = T.StructType([docs.schema[c] for c in kept]).add("alignment", ALIGNMENT)
    # A few MB, whatever the corpus.
    files = docs.sparkSession.sparkContext.broadcast((left, right))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*vocabularies(*files.value))
        for batch in batches:
            for first, end, _, _ in chunks(batch.column(0), SLICE_BYTES):
                some = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*some.columns[1:], aligner.align(some.column(0).to_pylist())], names=schema.names)

    return docs.select(text, *kept).toDF("text", *map(str, range(len(kept)))).mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(left, right, count, is_best): links of each id pair over ``aligned``, and whether no other pair of the right id has more."""
    pairs = aligned.select(F.explode("alignment.pairs").alias("pair")).groupBy("pair.left", "pair.right").agg(F.sum("pair.times").alias("count"))
    return pairs.join(pairs.groupBy("right").agg(F.max("count").alias("most")), "right").select("left", "right", "count", (F.col("count") == F.col("most")).alias("is_best"))


def document_token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token groups and links of every document, and how common its links are in all documents.

    ``tokenizers`` is the folder of the two tokenizer files, ``TOKENIZER_DIR`` by default.
    """
    contents = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    digest = F.when(F.col("alignment.n_groups") > 0, F.sha2("alignment.groups", 256)).otherwise("")
    aligned = align_tokens(docs, *contents).select("doc_id", F.monotonically_increasing_id().alias("row"), F.col("alignment").dropFields("groups").alias("alignment"), digest.alias("groups_sha256"))
    aligned = materialize(spark, aligned, "alignments")
    counts = materialize(spark, pair_counts(aligned), "pairs")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)

    links = aligned.select("row", F.inline("alignment.pairs")).join(counts, ["left", "right"])
    sums = links.groupBy("row").agg(F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return aligned.join(sums, "row", "left").select(
        "doc_id",
        F.col("alignment.n_left").alias("n_a"),
        F.col("alignment.n_right").alias("n_b"),
        "alignment.n_groups",
        "alignment.n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
