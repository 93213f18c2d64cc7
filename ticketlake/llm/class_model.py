"""A class-based bigram language model over the corpus, and the texts' probabilities under it.

The probability of a word is that of its class after the class of the word before it, times
that of the word within its class. Classes come from exchange clustering, in two steps:

1. Items move to the class that makes the corpus most probable, over and over. Items are the
   ``FREQUENT`` most frequent words, and groups of all other words that end in the same letters.
2. Every other word of the corpus then moves to its own best class, from counts of the classes
   that its occurrences follow. This runs as a job over the whole vocabulary.

As the word before, a word counts by the class of its item, which any task can tell from the
word alone; so does a word that was never seen. Word and class counts cover every text learned
from. What a task holds is bounded: the bigram counts of items, and the counts and classes of
the ``HEAD`` most frequent words. Rarer words are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.labelled import fold
from ticketlake.session import materialize

FREQUENT, ENDINGS = 1000, 500
ITEMS = FREQUENT + ENDINGS + 1
#: The item and the vocabulary entry of the end of a text. No word contains a line feed.
END, END_WORD = ITEMS - 1, b"\n"
HEAD = 200_000
CLASSES = 48
SWEEPS = 8
#: Distinct words a task collects before it passes their counts on.
FLUSH = 500_000
#: Words a task scores at a time.
SCORED = 200_000
#: How many occurrences the habits of a word's ending count for when its class is chosen.
HABIT = 2.0


class ItemOf(dict):
    """The item of a word: known for frequent words, from its last letters for all others."""

    def __missing__(self, word: bytes) -> int:
        return FREQUENT + crc32(word[-3:]) % ENDINGS


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def words_of(column: pa.Array) -> Iterator[list[bytes]]:
    """The words of each text, A-Z lower-cased. bytes.split() cuts at space, tab, LF, VT, FF and CR, and at nothing else."""
    for text in column.cast(pa.large_binary()):
        yield (text.as_py() or b"").lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts (one string column), with the end of each text as a word."""
    name = texts.columns[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            seen[END_WORD] += batch.num_rows
            for words in words_of(batch.column(name)):
                seen.update(words)
                if len(seen) > FLUSH:
                    yield pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.binary()), "n": pa.array(seen.values(), pa.int64())})
                    seen.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.binary()), "n": pa.array(seen.values(), pa.int64())})

    return texts.mapInArrow(count, "word binary, n long").filter("n > 0").groupBy("word").agg(F.sum("n").alias("n"))


def item_bigrams(texts: DataFrame, item_of: dict[bytes, int]) -> DataFrame:
    """(pair, n): how often item ``pair // ITEMS`` comes before item ``pair % ITEMS``. Texts begin after an end."""
    name = texts.columns[0]
    sent = texts.sparkSession.sparkContext.broadcast(item_of)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, total = ItemOf(sent.value), np.zeros(ITEMS * ITEMS, dtype=np.int64)
        for batch in batches:
            waiting: list[int] = [END]
            for words in words_of(batch.column(name)):
                waiting.extend(map(item.__getitem__, words))
                waiting.append(END)
                if len(waiting) > FLUSH:
                    total += _pairs(waiting)
                    waiting = [END]
            total += _pairs(waiting)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs), "n": pa.array(total[pairs])})

    return texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _pairs(items: list[int]) -> np.ndarray:
    sequence = np.array(items, dtype=np.int64)
    return np.bincount(sequence[:-1] * ITEMS + sequence[1:], minlength=ITEMS * ITEMS)


def _weight(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each item, by exchange clustering of a bigram count matrix. The last item (the end) has the last class to itself."""
    items = len(bigrams)
    order = np.argsort(-bigrams.sum(axis=0)[:-1], kind="stable")
    owner = np.empty(items, dtype=np.int64)
    owner[order], owner[-1] = np.arange(items - 1) % (classes - 1), classes - 1
    member = np.eye(classes)[owner]
    after, before = bigrams @ member, bigrams.T @ member
    table = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for item in order:
            old, own = owner[item], bigrams[item, item]
            row, column = after[item].copy(), before[item].copy()
            row[old] -= own
            column[old] -= own
            table[old] -= row
            table[:, old] -= column
            table[old, old] -= own
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            known = _weight(table)
            by_row, by_column = _weight(table + row) - known, _weight(table + column[:, None]) - known
            gain = by_row.sum(axis=1) - np.diag(by_row) + by_column.sum(axis=0) - np.diag(by_column)
            gain += _weight(np.diag(table) + row + column + own) - np.diag(known)
            gain -= _weight(rows + row.sum() + own) - _weight(rows) + _weight(columns + column.sum() + own) - _weight(columns)
            new = int(gain[:-1].argmax())
            table[new] += row
            table[:, new] += column
            table[new, new] += own
            if new != old:
                moved += 1
                owner[item] = new
                for kept, changes in ((after, bigrams[:, item]), (before, bigrams[item])):
                    kept[:, old] -= changes
                    kept[:, new] += changes
        if not moved:
            break
    return owner


def _item_classes(item_of: dict[bytes, int], owner: np.ndarray, words: Iterable[bytes]) -> np.ndarray:
    return owner[np.fromiter(map(ItemOf(item_of).__getitem__, words), dtype=np.int64)]


def word_contexts(texts: DataFrame, item_of: dict[bytes, int], owner: np.ndarray) -> DataFrame:
    """(word, before, n): how often each word follows each class."""
    name = texts.columns[0]
    sent = texts.sparkSession.sparkContext.broadcast((item_of, owner))

    def counted(number: Numbers, waiting: list[int]) -> pa.RecordBatch:
        sequence = np.array(waiting, dtype=np.int64)
        pairs, n = np.unique(sequence[1:] * CLASSES + _item_classes(*sent.value, number)[sequence[:-1]], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(number, pa.binary()).take(pa.array(pairs // CLASSES)), pa.array(pairs % CLASSES), pa.array(n)], names=["word", "before", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = Numbers()
        waiting = [number[END_WORD]]
        for batch in batches:
            for words in words_of(batch.column(name)):
                waiting.extend(map(number.__getitem__, words))
                waiting.append(0)
                if len(waiting) > 2 * FLUSH:
                    yield counted(number, waiting)
                    number = Numbers()
                    waiting = [number[END_WORD]]
        yield counted(number, waiting)

    return texts.mapInArrow(count, "word binary, before long, n long").groupBy("word", "before").agg(F.sum("n").alias("n"))


def _whole_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of rows sorted by word, cut between words, with the first row of each word."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.concat_batches([held, batch]) if held else batch
        firsts = _first_rows(rows)
        held = rows.slice(firsts[-1])
        if len(firsts) > 1:
            yield rows.slice(0, firsts[-1]), firsts[:-1]
    if held:
        yield held, _first_rows(held)


def _first_rows(rows: pa.RecordBatch) -> np.ndarray:
    words = rows.column("word")
    changes = pc.not_equal(words.slice(1), words.slice(0, len(words) - 1)).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(changes) + 1])


def word_classes(contexts: DataFrame, item_of: dict[bytes, int], owner: np.ndarray, bigrams: np.ndarray) -> DataFrame:
    """(word, n, class, contexts): each word's count and best class. The items' own words keep the class of their item."""
    member = np.eye(CLASSES)[owner]
    habits = bigrams.T @ member
    table = habits.T @ member + 0.5
    # Words gain by a class as often as it follows the classes before them, beyond its size. No word joins the end.
    gain = np.log(table / table.sum(axis=0))[:, :-1]
    habits = HABIT * (habits + 1 / CLASSES) / (habits.sum(axis=1, keepdims=True) + 1)
    sent = contexts.sparkSession.sparkContext.broadcast((item_of, owner, gain, habits))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, classes, gains, usual = sent.value
        for batch, firsts in _whole_words(batches):
            word = batch.column("word").take(pa.array(firsts))
            words, ends = word.to_pylist(), np.append(firsts, batch.num_rows)
            items = np.fromiter(map(ItemOf(known).__getitem__, words), dtype=np.int64, count=len(words))
            counts = np.zeros((len(words), CLASSES))
            counts[np.repeat(np.arange(len(words)), np.diff(ends)), batch.column("before").to_numpy()] = batch.column("n").to_numpy()
            best = np.where((items < FREQUENT) | (items == END), classes[items], ((counts + usual[items]) @ gains).argmax(axis=1))
            pairs = pa.StructArray.from_arrays([batch.column("before"), batch.column("n")], names=["before", "n"])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)
            yield pa.RecordBatch.from_arrays([word, pa.array(counts.sum(axis=1).astype(np.int64)), pa.array(best), lists], names=["word", "n", "class", "contexts"])

    # Sorted, a word's rows (one for each class at most) come together without a list of them being shuffled.
    contexts = contexts.repartition("word").sortWithinPartitions("word")
    return contexts.mapInArrow(choose, "word binary, n long, class long, contexts array<struct<before:long,n:long>>")


@dataclass(frozen=True)
class ClassModel:
    """Log10 probabilities: ``steps[a, b]`` of a word of class b after class a, less the log10 size of b.

    ``head`` has count * ``CLASSES`` + class for each of the most frequent words.
    """

    item_of: dict[bytes, int]
    owner: np.ndarray
    steps: np.ndarray
    head: dict[bytes, int]
    discount: float
    tokens: int
    types: int


def fit(spark: SparkSession, texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of a text column, and the words outside its head as (word, n, class)."""
    counts = materialize(spark, word_counts(texts), "vocabulary")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    most = [bytes(r.word) for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT + 1).collect()]
    item_of = {word: i for i, word in enumerate([w for w in most if w != END_WORD][:FREQUENT])} | {END_WORD: END}
    found = item_bigrams(texts, item_of).toArrow()
    bigrams = np.zeros(ITEMS * ITEMS)
    bigrams[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    bigrams = bigrams.reshape(ITEMS, ITEMS)
    owner = exchange(bigrams)

    words = materialize(spark, word_classes(word_contexts(texts, item_of, owner), item_of, owner, bigrams), "word_classes")
    table = np.zeros((CLASSES, CLASSES))
    for row in words.select("class", F.explode("contexts").alias("c")).groupBy("c.before", "class").agg(F.sum("c.n").alias("n")).collect():
        table[row["before"], row["class"]] = row["n"]
    chance = (table + 0.5) / (table.sum(axis=1, keepdims=True) + 0.5 * CLASSES)
    steps = np.log10(chance) - np.log10(np.maximum(table.sum(axis=0), 1))
    # Absolute discounting: what seen words give up goes to as many unseen words in each class.
    discount = (total[2] + 1) / (total[2] + 2 * total[3] + 2)

    words = words.select("word", "n", "class")
    ranked = words.orderBy(F.desc("n"), "word").limit(HEAD).toArrow()
    head = dict(zip(ranked.column("word").to_pylist(), (ranked.column("n").to_numpy() * CLASSES + ranked.column("class").to_numpy()).tolist(), strict=True))
    # Ties at the head's end are cut by word order, so the rest is told by the same order.
    rest = words.limit(0)
    if len(ranked) == HEAD:
        word, n = ranked.column("word")[-1].as_py(), ranked.column("n")[-1].as_py()
        rest = words.filter((F.col("n") < n) | ((F.col("n") == n) & (F.col("word") > F.lit(word))))
    return ClassModel(item_of, owner, steps, head, discount, total[0], total[1]), rest


_OTHERS = pa.struct([("word", pa.binary()), ("before", pa.int64()), ("times", pa.int64()), ("unseen", pa.float64())])


def _scores(model: ClassModel, texts: list[list[bytes]]) -> dict[str, pa.Array]:
    """Sums over the head's words of each text (with its end), and the other words for a join.

    Of those, ``unseen`` is the step to the class that the word has if it was never seen.
    """
    number = Numbers()
    words = np.fromiter((number[w] for text in texts for w in text), dtype=np.int64)
    lengths = np.array([len(text) for text in texts])
    first, text = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(texts)), lengths)
    context = _item_classes(model.item_of, model.owner, number)
    entry = np.fromiter((model.head.get(w, -1) for w in number), dtype=np.int64, count=len(number))
    # Each text ends with an end, so the one before it is that of the text before.
    before = np.concatenate([model.owner[-1:], context[words[:-1]]])
    step = model.steps[before, np.where(entry < 0, context, entry % CLASSES)[words]]
    seen, known = np.maximum(entry // CLASSES, 1)[words], entry[words] >= 0
    pairs, times = np.unique((text[~known] * len(number) + words[~known]) * CLASSES + before[~known], return_counts=True)
    word, previous = pairs // CLASSES % len(number), pairs % CLASSES
    others = pa.StructArray.from_arrays([pa.array(number, pa.binary()).take(pa.array(word)), pa.array(previous), pa.array(times), pa.array(model.steps[previous, context[word]])], fields=list(_OTHERS))
    ends = np.searchsorted(pairs // CLASSES // len(number), np.arange(len(texts) + 1))
    return {
        "n_tokens": pa.array(lengths),
        "n_known": pa.array(np.add.reduceat(known.astype(np.int64), first)),
        "base_score": pa.array(np.add.reduceat(np.where(known, np.log10(seen + 1), 0), first) - lengths * np.log10(model.tokens + model.types + 1)),
        "score": pa.array(np.add.reduceat(np.where(known, step + np.log10(seen - model.discount), 0), first)),
        "others": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others),
    }


def score_texts(spark: SparkSession, docs: DataFrame, model: ClassModel, rest: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus n_tokens, n_known, base_score (add-one unigrams) and score (the class model), in log10.

    Null and empty texts have one token, their end. Columns of ``docs`` with the name of an added one are replaced.
    """
    more = {"n_known": "more_known", "base_score": "more_base", "score": "more_score"}
    # As one struct, the document's own columns cannot clash with those added here.
    document = F.struct(*(c for c in docs.columns if c not in (text, "n_tokens", *more))).alias("document")
    sent = spark.sparkContext.broadcast(model)
    fields = "task long, row long, n_tokens long, n_known long, base_score double, score double, others array<struct<word:binary,before:long,times:long,unseen:double>>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, row = TaskContext.get().partitionId(), 0
        for batch in batches:
            first, waiting, size = 0, [], 0
            for words in words_of(batch.column("text")):
                waiting.append([*words, END_WORD])
                size += len(words) + 1
                if size >= SCORED or first + len(waiting) == batch.num_rows:
                    scores = _scores(sent.value, waiting)
                    numbers = np.arange(row, row + len(waiting))
                    yield pa.RecordBatch.from_arrays([batch.column("document").slice(first, len(waiting)), pa.array(np.full(len(waiting), task)), pa.array(numbers), *scores.values()], names=["document", "task", "row", *scores])
                    row, first, waiting, size = row + len(waiting), first + len(waiting), [], 0

    rows = docs.select(document, F.col(text).alias("text"))
    scored = materialize(spark, rows.mapInArrow(read, f"document {rows.dtypes[0][1]}, {fields}"), "scored")
    looked_up = scored.select("task", "row", F.explode("others").alias("other")).select("task", "row", "other.*").join(rest, "word", "left")
    times = F.col("times")
    step = F.coalesce(F.get(F.lit(model.steps.ravel()), (F.col("before") * CLASSES + F.col("class")).cast("int")), "unseen")
    sums = looked_up.groupBy("task", "row").agg(
        F.sum(F.when(F.col("n").isNotNull(), times).otherwise(0)).alias("more_known"),
        F.sum(times * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_base"),
        F.sum(times * (step + F.log10(F.coalesce(F.col("n") - model.discount, F.lit(model.discount))))).alias("more_score"),
    )
    joined = scored.drop("others").join(sums, ["task", "row"], "left")
    return joined.select("document.*", "n_tokens", *((F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in more.items()))


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model that learned from six of seven folds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    model, rest = fit(spark, docs.filter(~held_out).select("text"))
    scored = score_texts(spark, docs, model, rest)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
