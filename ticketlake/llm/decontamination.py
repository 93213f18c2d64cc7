"""Documents that contain benchmark passages, by q-gram filtering and banded alignment.

A passage is any ``PASSAGE`` letters in a row of a benchmark item, or the whole of a
shorter item. A region of a document holds a passage of m letters if at most k = m / 16
edits turn one into the other. By the q-gram lemma such a region shares at least
m + 1 - q (k + 1) of the passage's q-grams, all of them close to one diagonal of the
alignment matrix. So the search

1. keeps the places where a window of the document has enough q-grams of any item,
2. counts shared q-grams per item in overlapping bands of diagonals, for passages from each letter on,
3. aligns only passages that reach the bound, and only within the band.

None of the steps can lose a region. Case, punctuation and spacing are ignored. Items
under ``SHORTEST_ITEM`` letters are ordinary phrases, for which an edit makes another
phrase: they are found word for word only. Items of fewer than ``Q`` letters are single
words or numbers, which say nothing of where a text comes from, and match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.text_arrays import BASE, LOWER, chunks

Q = 8
PASSAGE = 96
EDIT_SHARE = 16
SHORTEST_ITEM = 40
#: Benchmark text sent to the tasks at a time.
BLOCK_BYTES = 4 << 20
#: Shared q-grams, and passages to align, that a task holds at a time.
PAIRS, ALIGNED = 1 << 21, 4096

#: Letters and digits as they count (A-Z lower-cased, all bytes above ASCII kept); everything else is a space.
_FOLDED = np.where(np.array([i >= 128 or chr(i).isalnum() for i in range(256)]), LOWER, np.uint8(32))


def folded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text as compared, with runs of spaces and punctuation as one space, and its new offsets."""
    data = _FOLDED[data]
    kept = np.ones(len(data), dtype=bool)
    kept[1:] = (data[1:] != 32) | (data[:-1] != 32)
    return data[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` (a power of two) bytes from each position on."""
    hashed, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < Q and len(hashed) > width:
        hashed = hashed[:-width] * np.uint64(BASE) + (hashed[width:] ^ (hashed[width:] >> np.uint64(29)))
        width *= 2
    return hashed * np.uint64(0xD6E8FEB86659FD93) if width == Q else np.zeros(0, dtype=np.uint64)


def aligned_edits(passage: np.ndarray, region: np.ndarray, band: int) -> np.ndarray:
    """The fewest edits between the passage and any part of the region that starts within ``band`` letters of its start.

    Many passages of one length are aligned at once if both arrays have a row for each.
    """
    # Step i holds the cells from i to i + width of the region; a part may start and end anywhere in the band.
    width, letters = band + 1, passage.shape[-1]
    row = np.zeros((*passage.shape[:-1], width), dtype=np.int64)
    steps = np.arange(width)
    padded = np.concatenate([region, np.zeros((*region.shape[:-1], letters + width), dtype=region.dtype)], axis=-1)
    for i in range(letters):
        change = row + (padded[..., i : i + width] != passage[..., i, None])
        change[..., :-1] = np.minimum(change[..., :-1], row[..., 1:] + 1)
        row = np.minimum.accumulate(change - steps, axis=-1) + steps
    return row.min(axis=-1)


def _pairs_of(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value wanted, where its equals begin in the sorted ``known``, and how many there are."""
    low = np.searchsorted(known, wanted)
    return low, np.searchsorted(known, wanted, side="right") - low


def _expanded(low: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)


@dataclass(frozen=True)
class Grams:
    """Sorted q-gram hashes with the item and offset of each, and a table that tells most other hashes apart at once."""

    hashes: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    shift: np.uint64
    known: np.ndarray

    @staticmethod
    def build(hashes: list[np.ndarray]) -> Grams:
        """``hashes`` has the q-grams of each item, in order."""
        all_of = np.concatenate([np.zeros(0, dtype=np.uint64), *hashes])
        order = np.argsort(all_of, kind="stable")
        sizes = np.array([len(h) for h in hashes], dtype=np.int64)
        item = np.repeat(np.arange(len(hashes)), sizes)
        offset = np.arange(len(all_of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # About 16 cells for each q-gram.
        bits = max(len(all_of).bit_length() + 4, 10)
        known = np.zeros(1 << bits, dtype=bool)
        known[all_of >> np.uint64(64 - bits)] = True
        return Grams(all_of[order], item[order], offset[order], np.uint64(64 - bits), known)

    def may_hold(self, grams: np.ndarray) -> np.ndarray:
        return self.known[grams >> self.shift]


@dataclass(frozen=True)
class PassageIndex:
    """The letters of some benchmark items and the places of their q-grams. Of short items, only the first q-gram is kept."""

    items: list[int]
    letters: list[np.ndarray]
    grams: Grams
    phrase_items: list[int]
    phrases: list[np.ndarray]
    phrase_grams: Grams

    @staticmethod
    def build(items: list[tuple[int, str]]) -> PassageIndex:
        long, short = [], []
        for item, text in items:
            raw = np.frombuffer(text.encode(), dtype=np.uint8)
            letters = np.frombuffer(folded(raw, np.array([0, len(raw)]))[0].tobytes().strip(), dtype=np.uint8)
            if len(letters) >= Q:
                (long if len(letters) >= SHORTEST_ITEM else short).append((item, letters))
        return PassageIndex(
            [i for i, _ in long], [p for _, p in long], Grams.build([gram_hashes(p) for _, p in long]),
            [i for i, _ in short], [p for _, p in short], Grams.build([gram_hashes(p[:Q]) for _, p in short]),
        )

    def search(self, data: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], int]:
        """(text, item) -> fewest edits of a passage found, over the folded texts."""
        found: dict[tuple[int, int], int] = {}
        grams = gram_hashes(data)
        if len(grams) and self.phrases:
            self._find_phrases(data, bounds, grams, found)
        if len(grams) and self.letters:
            self._find_passages(data, bounds, grams, found)
        return found

    def _find_phrases(self, data: np.ndarray, bounds: np.ndarray, grams: np.ndarray, found: dict[tuple[int, int], int]) -> None:
        border = np.zeros(len(data) + 1, dtype=bool)
        border[bounds] = True
        places = np.flatnonzero(self.phrase_grams.may_hold(grams))
        places = places[border[places] | (data[places - 1] == 32)]
        low, counts = _pairs_of(self.phrase_grams.hashes, grams[places])
        texts = np.searchsorted(bounds, places, side="right") - 1
        for place, text, first, count in zip(places.tolist(), texts.tolist(), low.tolist(), counts.tolist(), strict=True):
            for number in self.phrase_grams.item[first : first + count].tolist():
                phrase = self.phrases[number]
                end = place + len(phrase)
                if end <= bounds[text + 1] and (border[end] or data[end] == 32) and np.array_equal(data[place:end], phrase):
                    found[text, self.phrase_items[number]] = 0

    def _find_passages(self, data: np.ndarray, bounds: np.ndarray, grams: np.ndarray, found: dict[tuple[int, int], int]) -> None:
        sizes = np.minimum([len(p) for p in self.letters], PASSAGE)
        budgets = sizes // EDIT_SHARE
        needed = sizes + 1 - Q * (budgets + 1)
        hit = self.grams.may_hold(grams)
        # A region is no longer than its passage and budget, so some window of that length has all the shared q-grams.
        window = int((sizes + budgets).max())
        running = np.concatenate([[0], np.cumsum(hit, dtype=np.int64), np.full(window, hit.sum())])
        dense = np.flatnonzero(running[window : window + len(grams)] - running[: len(grams)] >= needed.min())
        if not len(dense):
            return
        near = np.zeros(len(grams) + window + 1, dtype=np.int64)
        np.add.at(near, dense, 1)
        np.add.at(near, np.minimum(dense + window, len(near) - 1), -1)
        places = np.flatnonzero(hit & (np.cumsum(near)[: len(grams)] > 0))
        low, counts = _pairs_of(self.grams.hashes, grams[places])
        places, low, counts = places[counts > 0], low[counts > 0], counts[counts > 0]

        # Parts of the text with a bounded number of pairs. They overlap by a window, so each region lies whole in one.
        total, first = np.cumsum(counts), 0
        while first < len(places):
            end = int(np.searchsorted(total, total[first] + PAIRS))
            end = max(end, int(np.searchsorted(places, places[first] + 2 * window)))
            part = slice(first, end)
            self._align(data, bounds, np.repeat(places[part], counts[part]), _expanded(low[part], counts[part]), (sizes, budgets, needed), found)
            first = end if end >= len(places) else int(np.searchsorted(places, places[end] - window))

    def _align(self, data: np.ndarray, bounds: np.ndarray, places: np.ndarray, entries: np.ndarray, limits: tuple[np.ndarray, ...], found: dict[tuple[int, int], int]) -> None:
        """Count the pairs of a place in the texts and a q-gram of an item by band, and align what reaches the bound."""
        sizes, budgets, needed = limits
        items, offsets = self.grams.item[entries], self.grams.offset[entries]
        texts = np.searchsorted(bounds, places, side="right") - 1
        longest = max(len(p) for p in self.letters)
        # Bands of 16 diagonals start every 8, so k + 1 <= 7 neighbouring diagonals always share one.
        span = (int(np.diff(bounds).max()) + longest) // 8 + 2
        band = (texts * len(self.items) + items) * span + (places - bounds[texts] - offsets + longest) // 8
        band, offsets, items = np.concatenate([band, band + 1]), np.tile(offsets, 2), np.tile(items, 2)
        order = np.lexsort((offsets, band))
        band, offsets, items = band[order], offsets[order], items[order]
        group = np.cumsum(np.concatenate([[0], band[1:] != band[:-1]]))
        # How many shared q-grams lie within one passage's length from each one on.
        position = group * (longest + PASSAGE) + offsets
        shared = np.searchsorted(position, position + sizes[items] - Q + 1) - np.arange(len(position))
        enough = np.flatnonzero(shared >= needed[items])
        if not len(enough):
            return
        for members in np.split(enough, np.flatnonzero(np.diff(group[enough])) + 1):
            number, key = int(items[members[0]]), int(band[members[0]])
            text, budget, size = key // span // len(self.items), int(budgets[number]), int(sizes[number])
            pair, letters = (text, self.items[number]), self.letters[number]
            if found.get(pair) == 0:
                continue
            # At most Q * budget letters of a passage come before its first shared q-gram.
            last = len(letters) - size
            change = np.zeros(last + 2, dtype=np.int64)
            np.add.at(change, np.clip(offsets[members] - Q * budget, 0, last), 1)
            np.add.at(change, np.minimum(offsets[members], last) + 1, -1)
            starts = np.flatnonzero(np.cumsum(change[:-1]) > 0)
            # The likeliest passage first: a word-for-word copy needs no other.
            likeliest = np.minimum(offsets[members[shared[members].argmax()]], last)
            diagonal = key % span * 8 - 8 - longest - budget
            for some in ([likeliest], *(starts[i : i + ALIGNED] for i in range(0, len(starts), ALIGNED))):
                begin, end = int(some[0]) + diagonal, int(some[-1]) + diagonal + size + 16 + 2 * budget
                inside = data[bounds[text] :][max(begin, 0) : max(min(end, int(bounds[text + 1] - bounds[text])), 0)]
                # The band may reach beyond the text. No folded text holds a zero, so the padding matches nothing.
                region = np.zeros(end - begin, dtype=data.dtype)
                region[max(-begin, 0) :][: len(inside)] = inside
                rows = np.asarray(some) - some[0]
                edits = int(aligned_edits(sliding_window_view(letters, size)[some], sliding_window_view(region, size + 16 + 2 * budget)[rows], 16 + 2 * budget).min())
                if edits <= budget:
                    found[pair] = min(edits, found.get(pair, edits))
                if edits == 0:
                    break


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about ``BLOCK_BYTES``, streamed so that none but the current one is held."""
    block, size = [], 0
    for row in benchmark.filter("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, item_id, edits) for every document and benchmark item with a passage in common; empty if there is none.

    Null texts and items without id or text match nothing. Rows that repeat a key are
    searched each on their own. The benchmark is searched for in blocks of bounded size.
    """
    kind = docs.schema[key].dataType.simpleString()
    result = None
    for items in benchmark_blocks(benchmark):
        index = docs.sparkSession.sparkContext.broadcast(PassageIndex.build(items))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, owners, edits = [], [], []
                for first, _, data, bounds in chunks(batch.column(text)):
                    for (row, item), number in index.value.search(*folded(data, bounds)).items():
                        rows.append(first + row)
                        owners.append(item)
                        edits.append(number)
                yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(rows, pa.int64())), pa.array(owners, pa.int64()), pa.array(edits, pa.int64())], names=[key, "item_id", "edits"])

        part = docs.select(key, text).mapInArrow(search, f"`{key}` {kind}, item_id long, edits long")
        result = part if result is None else result.union(part)
    if result is None:
        return docs.select(key, F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("long").alias("edits")).limit(0)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark passage, all columns as they were."""
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    found = find_passages(keyed, benchmark, "_row_key").select("_row_key").distinct()
    return keyed.join(found, "_row_key", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` that holds a passage of ``benchmark``: doc_id, item_id and the fewest edits."""
    return find_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
