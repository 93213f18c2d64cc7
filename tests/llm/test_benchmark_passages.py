"""The search for benchmark passages against a plain alignment of every passage with every text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ticketlake.llm import decontamination
from ticketlake.llm.decontamination import EDIT_SHARE, PASSAGE, PassageIndex


def search(items, texts):
    found, index = {}, PassageIndex.build(items)
    for first, _, data, bounds in decontamination.chunks(pa.array(texts, pa.string())):
        found |= {(first + row, item): edits for (row, item), edits in index.search(*decontamination.folded(data, bounds)).items()}
    return found


def fewest_edits(passage, text):
    """Edits between the passage and the part of the text that is most like it."""
    row = np.zeros(len(text) + 1, dtype=int)
    letters = np.frombuffer(text.encode(), dtype=np.uint8)
    for i, letter in enumerate(passage.encode(), 1):
        step = np.concatenate([[i], np.minimum(row[:-1] + (letters != letter), row[1:] + 1)])
        row = np.minimum.accumulate(step - np.arange(len(step))) + np.arange(len(step))
    return int(row.min())


def brute_force(items, texts):
    found = {}
    for item, letters in items:
        size = min(len(letters), PASSAGE)
        for row, text in enumerate(texts):
            edits = min(fewest_edits(letters[i : i + size], text) for i in range(len(letters) - size + 1))
            if edits <= size // EDIT_SHARE:
                found[row, item] = edits
    return found


def words(draw, letters):
    text = ""
    while len(text) < letters:
        text += "".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 8))) + " "
    return text[:letters].strip() + "x" * (letters - len(text[:letters].strip()))


def edited(draw, text, edits):
    for _ in range(edits):
        at = draw.randrange(len(text))
        text = text[:at] + draw.choice(["", "q", text[at] + "z"]) + text[at + 1 :]
    return text


def test_quotes_are_found_wherever_they_start_in_an_item():
    item = words(random.Random(1), 400)
    quotes = [item[i : i + PASSAGE].strip() for i in range(400 - PASSAGE + 1)]
    texts = [f"{words(random.Random(i), 50)} {quote} {words(random.Random(-i), 70)}" for i, quote in enumerate(quotes)]
    whole = [i for i, quote in enumerate(quotes) if len(quote) == PASSAGE]
    found = search([(5, item)], texts)
    assert len(whole) > 200 and all(found[i, 5] == 0 for i in whole)


@pytest.mark.parametrize("seed", range(4))
def test_edited_quotes_as_by_brute_force(seed):
    draw = random.Random(seed)
    items = [(i, words(draw, size)) for i, size in enumerate((40, 47, 64, 95, 96, 97, 180, 230))]
    texts = []
    for _ in range(40):
        _, letters = draw.choice(items)
        start = draw.randrange(max(len(letters) - PASSAGE, 0) + 1)
        quote = edited(draw, letters[start : start + PASSAGE + draw.randrange(12)], draw.randrange(9))
        texts.append(" ".join(f"{words(draw, draw.randrange(3, 60))} {quote} {words(draw, draw.randrange(3, 60))}"[draw.choice([0, 0, 60]) :].split()))
    assert search(items, texts) == brute_force(items, texts)


def test_parts_of_a_text_are_searched_as_the_whole(monkeypatch):
    draw = random.Random(9)
    items = [(i, words(draw, 300)) for i in range(4)]
    texts = [" ".join(words(draw, 80) + " " + edited(draw, draw.choice(items)[1], 12) for _ in range(12)), "", None, "ab " * 5000]
    expected = search(items, texts)
    monkeypatch.setattr(decontamination, "PAIRS", 50)
    monkeypatch.setattr(decontamination, "ALIGNED", 7)
    assert expected and search(items, texts) == expected


def test_short_items_are_found_word_for_word_only():
    items = [(1, "Who wrote Emma?"), (2, "who wrote emma"), (3, "yes"), (4, ""), (5, "nine plus six")]
    texts = ["Who wrote Emma", "so: who  wrote EMMA, then?", "who wrote emmas", "he who wrote em ma", "xwho wrote emma", "yes", None, "Nine plus six", "nine plus six nine plus sixty"]
    assert search(items, texts) == {(0, 1): 0, (0, 2): 0, (1, 1): 0, (1, 2): 0, (7, 5): 0, (8, 5): 0}


def test_one_repeated_letter_ends_in_time():
    assert search([(1, "a" * 2000), (2, "b" * 200)], ["a" * 3000, "ab" * 100, "b" * 150]) == {(0, 1): 0, (2, 2): 0}
