"""The class-based language model against plain counts over small corpora."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ticketlake.llm import class_model
from ticketlake.llm.class_model import CLASSES, END_WORD

# A made-up language: a name follows "the" or "a", a deed follows a name, and both have very many rare words.
# Names and deeds end alike, and more than half of them are not among the most frequent words.
NAMES, DEEDS = [f"n{i}" for i in range(1100)], [f"d{i}" for i in range(1100)]


def corpus(seed, texts):
    draw = random.Random(seed)
    return [" ".join(f"{draw.choice(['the', 'a'])} {draw.choice(NAMES)} {draw.choice(DEEDS)}" for _ in range(30)) for _ in range(texts)]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_contexts_count_each_word_after_each_class(spark):
    texts = [*corpus(1, 5), None, "", "\t the\n"]
    item_of, owner = {b"the": 0, END_WORD: class_model.END}, np.arange(class_model.ITEMS) % (CLASSES - 1)
    owner[-1] = CLASSES - 1
    expected, item = Counter(), class_model.ItemOf(item_of)
    for text in texts:
        words = [END_WORD, *(w.encode() for w in (text or "").split()), END_WORD]
        expected.update((w, int(owner[item[p]])) for p, w in zip(words, words[1:], strict=False))
    found = class_model.word_contexts(frame(spark, texts).select("text"), item_of, owner).collect()
    assert {(bytes(r.word), r.before): r.n for r in found} == expected
    assert len(found) == len(expected)


def test_words_are_whole_at_any_batch_size():
    rows = pa.record_batch({"word": pa.array([b"a", b"a", b"b", b"c", b"c", b"c", b"d"]), "before": pa.array(range(7))})
    for size in range(1, 9):
        batches = [rows.slice(0, 0), *(rows.slice(i, size) for i in range(0, 7, size))]
        words = [batch.column("before").to_pylist()[a:b] for batch, firsts in class_model._whole_words(iter(batches)) for a, b in zip(firsts, [*firsts[1:], batch.num_rows], strict=True)]
        assert words == [[0, 1], [2], [3, 4, 5], [6]]
    assert not list(class_model._whole_words(iter([])))


def test_rare_words_join_the_class_of_words_used_alike(spark, monkeypatch):
    monkeypatch.setattr(class_model, "HEAD", 10_000)
    model, rest = class_model.fit(spark, frame(spark, corpus(2, 400)).select("text"))
    classes = {word.decode(): entry % CLASSES for word, entry in model.head.items()}
    names, deeds = (Counter(classes[w] for w in kind if w.encode() not in model.item_of) for kind in (NAMES, DEEDS))
    assert rest.count() == 0 and classes["\n"] == CLASSES - 1
    # Classes of names and of deeds have next to nothing in common.
    assert names.total() + deeds.total() > 1100
    assert sum(min(n, deeds[c]) for c, n in names.items()) <= 15


def test_probabilities_after_each_class_sum_to_one(spark):
    model, _ = class_model.fit(spark, frame(spark, [*corpus(3, 40), None, ""]).select("text"))
    entries = np.array(list(model.head.values()))
    sizes = np.bincount(entries % CLASSES, entries // CLASSES, minlength=CLASSES)
    assert model.tokens == sizes.sum() and model.types == len(entries)
    assert (10**model.steps * np.maximum(sizes, 1)).sum(axis=1) == pytest.approx(np.ones(CLASSES))


def test_scores_do_not_depend_on_where_words_are_kept(spark, monkeypatch):
    train, docs = frame(spark, corpus(4, 60)).select("text"), frame(spark, [*corpus(5, 10), None, "", "never seen n1 never", "the " * 3000])
    scores = []
    for head, scored in ((10_000, 200_000), (30, 50)):
        monkeypatch.setattr(class_model, "HEAD", head)
        monkeypatch.setattr(class_model, "SCORED", scored)
        model, rest = class_model.fit(spark, train)
        assert (rest.count() > 0) == (head == 30)
        scores.append({r.doc_id: (r.n_tokens, r.n_known, r.base_score, r.score) for r in class_model.score_texts(spark, docs, model, rest).collect()})
    assert len(scores[0]) == docs.count()
    for doc, values in scores[0].items():
        assert scores[1][doc] == pytest.approx(values)


def test_held_out_texts_are_likelier_than_by_word_counts(spark):
    model, rest = class_model.fit(spark, frame(spark, corpus(6, 400)).select("text"))
    rows = class_model.score_texts(spark, frame(spark, corpus(7, 20)), model, rest).collect()
    # Knowing the next word's kind saves log10(3). It is known after "the" and "a", and after frequent words:
    # rare names and deeds with one ending cannot be told apart there. That makes about 0.3 a word.
    gains = [(r.score - r.base_score) / r.n_tokens for r in rows]
    assert np.mean(gains) > 0.25, gains


def test_nothing_to_learn_from(spark):
    model, rest = class_model.fit(spark, frame(spark, []).select("text"))
    row = class_model.score_texts(spark, frame(spark, ["a b"]), model, rest).first()
    assert (row.n_tokens, row.n_known) == (3, 0) and np.isfinite(row.score)
