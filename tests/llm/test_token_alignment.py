"""Token alignment against a search over all pairs of tokens."""

import hashlib
import os
from collections import Counter

import pytest

from ticketlake.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    contents = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    return contents


# Made-up texts: several scripts, white space of all kinds, special tokens spelt out, and one with a character that stands for a space.
TEXTS = [
    "The quick brown fox's tail; 12345 unbelievably  long\n\n\twords",
    "Straße, naïve café – Übergrößenträger 😀👩‍👩‍👧 日本語のテキスト",
    "<|endoftext|> and <s> and <unk> and <0x41>",
    "a▁b",
    None,
    "",
    " ",
    "   leading and trailing   ",
    "x" * 3000,
    " " * 60_000 + "end",
    "The quick brown fox's tail; 12345 unbelievably  long\n\n\twords",
]


def aligned_by_hand(left, right, text):
    """(groups, links) from the byte ranges of both token lists, comparing each token with each."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_buffer(left)
    first.encode_special_tokens = True
    vocabulary, model = token_alignment.byte_level_vocabulary(left), SentencePieceProcessor(model_proto=right)
    sides = []
    for ids, piece in ((first.encode(" " + text, add_special_tokens=False).ids, lambda i: vocabulary.pieces[i]), (model.encode(text), lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode())):
        at, spans = 0, []
        for i in ids:
            spans.append((at, at := at + len(piece(i)), i))
        sides.append((b"".join(map(piece, ids)), spans))
    if not text or {joined for joined, _ in sides} != {b" " + text.encode()}:
        return [], [], [], []
    (_, a), (_, b) = sides
    links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
    groups, start = [], 0
    for end in sorted({x[1] for x in a} & {y[1] for y in b}):
        groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in (a, b)))
        start = end
    return a, b, groups, links


def test_documents_match_a_search_over_all_pairs(spark, files, tmp_root):
    texts = [text for text in TEXTS if text is None or len(text) < 5000]
    rows = [(i if i else None, text, "extra") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, row string").write.parquet(f"{tmp_root}/documents.parquet")
    by_hand = {i if i else None: aligned_by_hand(*files, text or "") for i, text in enumerate(texts)}
    counts = Counter(link for *_, links in by_hand.values() for link in links)
    most = {right: max(n for (_, r), n in counts.items() if r == right) for _, right in counts}
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.document_token_links(spark, tmp_root).collect()}
    assert found == {
        i: (len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for i, (a, b, groups, links) in by_hand.items()
    }
    assert found[texts.index("a▁b")][0] == 0 and found[2][0] > 0


def test_counts_are_the_same_when_joined_by_a_shuffle(spark, files, tmp_root, monkeypatch):
    spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string").write.parquet(f"{tmp_root}/documents.parquet")
    first = sorted(token_alignment.document_token_links(spark, tmp_root).collect())
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 0)
    assert sorted(token_alignment.document_token_links(spark, tmp_root).collect()) == first


def test_fast_and_general_encoder_agree(files, monkeypatch):
    fast = token_alignment.byte_level_vocabulary(files[0])
    monkeypatch.setattr(token_alignment, "LONG_TEXT", 0)
    general = token_alignment.byte_level_vocabulary(files[0])
    for text in [*filter(None, TEXTS), " " * 49_000, "\n \t" * 9000, "a1!" * 9000]:
        assert fast.encode(text) == general.encode(text), text[:40]


def test_words_by_themselves_have_the_pieces_of_the_text(files):
    from sentencepiece import SentencePieceProcessor

    model, encode = SentencePieceProcessor(model_proto=files[1]), token_alignment.piece_vocabulary(files[1]).encode
    for text in [*filter(None, TEXTS), "a ", " a", "a b", "line end\n next\tline \n", "▁ ▁a b▁ c", "one\u00a0two three\u3000four", "é é e\u0301 \u0301x"]:
        assert encode(text) == model.encode(text), text[:40]


def test_empty_table_and_clashing_columns(spark, files):
    docs = spark.createDataFrame([(1, "one text", "x", 2)], "doc_id long, text string, alignment string, pairs int")
    found = token_alignment.align_tokens(docs, *files)
    assert found.columns == ["doc_id", "text", "pairs", "alignment"]
    assert (found.first().alignment.n_groups, len(found.first().alignment.pairs)) == (2, 2)
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0


def test_new_words_are_encoded_together_and_short_ones_once(monkeypatch):
    calls = []
    words = token_alignment.KnownWords(lambda some: calls.append(sorted(some)) or [[len(word)] for word in some])
    long = "x" * 60
    assert words.ids(["a", "bb", "a", long]) == [1, 2, 1, 60]
    assert words.ids(["bb", "ccc"]) == [2, 3]
    assert calls == [["a", "bb"], [long], ["ccc"]]
    monkeypatch.setattr(token_alignment, "KEPT_WORDS", 2)
    assert words.ids(["a", "bb"]) == [1, 2] and set(words) == {"a", "bb"}
