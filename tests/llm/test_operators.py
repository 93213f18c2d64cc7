"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import hashlib
import io
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ticketlake.llm import class_model, components, decontamination, embedding_duplicates, html_text, minhash, mixing, personal_data, quality, toxicity, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentences(seed, words, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def documents(spark, texts):
    """Documents with the given texts; null and repeated rows may be among them."""
    return spark.createDataFrame([(i, text, "en", f"s{i % 3}" if i % 7 else None, 0) for i, text in enumerate(texts)], DOCS)


def smallest_reachable(ids, links):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 12)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 13)} | {i: 100 for i in range(100, 120)}
    assert components.connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_brute_force(spark):
    texts = [sentences(i, 60) for i in range(30)]
    draw = random.Random(1)
    for i in range(10):
        for edits in (0, 1, 2, 4, 8):
            words = texts[i].split()
            for _ in range(edits):
                words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [None, "", " \t\n", "one", "ONE", "one two", "one two", "É x", "é x", texts[0].upper()]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets.append(set(zip(words, words[1:], strict=False)) or {tuple(words)} - {()})
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    expected = smallest_reachable(range(len(texts)), links)
    found = minhash.near_duplicate_groups(spark, documents(spark, texts), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), expected[i]) for i in expected}


def test_near_duplicates_of_a_single_member_of_a_large_group(spark):
    # Each of the last 20 texts reaches 0.8 with one text of the group only: (100 - 11) / (100 + 11) words.
    group = [{f"b{w}" for w in range(100) if w != i % 100} | {f"own{i}"} for i in range(300)]
    texts = [" ".join(sorted(words)) for words in group]
    for i in range(20):
        changed = [f"b{(i + 1 + w) % 100}" for w in range(11)]
        texts.append(" ".join(sorted(group[i] - set(changed) | {f"{w}of{i}" for w in changed})))
    found = minhash.near_duplicate_groups(spark, documents(spark, texts), shingle_words=1).collect()
    assert {r.doc_id: r.component_id for r in found} == dict.fromkeys(range(320), 0)


@pytest.mark.parametrize("block", [1000, 7])
def test_every_pair_of_a_split_bucket_is_compared(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    draw = random.Random(4)
    texts = [" ".join(f"w{w}" for w in range(60) if draw.random() < 0.87) for _ in range(60)]
    docs = documents(spark, texts).select("doc_id", "text", F.col("doc_id").alias("row_key"))
    signed = minhash.with_signatures(docs, "text", 1)
    number = {r.node: r.row_key for r in signed.collect()}
    placed = signed.select("node", "n_shingles", F.lit(1).alias("bucket"), F.when(F.col("row_key") < 25, 0).otherwise(F.col("row_key")).cast("long").alias("component"))
    late = minhash.links_across(spark, docs, signed, placed, 1, 0.8).collect()
    sets = [set(t.split()) for t in texts]
    links = [(a, b) for a, b in combinations(range(60), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    known = [(0, i) for i in range(25)]
    assert smallest_reachable(range(60), known + [(number[r.a], number[r.b]) for r in late]) == smallest_reachable(range(60), known + links)


def test_dropping_near_duplicates_keeps_one_row_of_each_group(spark):
    text = sentences(5, 80)
    docs = documents(spark, [text, text, sentences(6, 80), None, ""]).union(documents(spark, [text])).withColumn("row_key", F.lit(1))
    kept = minhash.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert minhash.drop_near_duplicates(spark, docs.limit(0)).count() == 0


def test_embedding_groups_match_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(20, 16))
    vectors = [v + draw.normal(scale=0.08, size=16) for v in base for _ in range(4)] + [base[0], base[0], 3 * base[1]]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v if v is None else [x if x is None else float(x) for x in v]) for i, v in enumerate([*vectors, *odd])]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    links = [(a, b) for a, b in combinations(range(len(vectors)), 2) if near[a, b]]
    expected = smallest_reachable(range(len(rows)), links)
    found = embedding_duplicates.embedding_groups(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.component_id for r in found} == expected
    assert {r.vec_id: r.n_links for r in found} == {i: int(near[i].sum()) - 1 if i < len(vectors) else 0 for i in expected}


def test_benchmark_passages_are_found_despite_edits_and_case(spark):
    items = [(1, sentences(1, 60)), (2, "short phrase"), (3, None), (None, sentences(3, 60))]
    edited = items[0][1].replace("w1", "v1", 1)
    texts = [f"{sentences(8, 40)} {edited.upper()}, {sentences(9, 40)}", sentences(10, 200), None, "", "short phrase", items[0][1][:150]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, benchmark).collect()} == {(0, 1), (4, 2), (5, 1)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [1, 2, 3]
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


def test_passage_that_opens_a_text_is_found_without_an_early_letter():
    item = "the river museum keeps seventeen painted boats below its old wooden bridge"
    index = decontamination.PassageIndex.build([(7, item)])
    texts = [sentences(1, 30), item[0] + item[2:] + " " + sentences(2, 30), item[3:]]
    for some in (texts, texts[1:], texts[2:]):
        found = {}
        for _, _, data, bounds in decontamination.chunks(pa.array(some)):
            found |= index.search(*decontamination.folded(data, bounds))
        assert found == {(some.index(text), 7): edits for text, edits in zip(texts[1:], (1, 3), strict=True) if text in some}


def test_banded_alignment_counts_edits():
    passage = np.frombuffer(b"the quick brown fox jumps", dtype=np.uint8)
    for region, edits in ((b"xx the quick brown fox jumps over", 0), (b"the quikc brown fox jumps", 2), (b"a thequick brown fix jumps", 2)):
        assert decontamination.aligned_edits(passage, np.frombuffer(region, dtype=np.uint8), 8) == edits


# Made-up personal data; none of it belongs to anyone.
PERSONAL = [
    "mail a.b+c@x-y.example.org now, or a@b.c_d@e.fg; bad@host",
    "ip 10.0.0.256 and 1.2.3.4.5.6.7.8 and 001.2.3.4",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 0 0",
    "call +1 (415) 555-0100, +12 or +49.30.1234567-",
    "é 😀 +33 1 23 45 67 89 x@y.zz",
    None,
    "",
    "9" * 5000 + "@" + "a." * 3000 + "b",
]


def test_certain_spans_match_the_plain_patterns(spark):
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(int(c) for c in reversed(re.sub("[^0-9]", "", m)))) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    found = personal_data.with_candidates(documents(spark, PERSONAL)).select("doc_id", F.filter("candidates", lambda c: c["certain"]).alias("c")).collect()
    for row in found:
        text = PERSONAL[row.doc_id] or ""
        expected = [(i, *m.span()) for i, (pattern, passes) in enumerate(checks.values()) for m in re.finditer(pattern, text) if passes(m[0])]
        assert [(c.kind, c.start, c.end) for c in row.c] == expected, text[:80]


def test_redaction_leaves_the_rest_of_the_text(spark):
    kept = {r.doc_id: r.text for r in personal_data.redact(documents(spark, PERSONAL)).collect()}
    assert kept[4] == "é 😀 [PHONE] [EMAIL]"
    assert kept[5] is None and kept[6] == ""


def test_mix_meets_targets_and_repeats(spark):
    draw = random.Random(3)
    rows = [(i, "abc"[min(i % 5, 2)] if i % 11 else None, draw.randrange(0, 200)) for i in range(600)]
    units = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first, again = (sorted(map(tuple, mixing.mix_sources(spark, x, "doc_id").collect()), key=str) for x in (units, units.repartition(5)))
    assert first == again
    targets = {source: target for _, source, _, _, target, _ in first}
    assert sum(targets.values()) == pytest.approx(sum(r[2] for r in rows))
    for source, target in targets.items():
        assert sum(size * copies for _, s, size, _, _, copies in first if s == source) == pytest.approx(target, abs=20)
    assert max(r[-1] for r in first) <= 3
    assert mixing.mix_sources(spark, units.limit(0), "doc_id").count() == 0


def test_shares_are_capped_and_passed_on():
    assert mixing.share_out([10, 1000], [5, 2]) == [30.0, 980.0]
    assert mixing.share_out([0, 0], [5, 2]) == [0.0, 0.0]


def test_toxicity_finds_unseen_misspellings():
    # Made-up insults in made-up prose.
    insults = ["gronkhead", "gronkheads", "gronkheaded"]
    sample = [(f"{sentences(i, 40)} {' '.join(insults) if i % 2 else ''} {sentences(i + 999, 20)}".encode(), i % 2) for i in range(200)]
    model = toxicity.fit(sample)
    scores = model.scores(pa.array([f"{sentences(5000, 50)} gronkheadz gronkhed xgronkhead", sentences(5001, 50), None, ""]))
    assert scores[0] > 0.5 > scores[1]
    assert np.isfinite(scores).all()


def test_quality_votes_tell_prose_from_noise():
    def noisy(i):
        return " ".join(f"{w.upper()}!!" for w in sentences(i, 50).split())

    model = quality.fit([((noisy(i) if i % 2 else sentences(i, 50)).encode(), 1 - i % 2) for i in range(80)])
    (_, counts), *_ = quality.term_counts(pa.array([noisy(900), sentences(901, 50), None, "a"]))
    scores = model.votes(counts)
    assert scores[0] < 0.5 < scores[1]
    assert ((scores >= 0) & (scores <= 1)).all()


def test_class_model_scores(spark, monkeypatch):
    monkeypatch.setattr(class_model, "HEAD", 20)
    texts = [f"{sentences(i, 30, 60)}\n A b" for i in range(40)] + [None, "", "never seen"]
    docs = documents(spark, texts).select("doc_id", "text")
    model, rest = class_model.fit(spark, docs.filter("doc_id < 30").select("text"))
    counts = class_model.Counter()
    split = {i: [w.lower() for w in (t or "").split()] + ["\n"] for i, t in enumerate(texts)}
    for i in range(30):
        counts.update(split[i])
    total = counts.total() + len(counts) + 1
    for row in class_model.score_texts(spark, docs, model, rest).collect():
        words = split[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / total) for w in words))
        assert np.isfinite(row.score) and row.score < 0


def test_main_text_without_the_page_around_it(spark):
    def page(i):
        return f"""<html><head><title>t</title><script>var a="</p><p>no";</script></head><body><header>Site</header><nav><a href=/>Home {i}</a></nav>
        <div class="cookie-notice">We use cookies {i}</div><article><h1>Title&nbsp;{i} &amp; more</h1><p>First <b>bold</b>
        text<br>here<p>Second {i}<div class="ad">Buy {i}</div><section id="comments"><p>Nice {i}</p></section></article>
        <aside><p>Side {i}</p></aside><form><p>Sign up</p></form><footer>&copy; {i}</footer></body></html>"""

    rows = [(i, "http://a.example/x" if i % 2 else None, page(i)) for i in range(12)] + [(100, "http://b.example/", None), (101, "x", "<p>alone")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: found[i] for i in range(12)} == {i: f"Title {i} & more\nFirst bold text here\nSecond {i}" for i in range(12)}
    assert found[100] == "" and len(found) == 14


@pytest.mark.parametrize("pages", [4, 5, 12])
def test_articles_keep_shared_headings_and_lists_of_links(pages):
    wrapper = []
    for i in range(pages):
        page = html_text.page_wrapper(f"<p>Site</p><article><h1>Title {i}</h1><h2>Summary</h2><p>Text {i}</p><ul><li><a href=/{i}>Source {i}</a></ul></article>")
        wrapper = html_text.align(wrapper, page) if i else page
    assert html_text.content_paths(wrapper)[0] == ["article h1", "article h2", "article p", "article ul li"]


# Made-up pages. Names on the page, the article or things within it must not remove the text.
PAGES = {
    "page": '<body class="home no-sidebar has-ads"><article><h1>Title {i}</h1><p>Text {i}</article></body>',
    "article": '<body><article class="post has-comments comments"><h1>Title {i}</h1><p>Text {i}</article></body>',
    "part": '<body><article><h1>Title {i}</h1><div class="legal-news"><p>Text {i}</div><div class="ad-slot">Buy</div></article></body>',
    "unmarked": '<body><div class="site-header">Site</div><div class="story"><h1>Title {i}</h1><p>Text {i}</div><ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul></body>',
}


@pytest.mark.parametrize("pages", [1, 4, 5, 9])
def test_names_and_mixed_hosts_keep_their_text(spark, pages):
    rows = [(i, f"http://{'mixed' if i % 2 else kind}.example/{i}", html.replace("{i}", str(i))) for i in range(pages * 2) for kind, html in PAGES.items()]
    rows = [(n, *row[1:], f"Title {row[0]}\nText {row[0]}") for n, row in enumerate(rows)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, expected string")
    found = {r.page_id: r.text for r in html_text.extract_text(spark, table).collect()}
    assert found == {row[0]: row[3] for row in rows}


@pytest.mark.parametrize("pages", [2, 4, 5, 9])
def test_fixed_text_outside_articles(pages):
    wrapper = []
    for i in range(pages):
        page = html_text.page_wrapper(f"<body><h3>The Daily Example</h3><div><h1>Title {i}</h1><h2>Summary</h2><p>Text {i}</div></body>")
        wrapper = html_text.align(wrapper, page) if i else page
    assert html_text.content_paths(wrapper) == ([], ["body div h1", "body div h2", "body div p"])


def test_archives_round_trip(spark, tmp_root):
    big = "é" * 800
    rows = [(1, "http://x.example/a b", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (None, "u", big)]
    records = warc.with_record_types(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = warc.read_archives(warc.write_archives(spark, records, f"{tmp_root}/warc")).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in found} == {(1, "revisit", 2), (2, "response", None), (3, "response", None), (4, "response", None), (5, "response", None), (None, "revisit", 2)}
    for row in found:
        payload = (dict((r[0], r[2]) for r in rows)[row.page_id] or "").encode()
        assert (row.payload_bytes, row.payload_digest, row.problem) == (len(payload), hashlib.sha1(payload).hexdigest(), None)
        assert row.payload == (payload if row.record_type == "response" else None)


def test_damaged_archives_are_reported():
    # Deliberately corrupted records.
    def packed(record):
        packer = zlib.compressobj(wbits=31)
        return packer.compress(record) + packer.flush()

    good = warc.record_bytes(1, "u", b"payload", hashlib.sha1(b"payload").hexdigest(), "response", None, "2020-01-01T00:00:00Z")
    wrong = good.replace(b"payload\r\n", b"PAYLOAD\r\n")
    found = list(warc.read_records(io.BytesIO(packed(good) + packed(wrong) + packed(good)[:-30])))
    assert [r["problem"] is None for r in found] == [True, False, False]
