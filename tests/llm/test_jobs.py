"""The corpus jobs and the pipeline on small tables made up here, with nulls, repeats and columns named like the operators' own."""

import random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ticketlake.llm import class_model, mixing, personal_data, toxicity
from ticketlake.session import materialize

CLASHING = ("row", "row_key", "copies", "candidates", "document", "score", "node", "task")
# Made-up insults; each toxic text has a few, with other endings than its neighbours.
INSULTS = ("gronkhead", "blorfface", "snivelwick")
PASSAGE = "the seventeen painted boats of the river museum lie below the old wooden bridge until the water rises again in spring"


def prose(draw, words=80):
    return " ".join(draw.choice("abcdefghijklmnoprstuvw") + draw.choice("aeiou") + draw.choice("lmnrst") + draw.choice(["", "en", "is", "ola"]) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents, labels and benchmark, and the texts by id."""
    draw, texts = random.Random(5), {}
    for i in range(900):
        words = prose(draw).split()
        if i % 5 == 1:
            for _ in range(4):
                words[draw.randrange(len(words))] = draw.choice(INSULTS) + draw.choice(["", "s", "ed", "ish"])
        texts[i] = " ".join(words)
    texts |= {900: texts[0], 901: texts[2] + " again", 902: f"{prose(draw)} {PASSAGE} {prose(draw)}", 903: f"{prose(draw)} write to a.b@example.org", 904: None, 905: ""}
    folder = str(tmp_path_factory.mktemp("corpus"))
    extra = [F.lit(i).alias(name) for i, name in enumerate(CLASHING)]
    rows = [(i, text, "en", f"s{i % 3}" if i % 50 else None, 0) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").select("*", *extra).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 1)) for i in range(900)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_toxicity_job_finds_held_out_documents(spark, corpus):
    folder, texts = corpus
    found = {r.doc_id: r for r in toxicity.document_toxicity(spark, folder).collect()}
    assert found.keys() == texts.keys()
    assert all(r.held_out == (crc32(str(i).encode()) % 5 == 0) and r.predicted == int(r.score >= 0.5) for i, r in found.items())
    held_out = [i for i in range(900) if found[i].held_out]
    toxic = [i for i in held_out if i % 5 == 1]
    assert sum(found[i].predicted for i in toxic) >= 0.9 * len(toxic)
    assert sum(found[i].predicted for i in held_out if i % 5 != 1) <= 0.02 * len(held_out)
    assert found[904].predicted == found[905].predicted == 0


def test_pipeline_takes_out_what_each_stage_is_for(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, materialize(spark, stage(spark, docs, folder), name)
        assert docs.columns == before.columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    toxic = {i for i in range(900) if i % 5 == 1}
    assert len(kept["toxicity"] & toxic) <= 0.05 * len(toxic)
    assert len(kept["toxicity"] - toxic) >= 0.98 * (len(texts) - len(toxic))
    assert len(kept["near_duplicates"] & {0, 900}) == len(kept["near_duplicates"] & {2, 901}) == 1
    assert kept["near_duplicates"] - kept["decontamination"] == {902}
    assert kept["personal_data"] == kept["decontamination"]
    assert all(row[name] == i for row in docs.select(*CLASHING).distinct().collect() for i, name in enumerate(CLASHING))


def test_columns_named_like_the_operators_own(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").filter("doc_id >= 895")
    redacted = personal_data.redact(docs)
    assert redacted.columns == docs.columns
    assert redacted.filter("doc_id = 903").first().text.endswith("write to [EMAIL]")
    assert mixing.mix_documents(spark, docs).columns == docs.columns
    model, rest = class_model.fit(spark, docs.select("text"))
    scored = class_model.score_texts(spark, docs, model, rest)
    assert scored.columns == [c for c in docs.columns if c not in ("text", "score")] + ["n_tokens", "n_known", "base_score", "score"]
    assert scored.count() == docs.count()
