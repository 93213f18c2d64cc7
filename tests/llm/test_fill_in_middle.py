"""Texts rearranged for filling in the middle, against a version that works on one text at a time."""

import hashlib
import re

from pyspark.sql import functions as F

from ticketlake.llm import fill_in_middle

TEXTS = ["One two, three.", "", None, "ß😀é́\x00\x1f\n\r\n", "has a <M> mark", "<", "P>", "word", "  ", "a1" * 3000, "x" * 50_000] + [f"Line {i}: <S and M> of 'text' {i * i}\n" for i in range(300)]


def rearranged_by_hand(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return n, "plain", None, None, text
    first, second = sorted(draw % (n + 1) for draw in draws[:2])
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if draws[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_cuts_and_round_trip(spark, tmp_root):
    rows = [(i if i != 5 else None, text) for i, text in enumerate([*TEXTS, TEXTS[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_root}/documents.parquet")
    expected = {i: rearranged_by_hand(i, text or "") for i, text in rows}
    assert {r.doc_id: tuple(r)[1:] for r in fill_in_middle.fill_in_middle(docs).drop("text").collect()} == expected
    assert {form for _, form, *_ in expected.values()} == {"plain", "psm", "spm"}
    found = {r.doc_id: r for r in fill_in_middle.document_middles(spark, tmp_root).collect()}
    assert {i: r.output_sha256 for i, r in found.items()} == {i: hashlib.sha256(x[4].encode()).hexdigest() for i, x in expected.items()}
    assert {i: r.restored_sha256 for i, r in found.items()} == {i: hashlib.sha256((text or "").encode()).hexdigest() for i, text in rows}


def test_shares_of_forms_and_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "some words here", "x", 0) for i in range(20)], "doc_id long, text string, form string, draws int")
    found = fill_in_middle.fill_in_middle(docs, plain_percent=0, spm_percent=100)
    assert found.columns == ["doc_id", "text", "draws", "n_units", "form", "prefix_chars", "middle_chars", "filled"]
    assert {r.form for r in found.collect()} == {"spm"}
    assert fill_in_middle.fill_in_middle(docs, plain_percent=100).filter(F.col("filled") != F.col("text")).count() == 0
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
