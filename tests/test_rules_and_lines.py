"""Ordered rules, first-valid de-duplication, repairs and CSV line scans."""

from pyspark.sql import functions as F

from ticketlake.operators.rules import Chain, Duplicate, Fix, Rule, run_chain
from ticketlake.sources.lines import ragged_scan, split_csv_line, wrapped_scan
from ticketlake.sources.tables import prove_small


def test_first_valid_row_claims_the_key(spark):
    # One key on three rows: invalid, valid, valid; another key valid once.
    df = spark.createDataFrame(
        [("f", 1, "k", False), ("f", 2, "k", True), ("f", 3, "k", True), ("f", 4, "j", True), ("g", 1, "k", True)],
        "source_file string, source_row long, key string, ok boolean",
    )
    chain = Chain([
        Rule(~F.col("ok"), F.lit("bad")),
        Duplicate("key", F.concat(F.lit("dup "), F.col("key"))),
        Fix("key", F.lit("a"), F.lit("b"), F.lit("note"), F.lit(True)),
    ])
    out = {(r["source_file"], r["source_row"]): (r["reason"], len(r["repairs"]))
           for r in run_chain(df, chain).collect()}
    assert out[("f", 1)] == ("bad", 0)
    assert out[("f", 2)] == (None, 1)
    assert out[("f", 3)] == ("dup k", 0)
    assert out[("f", 4)] == (None, 1)
    assert out[("g", 1)] == (None, 1)  # another file is another scope


def test_repair_before_a_failing_rule_stays_logged(spark):
    df = spark.createDataFrame([("f", 1)], "source_file string, source_row long")
    chain = Chain([Fix("x", F.lit("o"), F.lit("n"), F.lit("fixed"), F.lit(True)), Rule(F.lit(True), F.lit("late"))])
    row = run_chain(df, chain).first()
    assert row["reason"] == "late" and len(row["repairs"]) == 1


def test_split_csv_line(spark):
    lines = ['a,b,c', '"x, y",z', '"he said ""hi""",2', '', 'one', 'a,,b', '"open,quote']
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = [r[0] for r in df.select(split_csv_line(F.col("line"))).collect()]
    assert got == [["a", "b", "c"], ["x, y", "z"], ['he said "hi"', "2"], [], ["one"], ["a", "", "b"],
                   ["open,quote"]]


def test_ragged_scan_rejoins_flagged_names(spark):
    # Made-up airport lines for the test.
    lines = spark.createDataFrame([
        ("airports_1.csv", 1, "AirportKey,AirportName,City,Country"),
        ("airports_1.csv", 2, "ABC,Alpha, Terminal B,Town,Land"),
        ("airports_1.csv", 3, "XYZ,Other, Field,Town,Land"),
        ("airports_1.csv", 4, ""),
        ("airports_1.csv", 5, 'DEF,"Quoted, Name",City,Land'),
    ], "source_file string, line_no long, line string")
    keys = prove_small(spark.createDataFrame([("ABC",)], "key string"))
    rows = {r["line_no"]: r for r in ragged_scan(lines, keys, ("k", "name", "city", "country")).collect()}
    assert rows[2]["name"] == "Alpha, Terminal B" and rows[2]["raw"] is None
    assert rows[3]["field_count"] == 5 and rows[3]["k"] is None
    assert rows[4]["field_count"] == 0
    assert rows[5]["name"] == "Quoted, Name"
    assert 1 not in rows


def test_wrapped_scan_unwraps_whole_lines(spark):
    # Made-up passenger lines for the test.
    lines = spark.createDataFrame([
        ("p.csv", 1, '﻿"PassengerKey,FullName,Email,LoyaltyStatus"'),
        ("p.csv", 2, '"P1,""Doe, Jane"",jane@example.org,Gold"'),
        ("p.csv", 3, '"-- page break --"'),
        ("p.csv", 4, "P2,Plain,plain@example.org,Silver"),
    ], "source_file string, line_no long, line string")
    rows = {r["line_no"]: r for r in wrapped_scan(lines, ("k", "name", "email", "tier")).collect()}
    assert rows[2]["name"] == "Doe, Jane"
    assert rows[3]["field_count"] == 1 and rows[3]["raw"] == '"-- page break --"'
    assert rows[4]["tier"] == "Silver"


def test_rows_are_written_once_with_their_reason_and_repairs(spark, tmp_root):
    written = []

    def stage(df):
        path = f"{tmp_root}/once-{len(written)}"
        df.write.parquet(path)
        written.append(spark.read.parquet(path))
        return written[-1]

    rows = spark.createDataFrame([(1, 7, True, True), (2, 7, True, True), (3, 7, False, True), (4, 7, True, False), (5, 8, True, False)],
                                 "source_row long, id long, early boolean, late boolean").withColumn("source_file", F.lit("f"))

    def note(field):
        return Fix(field, F.lit("o"), F.lit("n"), F.lit("noted"), F.lit(True))

    chain = Chain([note("a"), Rule(~F.col("early"), F.lit("early")), note("b"), Duplicate("id", F.concat(F.lit("repeats "), F.col("id"))),
                   note("c"), Rule(~F.col("late"), F.lit("late")), note("d")])
    values = {"source_file": F.col("source_file"), "source_row": F.col("source_row"), "number": F.col("id")}
    out = run_chain(rows, chain, stage, values)
    got = {r["source_row"]: (r["number"], r["reason"], "".join(x["field"] for x in r["repairs"])) for r in out.collect()}
    assert got == {1: (7, None, "abcd"), 2: (7, "repeats 7", "ab"), 3: (7, "early", "a"), 4: (7, "repeats 7", "ab"), 5: (8, "late", "abc")}
    # One write of the rows, without what the rules needed, and one of the repeated keys.
    assert {"number", "reason", "repairs"} <= set(written[0].columns) and "early" not in written[0].columns
    assert len(written) == 2 and written[1].count() == 1
