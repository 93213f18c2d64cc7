"""Column functions on hand-written values, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ticketlake.functions import (
    eligibility,
    norm_text,
    normalize_status,
    parse_date,
    parse_delay,
    parse_money,
    parse_timestamp,
    parse_transaction_id,
    record_hash,
    sales_passenger_crosswalk,
    strip_passenger_zeros,
    valid_passenger_key,
)


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_norm_text(spark):
    df = one_col(spark, [None, "  a\tb  ", "x  y", "p\nq\x1cr", "  "])
    got = [r[0] for r in df.select(norm_text("v")).collect()]
    assert got == ["", "a b", "x y", "p q r", ""]
    twice = [r[0] for r in df.select(norm_text(norm_text("v"))).collect()]
    assert twice == got


def test_record_hash_matches_sha256(spark):
    import hashlib

    df = spark.createDataFrame([(" Air One ", None)], "a string, b string")
    got = df.select(record_hash("a", "b")).first()[0]
    assert got == hashlib.sha256("Air One|".encode()).hexdigest()


def test_money_cases(spark):
    cases = {
        "$2,310.50": (Decimal("2310.50"), None),
        "2.665": (Decimal("2.66"), None),
        "2.675": (Decimal("2.68"), None),
        "-0.004": (Decimal("0.00"), None),
        "1e3": (Decimal("1000.00"), None),
        "": (None, "Missing numeric value"),
        "abc": (None, "Invalid numeric value: abc"),
        "-1": (None, "Negative amounts are not allowed"),
        "NaN": (None, "Invalid numeric value: NaN"),
        "１２": (None, "Invalid numeric value: １２"),
        "1_000": (None, "Invalid numeric value: 1_000"),
        "12345678901": (None, "Invalid numeric value: 12345678901"),
    }
    df = one_col(spark, list(cases))
    amount, reason = parse_money(F.col("v"))
    rows = df.select("v", amount.alias("a"), reason.alias("r")).collect()
    for r in rows:
        assert (r["a"], r["r"]) == cases[r["v"]], r


def test_date_cases(spark):
    target = dt.date(2024, 3, 9)
    cases = {
        "2024-03-09": target,
        "3/9/2024": target,
        "09-MAR-24": target,
        "9-Mar-2024": target,
        "20240309": target,
        "01-Jan-68": dt.date(2068, 1, 1),
        "01-Jan-69": dt.date(1969, 1, 1),
        "2023-02-30": None,
        "2024039": None,
        "junk": None,
    }
    df = one_col(spark, list(cases))
    value, reason = parse_date(F.col("v"))
    for r in df.select("v", value.alias("d"), reason.alias("r")).collect():
        assert r["d"] == cases[r["v"]], r
        assert (r["r"] is None) == (cases[r["v"]] is not None)


def test_timestamp_cases(spark):
    t = dt.datetime(2024, 3, 9, 8, 5, 0)
    cases = {
        "2024-03-09T08:05:00": t,
        "2024-03-09 08:05:00": t,
        "2024-03-09T08:05:00Z": t,
        "2024-03-09": dt.datetime(2024, 3, 9),
        "2024-03-09T08:05:00.250": None,
        "2024-03-09T08:05:00+01:00": None,
        "2024-03-09 08:05:00Z": None,
    }
    df = one_col(spark, list(cases))
    value, _ = parse_timestamp(F.col("v"))
    for r in df.select("v", value.alias("t")).collect():
        assert r["t"] == cases[r["v"]], r


def test_delay_and_ids(spark):
    df = one_col(spark, [None, "", "  ", "15", " -5 ", "1.5", "1_0", "99999999999"])
    delay, ok = parse_delay(F.col("v"))
    got = [(r[0], r[1]) for r in df.select(delay, ok).collect()]
    assert got == [(0, True), (0, True), (None, False), (15, True), (-5, True), (None, False), (None, False),
                   (None, False)]
    ids = one_col(spark, [" 00123 ", "12.0", "O12", "-4"])
    assert [r[0] for r in ids.select(parse_transaction_id(F.col("v"))).collect()] == [123, None, None, None]


def test_passenger_keys(spark):
    df = one_col(spark, ["P1000000042", "P001000000042", "p1000000042", "P100000042"])
    key = strip_passenger_zeros(F.col("v"))
    got = [(r[0], r[1]) for r in df.select(key, valid_passenger_key(key, 10)).collect()]
    assert got == [("P1000000042", True), ("P1000000042", True), ("p1000000042", False), ("P100000042", False)]
    sales = one_col(spark, ["P000000042", "P42", "P1000000042"])
    mapped = [r[0] for r in sales.select(sales_passenger_crosswalk(F.col("v"), 9, 1_000_000_000)).collect()]
    assert mapped == ["P1000000042", None, None]


def test_status_and_eligibility(spark):
    df = spark.createDataFrame(
        [("CANCELLED", 0), ("DELAYED", 180), ("DELAYED", 179), ("ON_TIME", 300), ("BOARDING", 500), ("on time", 0)],
        "s string, d int",
    )
    ok, reason = eligibility(normalize_status(F.col("s")), F.col("d"), 180)
    got = [(r[0], r[1]) for r in df.select(ok, reason).collect()]
    assert got == [
        (True, "Eligible because the flight was cancelled."),
        (True, "Eligible because the delay reached 180 minutes."),
        (False, "Not eligible because the delay was below 180 minutes."),
        (False, "Not eligible because the flight was on time."),
        (False, "No qualifying flight disruption was recorded."),
        (False, "Not eligible because the flight was on time."),
    ]


def test_parsing_works_out_each_text_once(spark, capsys):
    df = spark.createDataFrame([("05-Mar-24", "-0.004"), ("0000-01-01", "-1")], "day string, price string")
    out = df.select(parse_date("day")[0].alias("day"), parse_money("price")[0].alias("price"))
    assert [tuple(r) for r in out.collect()] == [(dt.date(2024, 3, 5), Decimal("0.00")), (None, None)]
    capsys.readouterr()
    out.explain()
    # Four date layouts and two forms of an amount.
    assert capsys.readouterr().out.count("RLIKE") <= 6
