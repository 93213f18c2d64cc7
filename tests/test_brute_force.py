"""Spark jobs against plain-Python brute force on small made-up inputs, odd rows included."""

import csv
import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from ticketlake.functions import parse_date, parse_money
from ticketlake.functions.dates import parse_timestamp
from ticketlake.operators.rules import Chain, Duplicate, Rule, run_chain
from ticketlake.plans.marts import half_even_average
from ticketlake.plans.reports import sales_rollup
from ticketlake.sources.lines import split_csv_line


def test_split_matches_python_csv(spark):
    rng = random.Random(7)
    atoms = ["a", "b c", "", " ", '"q"', '"x,y"', '"he said ""hi"""', "1.5", "é", '"open']
    lines = []
    for _ in range(300):
        n = rng.randint(1, 5)
        lines.append(",".join(rng.choice(atoms) for _ in range(n)))
    lines += ["", ",", ",,", '"a,b",c', 'x"y,z']
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", split_csv_line(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        want = next(csv.reader([line]), [])
        assert got[i] == want, line


MONEY = {
    "0.005": "0.00", "0.015": "0.02", "2.665": "2.66", "1e-3": "0.00", "1E2": "100.00", ".5": "0.50", "5.": "5.00", "+3": "3.00",
    "1,2,3": "123.00", "$ 4": "4.00", " 7 ": "7.00", "$1,234.50": "1234.50", "9999999999.99": "9999999999.99",
}
NOT_MONEY = {
    "": "Missing numeric value", None: "Missing numeric value", "-1": "Negative amounts are not allowed",
    **{text: f"Invalid numeric value: {text}" for text in ("inf", "NaN", "abc", "1e30", "9999999999.995", "\uff11", "1_0")},
}


def test_money_cases(spark):
    df = spark.createDataFrame([(v,) for v in [*MONEY, *NOT_MONEY]], "v string")
    amount, reason = parse_money(F.col("v"))
    got = {r["v"]: (r["a"], r["r"]) for r in df.select("v", amount.alias("a"), reason.alias("r")).collect()}
    assert got == {k: (Decimal(v), None) for k, v in MONEY.items()} | {k: (None, v) for k, v in NOT_MONEY.items()}


DATES = {
    "2024-02-29": (2024, 2, 29), "2024-3-5": (2024, 3, 5), "12/31/2023": (2023, 12, 31), "1/2/2024": (2024, 1, 2),
    "05-JAN-24": (2024, 1, 5), "5-feb-2024": (2024, 2, 5), "29-FEB-00": (2000, 2, 29), "01-Jan-69": (1969, 1, 1),
    "01-Jan-68": (2068, 1, 1), "20240615": (2024, 6, 15), " 2024-01-02 ": (2024, 1, 2),
    **dict.fromkeys(("2023-02-29", "13/01/2024", "2024-13-01", "20241301", "2024/01/01", "01-Foo-24", "01-Sept-24", "", None)),
}


def test_date_cases(spark):
    df = spark.createDataFrame([(v,) for v in DATES], "v string")
    value, _ = parse_date(F.col("v"))
    got = {r["v"]: r["d"] for r in df.select("v", value.alias("d")).collect()}
    assert got == {k: v and dt.date(*v) for k, v in DATES.items()}


def test_only_exact_time_forms_pass(spark):
    forms = {"2024-03-05T04:05:06": True, "2024-03-05T04:05:06Z": True, " 2024-03-05 04:05:06 ": True, "2024-03-05": True,
             "2024-3-5T4:5:6": False, "2024-03-05  04:05:06": False, "2024-03-05\t04:05:06": False, "2024-03-05T04:05:06.5": False}
    df = spark.createDataFrame([(v,) for v in forms], "v string")
    value, _ = parse_timestamp(F.col("v"))
    assert {r["v"]: r["t"] is not None for r in df.select("v", value.alias("t")).collect()} == forms


def test_very_long_quoted_fields_split(spark):
    long, doubled = "x" * 50_000, '""' * 20_000
    df = spark.createDataFrame([(f'"{long}",b',), (f'"{doubled}",c',)], "line string")
    assert [r[0] for r in df.select(split_csv_line(F.col("line"))).collect()] == [[long, "b"], ['"' * 20_000, "c"]]


def test_one_large_delivery_uses_every_core(spark):
    from ticketlake.sources.tables import spread

    rows = spark.range(0, 1000, numPartitions=1).withColumn("source_file", F.lit("one.csv"))
    sizes = [r["count"] for r in spread(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 2 * min(sizes)


def test_half_even_average_matches_decimal(spark):
    rng = random.Random(5)
    cases = [(Decimal("0.05"), 2), (Decimal("0.03"), 2), (Decimal("0.01"), 2), (Decimal("10.00"), 3)]
    cases += [(Decimal(rng.randint(0, 10**8)) / 100, rng.randint(1, 999)) for _ in range(300)]
    df = spark.createDataFrame([(str(t), c) for t, c in cases], "t string, c long").select(
        F.col("t").cast("decimal(22,2)").alias("t"), "c")
    got = [r[0] for r in df.select(half_even_average(F.col("t"), F.col("c"))).collect()]
    want = [(t / c).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN) for t, c in cases]
    assert got == want


def test_first_valid_dedup_matches_a_loop(spark):
    rng = random.Random(9)
    rows = [("f" + str(rng.randint(1, 2)), i, rng.choice(["k1", "k2", "k3", None]), rng.random() < 0.6)
            for i in range(1, 400)]
    df = spark.createDataFrame(rows, "source_file string, source_row long, key string, ok boolean")
    chain = Chain([Rule(~F.col("ok"), F.lit("bad")), Duplicate("key", F.lit("dup"))])
    got = {(r["source_file"], r["source_row"]): r["reason"] for r in run_chain(df, chain).collect()}
    seen = set()
    for f, i, key, ok in sorted(rows):
        if not ok:
            want = "bad"
        elif key is not None and (f, key) in seen:
            want = "dup"
        else:
            want = None
            if key is not None:
                seen.add((f, key))
        assert got[(f, i)] == want, (f, i)


def test_rollup_matches_python_grouping(spark):
    # Made-up tickets: a few months, both channels, and the calendar rows they need.
    rng = random.Random(13)
    tickets = [(rng.choice(["AGENCY", "CORPORATE"]), 20240000 + rng.choice([101, 215, 320, 711]),
                Decimal(rng.randint(1, 99999)) / 100) for _ in range(200)]
    ticket_df = spark.createDataFrame(tickets, "source_type string, date_key int, total_amount decimal(12,2)")
    cal = spark.createDataFrame([(k, 2024, 1 if m <= 6 else 2, (m - 1) // 3 + 1, m)
                                 for k, m in ((20240101, 1), (20240215, 2), (20240320, 3), (20240711, 7))],
                                "date_key int, year int, half_year int, quarter int, month int")
    got = {tuple(r[:5]): (r["transaction_count"], r["total_sales"]) for r in sales_rollup(ticket_df, cal).collect()}
    parts = {k: (y, h, q, m) for k, y, h, q, m in cal.collect()}
    want = {}
    for source, key, amount in tickets:
        y, h, q, m = parts[key]
        full = (y, h, q, m, source)
        for level in range(6):
            group = full[:level] + (None,) * (5 - level)
            n, s = want.get(group, (0, Decimal("0")))
            want[group] = (n + 1, s + amount)
    assert got == want
    empty = sales_rollup(ticket_df.limit(0), cal).collect()
    assert [(r["transaction_count"], r["total_sales"]) for r in empty] == [(0, None)]
