"""Line numbers and quoted line breaks of CSV files survive file splits."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from ticketlake.sources.csv_files import read_csv_records, read_lines


def test_lines_and_records_keep_file_order(spark, tmp_root):
    # A made-up delivery: header with BOM, a blank line and a quoted comma.
    path = f"{tmp_root}/sales_20240101.csv"
    body = ["﻿TransactionID,PassengerID,Amount", "1,P1,10.00", "", '2,"P2, x",20.00']
    body += [f"{i},P{i},{i}.00" for i in range(3, 20003)]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(body) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_lines(spark, path)
        assert lines.count() == len(body)
        assert lines.where(F.col("line_no") == 3).first()["line"] == ""
        recs = read_csv_records(spark, path, ["TransactionID", "passengerid", "Missing"])
        rows = {r["source_row"]: r for r in recs.collect()}
        assert len(rows) == len(body) - 2
        assert rows[2]["TransactionID"] == "1" and rows[3]["passengerid"] == "P2, x"
        assert rows[20003]["TransactionID"] == "20002" and rows[1000]["TransactionID"] == "999"
        assert rows[2]["Missing"] is None
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("split", [64, 1000, 1 << 20])
def test_quoted_line_breaks_at_any_split_size(spark, tmp_root, split):
    # Made-up records with line breaks, commas and quotes in their fields, and plain quotes outside quoted fields.
    draw = random.Random(3)
    pieces = ["a", "b,c", 'd"e', "f\ng", "\n\n", "h\r\ni", '"', "", 'j",\n"k']
    path = f"{tmp_root}/quoted_{split}.csv"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("id,text,note\r\n")
        for i in range(300):
            text = "".join(draw.choice(pieces) for _ in range(draw.randrange(4)))
            plain = draw.choice(['5" pipe', 'y""', "z", ""])
            fh.write(f'{i},"{text.replace(chr(34), chr(34) * 2)}",{plain}' + draw.choice(["\n", "\r\n", "\n\n"]))
    with open(path, encoding="utf-8", newline="") as fh:
        records = [tuple(r) for r in csv.reader(fh) if r][1:]
    assert len(records) == 300
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    try:
        found = read_csv_records(spark, path, ["id", "text", "note"]).orderBy("source_row").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r)[1:] for r in found] == [(n, *r) for n, r in enumerate(records, 2)]
