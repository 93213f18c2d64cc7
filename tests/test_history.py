"""Type 2 history, type 1 upserts and append-once logs over ordered batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketlake.operators.history import append_first, loaded_per_batch, scd2_apply, upsert_latest
from ticketlake.schemas import TABLES

DIM = "dim_airline"


def empty_dim(spark):
    return spark.createDataFrame([], TABLES[DIM]).drop("batch_id").withColumn("batch_id", F.lit(None).cast("long"))


def changes(spark, rows):
    return spark.createDataFrame(
        [("AA", name, "x", name, b, dt.datetime(2024, 1, b)) for b, name in rows],
        "airline_key string, airline_name string, alliance string, record_hash string, batch_id long, "
        "effective_from timestamp_ntz",
    )


def test_scd2_values_a_a_b_a(spark):
    dim = scd2_apply(empty_dim(spark), changes(spark, [(1, "A"), (2, "A"), (3, "B"), (4, "A")]),
                     "airline_key", ["airline_name", "alliance"], "airline_sk")
    loaded = dim.groupBy("batch_id").agg(F.count("*").alias("rows_loaded"))
    versions = sorted(dim.collect(), key=lambda r: r["effective_from"])
    assert [v["airline_name"] for v in versions] == ["A", "B", "A"]
    assert [v["is_current"] for v in versions] == [False, False, True]
    assert versions[0]["effective_to"] == versions[1]["effective_from"]
    assert versions[1]["effective_to"] == versions[2]["effective_from"]
    assert sorted((r["batch_id"], r["rows_loaded"]) for r in loaded.collect()) == [(1, 1), (3, 1), (4, 1)]
    # Re-applying the same batches changes nothing.
    again = scd2_apply(dim, changes(spark, [(1, "A"), (2, "A"), (3, "B"), (4, "A")]),
                       "airline_key", ["airline_name", "alliance"], "airline_sk")
    assert sorted(map(tuple, again.select("airline_name", "effective_from", "is_current").collect())) == sorted(
        map(tuple, dim.select("airline_name", "effective_from", "is_current").collect()))


def test_scd2_same_instant_last_file_wins(spark):
    rows = changes(spark, [(1, "A"), (2, "B")]).withColumn("effective_from", F.lit(dt.datetime(2024, 1, 1)))
    dim = scd2_apply(empty_dim(spark), rows, "airline_key", ["airline_name", "alliance"], "airline_sk")
    assert [(r["airline_name"], r["is_current"]) for r in dim.collect()] == [("B", True)]


def test_scd2_refuses_a_change_earlier_than_the_previous_batch(spark):
    rows = changes(spark, [(1, "A"), (2, "B")]).withColumn(
        "effective_from", F.when(F.col("batch_id") == 1, F.lit(dt.datetime(2024, 2, 1))).otherwise(
            F.lit(dt.datetime(2024, 1, 1))))
    dim = scd2_apply(empty_dim(spark), rows, "airline_key", ["airline_name", "alliance"], "airline_sk")
    with pytest.raises(Exception, match="not later"):
        dim.collect()


def test_upsert_latest_batch_wins(spark):
    existing = spark.createDataFrame([(1, "old", 1, 1, 1)],
                                     "id long, v string, batch_id long, source_row long, first_batch_id long")
    incoming = spark.createDataFrame([(1, "new", 2, 5), (2, "a", 2, 1), (2, "b", 3, 1)],
                                     "id long, v string, batch_id long, source_row long")
    table = upsert_latest(existing, incoming, "id")
    assert sorted((r["id"], r["v"], r["first_batch_id"]) for r in table.collect()) == [(1, "new", 1), (2, "b", 2)]
    batches = spark.createDataFrame([(2,), (3,)], "batch_id long")
    loaded = loaded_per_batch(table, batches)
    assert [(r["batch_id"], r["rows_loaded"]) for r in loaded.collect()] == [(2, 1)]


def test_append_first_keeps_first_and_skips_stored(spark):
    log = spark.createDataFrame([("F1", 1, "ON_TIME", 0)], "f string, t long, s string, d int")
    incoming = spark.createDataFrame(
        [("F1", 1, "ON_TIME", 5, 1, 1), ("F2", 2, "DELAYED", 30, 1, 2), ("F2", 2, "DELAYED", 90, 1, 3)],
        "f string, t long, s string, d int, batch_id long, source_row long")
    out = append_first(log, incoming, ["f", "t", "s"]).collect()
    assert [(r["f"], r["d"]) for r in out] == [("F2", 30)]


def test_upsert_stages_only_repeated_keys_and_keeps_the_same_rows(spark):
    columns = "id long, value string, batch_id long, source_row long"
    stored = spark.createDataFrame([(1, "old", 1, 1, 1), (9, "kept", 1, 2, 1)], f"{columns}, first_batch_id long")
    incoming = spark.createDataFrame([(1, "new", 2, 5), (2, "a", 2, 6), (2, "b", 3, 1), (2, "c", 2, 9), (3, "only", 3, 2), (4, "copy", 3, 3), (4, "copy", 3, 3)], columns)
    staged = []
    found = upsert_latest(stored, incoming, "id", stage=lambda df: staged.append(df) or df)
    expected = [(1, "new", 2, 5, 1), (2, "b", 3, 1, 2), (3, "only", 3, 2, 3), (4, "copy", 3, 3, 3), (9, "kept", 1, 2, 1)]
    assert sorted(map(tuple, found.select("id", "value", "batch_id", "source_row", "first_batch_id").collect())) == expected
    assert sorted(row.id for row in staged[0].collect()) == [2, 4]
