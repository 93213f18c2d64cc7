"""Delivered files: records, gate, loads, recovery of rejected sales, rebuild. All files here are made up."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from ticketlake.plans import jobs

HEADER = b"AirlineKey,AirlineName,Alliance\n"


def files(spark, **contents):
    return spark.createDataFrame([(f"{name}.csv", bytearray(content)) for name, content in contents.items()], "source_file string, content binary")


def records(df):
    return {(r[0], r[1]): r[2] for r in df.collect()}


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    return jobs._after_deliveries(spark, small_dir)


def test_good_files_load_and_refused_ones_fail(spark, small_dir, loaded):
    ledger = {r["source_file"]: r for r in jobs.ingest_deliveries(spark, small_dir).collect()}
    verdicts = {r["source_file"]: r["accepted"] for r in jobs.source_contract_columns(spark, small_dir).collect()}
    assert {name: r["status"] == "COMPLETED" for name, r in ledger.items()} == verdicts
    assert all(r["rows_received"] == r["rows_loaded"] == 0 for r in ledger.values() if r["status"] == "FAILED")
    received = {r[0]: r[1] for r in jobs.csv_file_scan(spark, small_dir).groupBy("source_file").count().collect()}
    assert all(r["rows_received"] == received.get(name, 0) for name, r in ledger.items() if r["status"] == "COMPLETED")
    assert sum(r["rows_loaded"] for r in ledger.values()) > 0
    before = jobs.warehouse_for(spark, small_dir)
    for table, dataset in (("fact_agency_sales", "agency_sales"), ("fact_corporate_sales", "corporate_sales")):
        new = loaded[0].read(table).count() - before.read(table).count()
        assert new == sum(r["rows_loaded"] for r in ledger.values() if r["dataset_name"] == dataset)


def test_recovered_sales_join_the_facts_once(spark, small_dir, loaded, tmp_root):
    store = loaded[0].fork(tmp_root)
    recovered = jobs.D.reprocess_rejected_sales(spark, store, jobs.feeds(spark, small_dir)).collect()
    assert recovered and all(r["first_reason"].startswith(("Unknown passenger", "Unknown flight", "Duplicate")) for r in recovered)
    facts = ("fact_agency_sales", "fact_corporate_sales")
    assert sum(store.read(t).count() - loaded[0].read(t).count() for t in facts) == len(recovered)
    assert loaded[0].read("rejected_records").count() - store.read("rejected_records").count() == len(recovered)
    assert store.read("mart_passenger_ticket").count() == sum(store.read(t).count() for t in facts)
    assert jobs.D.reprocess_rejected_sales(spark, store, jobs.feeds(spark, small_dir)).count() == 0


def test_new_reports_agree_with_the_mart(spark, small_dir):
    totals = jobs.dashboard_metrics(spark, small_dir).first()
    days = jobs.daily_sales(spark, small_dir)
    assert days.count() == 1461
    assert tuple(days.agg(F.sum("ticket_count"), F.sum("total_sales")).first()) == (totals["ticket_count"], totals["total_sales"])
    contacts = jobs.compensation_contacts(spark, small_dir)
    assert contacts.agg(F.sum("eligible_tickets")).first()[0] == totals["eligible_count"]
    assert contacts.count() == contacts.select("passenger_id").distinct().count()
    events = jobs.airline_punctuality(spark, small_dir)
    assert events.agg(F.sum("event_count")).first()[0] == jobs.append_events(spark, small_dir).count()
    assert events.filter("event_count <> on_time_count + delayed_count + cancelled_count").isEmpty()
