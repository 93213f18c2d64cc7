"""Warehouse build on the smallest feeds: counts, invariants, idempotence, failure."""

import pytest
from pyspark.sql import functions as F

from ticketlake.plans import jobs
from ticketlake.plans import warehouse as W
from ticketlake.sinks.store import WarehouseStore
from ticketlake.sources.tables import FeedTables


@pytest.fixture(scope="module")
def store(spark, small_dir):
    return jobs.warehouse_for(spark, small_dir)


def test_mart_has_one_row_per_fact(store):
    counts = {r["table_name"]: r["row_count"] for r in jobs.R.table_row_counts(store.read).collect()}
    assert counts["mart_passenger_ticket"] == counts["fact_corporate_sales"] + counts["fact_agency_sales"]
    assert counts["dim_date"] == 1461


def test_totals_reconcile_and_amounts_add_up(store):
    row = jobs.R.mart_reconciliation(store.read).first()
    assert row["balanced"]
    assert all(r["mismatches"] == 0 for r in jobs.R.amount_mismatches(store.read).collect())


def test_integrity_audit_is_clean(store):
    assert {r["check_name"]: r["violations"] for r in jobs.R.integrity_audit(store.read).collect()} == {
        "orphan_fact_passenger": 0, "orphan_fact_flight": 0, "orphan_fact_date": 0, "orphan_flight_airport": 0,
        "duplicate_transaction_id": 0, "duplicate_version": 0, "keys_without_one_current": 0}


def test_ledger_counts_balance(store):
    ledger = store.read("ingestion_batches").where(F.col("status") == "COMPLETED")
    bad = ledger.where(F.col("rows_rejected") > F.col("rows_received")).count()
    assert bad == 0
    assert ledger.where(F.col("dataset_name") == "agency_sales").agg(F.sum("rows_loaded")).first()[0] == \
        store.read("fact_agency_sales").count()


def test_sales_bind_to_the_version_current_at_load(store):
    dim = store.read("dim_passenger")
    updated = dim.where(~F.col("is_current")).select("passenger_id").distinct()
    facts = store.read("fact_agency_sales").join(dim.select("passenger_sk", "passenger_id", "is_current"),
                                                 "passenger_sk")
    bound = facts.join(updated, "passenger_id")
    if bound.count():
        assert bound.where(F.col("is_current")).count() == 0


def test_rerun_adds_nothing(spark, small_dir, tmp_root):
    feeds = FeedTables(spark, small_dir)
    fresh = WarehouseStore(spark, f"{tmp_root}/wh")
    first = {r["table_name"]: r["row_count"] for r in W.bootstrap(spark, fresh, feeds).collect()}
    ledger = W.run_load(spark, fresh, feeds, W.BOOTSTRAP_ORDER)
    assert ledger.agg(F.sum("rows_loaded")).first()[0] == 0
    second = {r["table_name"]: r["row_count"] for r in jobs.R.table_row_counts(fresh.read).collect()}
    assert first == second


class BrokenFeeds(FeedTables):
    """Feeds whose agency table cannot be read (a stand-in for a corrupt delivery)."""

    def raw(self, name):
        if name == "agency_ticket_feed":
            raise OSError("agency feed unreadable")
        return super().raw(name)


def test_failed_load_changes_no_table(spark, small_dir, tmp_root):
    store = WarehouseStore(spark, f"{tmp_root}/wh")
    W.run_load(spark, store, FeedTables(spark, small_dir), ("calendar", "airlines"))
    before = {t: store.read(t).count() for t in ("dim_airline", "dim_date", "fact_agency_sales")}
    with pytest.raises(OSError):
        W.run_load(spark, store, BrokenFeeds(spark, small_dir), ("airlines", "agency_sales"))
    reread = WarehouseStore(spark, f"{tmp_root}/wh")
    assert {t: reread.read(t).count() for t in before} == before
    failed = reread.read("ingestion_batches").where(F.col("status") == "FAILED")
    assert failed.count() >= 1 and failed.agg(F.sum("rows_loaded")).first()[0] == 0
