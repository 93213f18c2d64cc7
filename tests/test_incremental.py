"""Loads that touch only what they change: parts of tables, marts by difference, failures by file, replayed streams."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketlake.plans import jobs
from ticketlake.plans import marts as M
from ticketlake.plans import warehouse as W
from ticketlake.sinks.store import part_of
from ticketlake.sources.tables import FeedTables


@pytest.fixture(scope="module")
def feeds(spark, small_dir):
    return FeedTables(spark, small_dir)


def files_of(feeds, table):
    return sorted(r[0] for r in feeds.raw(table).select("source_file").distinct().collect())


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def assert_marts_as_rebuilt(store):
    rebuilt = M.ticket_mart(store.read)
    assert rows(store.read("mart_passenger_ticket")) == rows(rebuilt)
    assert rows(store.read("mart_sales_summary")) == rows(M.monthly_summary(rebuilt))


def test_marts_follow_any_sequence_of_loads(spark, small_dir, feeds):
    store = jobs.before_load(spark, small_dir, "agency_sales", "flight_status_events")
    sales, events = files_of(feeds, "agency_ticket_feed"), files_of(feeds, "status_feed")
    loads = [("agency_sales", sales[::2]), ("flight_status_events", events[1::2]), ("agency_sales", sales[1::2]), ("flight_status_events", events[::2])]
    for step, names in loads:
        W.run_load(spark, store, W.SomeFiles(feeds, names), (step,))
        assert_marts_as_rebuilt(store)
    last = M.latest_flight_status(store.read("flight_status_events"))
    assert rows(store.read("flight_last_status").select(last.columns)) == rows(last)
    again = W.run_load(spark, store, feeds, ("agency_sales", "flight_status_events"))
    assert again.agg(F.sum("rows_loaded")).first()[0] == 0
    assert_marts_as_rebuilt(store)


def test_one_file_leaves_other_months_alone(spark, small_dir, feeds):
    store = jobs.warehouse_for(spark, small_dir).fork(jobs.scratch_path(spark, "months"))
    before = {table: list(store.manifest[table]) for table in ("fact_agency_sales", "fact_corporate_sales", "flight_status_events")}
    name = files_of(feeds, "agency_ticket_feed")[5]
    stored = store.read("fact_agency_sales")
    ids = stored.filter(F.col("source_file") == name)
    content = rows(stored)
    W.run_load(spark, store, W.SomeFiles(feeds, [name]), ("agency_sales",), refresh=False)
    changed = set(store.manifest["fact_agency_sales"]) - set(before["fact_agency_sales"])
    assert 0 < len(changed) < len(before["fact_agency_sales"]) / 2
    assert {r[0] for r in ids.select((F.col("date_key") / 100).cast("int")).distinct().collect()} <= {part_of(path) for path in changed}
    assert store.read("fact_agency_sales").count() == len(content)
    assert all(store.manifest[table] == before[table] for table in ("fact_corporate_sales", "flight_status_events"))


class OneBadFile(FeedTables):
    """Feeds in which one sales file fails while it is read (a stand-in for a damaged delivery)."""

    bad = ""

    def feed(self, name):
        rows = super().feed(name)
        if name != "agency_ticket_feed":
            return rows
        price = F.when(F.col("source_file") == self.bad, F.raise_error(F.lit("damaged block"))).otherwise(F.col("ticket_price"))
        return rows.withColumn("ticket_price", price)


def test_only_the_file_that_fails_is_rolled_back(spark, small_dir, feeds):
    store = jobs.before_load(spark, small_dir, "agency_sales")
    names = files_of(feeds, "agency_ticket_feed")[:4]
    broken = OneBadFile(spark, small_dir)
    broken.bad = names[2]
    last = store.read("ingestion_batches").agg(F.max("batch_id")).first()[0]
    with pytest.raises(Exception, match="damaged block"):
        W.run_load(spark, store, W.SomeFiles(broken, names), ("agency_sales",))
    ledger = {r.source_filename: r for r in store.read("ingestion_batches").filter(F.col("batch_id") > last).collect()}
    assert {name: row.status for name, row in ledger.items()} == {name: "FAILED" if name == names[2] else "COMPLETED" for name in names}
    assert {r[0] for r in store.read("fact_agency_sales").select("source_file").distinct().collect()} == {*names} - {names[2]}
    assert_marts_as_rebuilt(store)


def test_replayed_events_change_nothing_and_one_event_rewrites_one_part(spark, small_dir):
    store = jobs.warehouse_for(spark, small_dir).fork(jobs.scratch_path(spark, "replay"))
    flight = store.read("mart_passenger_ticket").groupBy("flight_key").count().orderBy(F.desc("count")).first().flight_key
    # Made-up messages: one good, one cut off.
    good = f'{{"flight_key":"{flight}","status":"CANCELLED","event_time":"2026-12-31T23:00:00"}}'
    layout = "topic string, topic_partition int, topic_offset long, message_key string, message_value string, received_at timestamp"
    batch = spark.createDataFrame([("t", 0, 1, flight, good, dt.datetime(2027, 1, 1)), ("t", 0, 2, flight, good[:20], dt.datetime(2027, 1, 1))], layout)
    before = {table: set(paths) for table, paths in store.manifest.items()}
    jobs.warehouse_event_sink(spark, store)(batch, 0)
    assert len(set(store.manifest["mart_passenger_ticket"]) - before["mart_passenger_ticket"]) == 1
    assert len(before["mart_passenger_ticket"] - set(store.manifest["mart_passenger_ticket"])) == 1
    assert_marts_as_rebuilt(store)
    assert {r[0] for r in store.read("mart_passenger_ticket").filter(F.col("flight_key") == flight).select("flight_status").distinct().collect()} == {"CANCELLED"}
    tables = ("flight_status_events", "rejected_records", "mart_passenger_ticket", "mart_sales_summary")
    counts = {table: store.read(table).count() for table in tables}
    # The same micro-batch again, as after a failure between the commit and the stream's checkpoint.
    jobs.warehouse_event_sink(spark, store)(batch, 0)
    assert {table: store.read(table).count() for table in tables} == counts
    assert_marts_as_rebuilt(store)


LOADS = {
    jobs.load_airline_feed: ["airlines"],
    jobs.load_airport_feed: ["airports"],
    jobs.load_passenger_feed: ["passengers", "passenger_updates"],
    jobs.load_flight_feed: ["flights"],
    jobs.load_corporate_sales: ["corporate_sales"],
    jobs.load_agency_sales: ["agency_sales"],
    jobs.load_status_feed: ["flight_status_events"],
}


@pytest.mark.parametrize("job", LOADS, ids=lambda job: job.__name__)
def test_loading_one_feed_counts_as_in_a_full_build(spark, small_dir, job):
    found = job(spark, small_dir)
    built = jobs.warehouse_for(spark, small_dir).read("ingestion_batches").filter(F.col("dataset_name").isin(LOADS[job]))
    assert rows(found) == rows(built.withColumnRenamed("source_filename", "source_file").select(found.columns))
