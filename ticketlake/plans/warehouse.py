"""Warehouse loads: clean, stage, quarantine, merge and record each delivered file.

Each delivered file is one batch, and batches apply in file-name order.
A load runs all its batches in one pass (see ``operators.history``) inside
one store transaction, so either every table changes or none does. The
ledger (``ingestion_batches``) gets one row per batch with the received,
loaded, rejected and repaired counts.

``bootstrap`` builds the whole warehouse in the fixed order: calendar,
airlines, airports, passenger master files, flights, corporate sales, agency
sales, passenger update files, status events; then one mart refresh.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.config import DEFAULT_THRESHOLD_MINUTES, CleaningOptions
from ticketlake.functions import file_date
from ticketlake.operators.history import (
    append_first,
    latest_per_key,
    loaded_per_batch,
    outdated_per_batch,
    scd2_apply,
    surrogate_key,
    upsert_latest,
)
from ticketlake.plans import cleaning as C
from ticketlake.plans.marts import changed_summary, monthly_summary, ticket_mart, ticket_mart_of_flights, with_new_status
from ticketlake.sinks.store import Transaction, WarehouseStore
from ticketlake.schemas import PART_OF
from ticketlake.sources.tables import FeedTables, bounded_broadcast, keep_small, prove_small

MASTER_PREFIX = "passengers_"
UPDATE_PREFIX = "passenger_updates_"
FACT_OF_CHANNEL = {"corporate_sales": "fact_corporate_sales", "agency_sales": "fact_agency_sales"}


@dataclass
class LoadContext:
    spark: SparkSession
    feeds: FeedTables
    txn: Transaction
    options: CleaningOptions = field(default_factory=CleaningOptions)
    threshold: int = DEFAULT_THRESHOLD_MINUTES
    next_batch_id: int = 1
    # File names by dataset, where they are known beforehand: a file without rows is a batch too.
    delivered: dict[str, list[str]] = field(default_factory=dict)
    ledgers: list[DataFrame] = field(default_factory=list)
    rejects: list[DataFrame] = field(default_factory=list)
    repairs: list[DataFrame] = field(default_factory=list)
    # Flights (flight_key) whose tickets, details or events the load has changed.
    touched: list[DataFrame] = field(default_factory=list)


def _batches(ctx: LoadContext, files: DataFrame, dataset: str) -> DataFrame:
    """(source_file, batch_id, batch_time, dataset_name) for each delivered file, in name order.

    Only the distinct file names come to the driver; they number the batches.
    """
    names = ctx.delivered.get(dataset) or sorted(r[0] for r in files.select("source_file").distinct().collect())
    rows = [(name, ctx.next_batch_id + i, dataset) for i, name in enumerate(names)]
    ctx.next_batch_id += len(names)
    df = ctx.spark.createDataFrame(rows, "source_file string, batch_id long, dataset_name string")
    return F.broadcast(df.withColumn("batch_time", file_date(F.col("source_file"))))


def _record(ctx: LoadContext, dataset: str, cleaned: C.Cleaned, batches: DataFrame,
            loaded: DataFrame | None, outdated: DataFrame | None = None) -> None:
    """Queue the rejects, repairs and ledger rows of a load (written once, at the end).

    ``outdated`` counts, per batch, the changes that came too late to be applied.
    """
    txn = ctx.txn
    now = F.lit(txn.started_at).cast("timestamp_ntz")
    ctx.rejects.append(cleaned.rejects().join(batches, "source_file").withColumn("created_at", now))
    ctx.repairs.append(cleaned.repairs().join(batches, "source_file"))
    counts = cleaned.counts().join(batches, "source_file", "right")
    if loaded is not None:
        counts = counts.join(loaded, "batch_id", "left")
    else:
        counts = counts.withColumn("rows_loaded", F.lit(0))
    if outdated is not None:
        counts = counts.join(outdated, "batch_id", "left")
    else:
        counts = counts.withColumn("rows_outdated", F.lit(0))
    ledger = counts.select(
        "batch_id",
        "dataset_name",
        F.col("source_file").alias("source_filename"),
        now.alias("started_at"),
        F.coalesce("rows_received", F.lit(0)).alias("rows_received"),
        F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"),
        F.coalesce("repairs_logged", F.lit(0)).alias("rows_repaired"),
        F.coalesce("rows_outdated", F.lit(0)).alias("rows_outdated"),
        F.lit("COMPLETED").alias("status"),
    )
    ctx.ledgers.append(ledger)


def ledger_rows(ctx: LoadContext, batches: list[tuple], status: str) -> DataFrame:
    """Ledger rows for (batch_id, dataset_name, source_filename, rows_received, rows_loaded, rows_rejected)."""
    layout = ("batch_id long, dataset_name string, source_filename string, rows_received long, rows_loaded long, "
              "rows_rejected long")
    return ctx.spark.createDataFrame(batches, layout).select(
        "*",
        F.lit(ctx.txn.started_at).cast("timestamp_ntz").alias("started_at"),
        F.lit(0).cast("long").alias("rows_repaired"),
        F.lit(0).cast("long").alias("rows_outdated"),
        F.lit(status).alias("status"),
    )


def _stage_rules(ctx: LoadContext, name: str):
    """A ``stage`` hook that writes a feed's cleaned rows once, inside the transaction."""
    return lambda df: ctx.txn.work(f"{name}_rules", df)


def _stage(ctx: LoadContext, table: str, rows: DataFrame, batches: DataFrame) -> None:
    ctx.txn.append(table, rows.join(batches.select("source_file", "batch_id"), "source_file"))


def _scd2_changes(cleaned: C.Cleaned, batches: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    return prove_small(cleaned.clean().join(batches, "source_file").select(
        key, *attrs, "record_hash", "batch_id", F.col("batch_time").alias("effective_from")
    ))


# --------------------------------------------------------------------------- calendar


def date_dimension(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per day of [start, end]: key yyyyMMdd, names, ISO weekday, quarter, half-year, weekend."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    cal = spark.range(days).select(d.alias("full_date"))
    month = F.month("full_date")
    iso_dow = F.weekday("full_date") + 1
    return cal.select(
        (F.year("full_date") * 10000 + month * 100 + F.dayofmonth("full_date")).cast("int").alias("date_key"),
        "full_date",
        F.dayofmonth("full_date").alias("day_of_month"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        iso_dow.cast("int").alias("day_of_week"),
        month.alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.when(month <= 6, F.lit(1)).otherwise(F.lit(2)).alias("half_year"),
        F.year("full_date").alias("year"),
        (iso_dow >= 6).alias("is_weekend"),
    )


def load_calendar(ctx: LoadContext) -> None:
    existing = ctx.txn.read("dim_date")
    days = date_dimension(ctx.spark, ctx.options.calendar_start, ctx.options.calendar_end)
    missing = days.join(existing.select("date_key"), "date_key", "left_anti")
    ctx.txn.replace("dim_date", existing.unionByName(missing))


# --------------------------------------------------------------------------- masters


def load_airlines(ctx: LoadContext) -> None:
    feed = ctx.feeds.feed("airline_feed")
    batches = _batches(ctx, feed, "airlines")
    _stage(ctx, "stg_airlines", feed, batches)
    cleaned = C.clean_airlines(feed, C.PER_FILE, ctx.options, _stage_rules(ctx, "airlines"))
    changes = _scd2_changes(cleaned, batches, "airline_key", ["airline_name", "alliance"])
    outdated = outdated_per_batch(ctx.txn.read("dim_airline"), changes, "airline_key")
    dim = scd2_apply(ctx.txn.read("dim_airline"), changes, "airline_key", ["airline_name", "alliance"], "airline_sk")
    ctx.txn.replace("dim_airline", dim)
    loaded = loaded_per_batch(ctx.txn.read("dim_airline"), batches, "batch_id")
    _record(ctx, "airlines", cleaned, batches, loaded, outdated)


def load_airports(ctx: LoadContext) -> None:
    f = ctx.feeds
    lines = f.feed("airport_lines")
    batches = _batches(ctx, lines, "airports")
    scan = C.scan_airports(lines, f.airport_defaults).join(lines.select("source_file", "line_no", "line"),
                                                           ["source_file", "line_no"])
    _stage(ctx, "stg_airports", scan.select("source_file", F.col("line_no").alias("source_row"),
                                            *C.AIRPORT_COLUMNS, F.col("line").alias("raw_line")), batches)
    stored = ctx.txn.read("dim_airport").select("airport_key")
    cleaned = C.clean_airports(lines, f.airport_defaults, f.country_aliases, f.airport_seeds, C.PER_FILE, stored,
                               _stage_rules(ctx, "airports"))
    # Which lines are collapsed and which seeds are added comes after the rules.
    cleaned = C.Cleaned("airports", ctx.txn.work("airports", cleaned.annotated), cleaned.values)
    attrs = ["airport_name", "city", "country"]
    changes = _scd2_changes(cleaned, batches, "airport_key", attrs)
    outdated = outdated_per_batch(ctx.txn.read("dim_airport"), changes, "airport_key")
    ctx.txn.replace("dim_airport", scd2_apply(ctx.txn.read("dim_airport"), changes, "airport_key", attrs,
                                              "airport_sk"))
    loaded = loaded_per_batch(ctx.txn.read("dim_airport"), batches, "batch_id")
    _record(ctx, "airports", cleaned, batches, loaded, outdated)


def load_passengers(ctx: LoadContext, updates: bool) -> None:
    dataset = "passenger_updates" if updates else "passengers"
    prefix = UPDATE_PREFIX if updates else MASTER_PREFIX
    lines = ctx.feeds.feed("passenger_lines").where(F.col("source_file").startswith(prefix))
    batches = _batches(ctx, lines, dataset)
    _stage(ctx, "stg_passengers", C.scan_passengers(lines).select(
        "source_file", F.col("line_no").alias("source_row"), F.lit(dataset).alias("dataset_name"), *C.PASSENGER_COLUMNS,
        F.col("line").alias("raw_line")), batches)
    cleaned = C.clean_passengers(lines, ctx.feeds.fix_rules, C.PER_FILE, ctx.options, _stage_rules(ctx, dataset))
    cleaned = C.Cleaned(dataset, cleaned.annotated, cleaned.values)
    attrs = ["full_name", "email", "loyalty_status"]
    changes = _scd2_changes(cleaned, batches, "passenger_id", attrs)
    outdated = outdated_per_batch(ctx.txn.read("dim_passenger"), changes, "passenger_id")
    ctx.txn.replace("dim_passenger", scd2_apply(ctx.txn.read("dim_passenger"), changes, "passenger_id", attrs,
                                                "passenger_sk"))
    loaded = loaded_per_batch(ctx.txn.read("dim_passenger"), batches, "batch_id")
    _record(ctx, dataset, cleaned, batches, loaded, outdated)


# --------------------------------------------------------------------------- flights


def current_versions(ctx: LoadContext, table: str, key: str, sk: str) -> DataFrame:
    """(key, surrogate key) of the current version of every member."""
    return ctx.txn.read(table).where(F.col("is_current")).select(key, sk)


def load_flights(ctx: LoadContext) -> None:
    feed = ctx.feeds.feed("flight_feed")
    batches = _batches(ctx, feed, "flights")
    _stage(ctx, "stg_flights", feed, batches)
    airlines = prove_small(current_versions(ctx, "dim_airline", "airline_key", "airline_sk"))
    airports = prove_small(current_versions(ctx, "dim_airport", "airport_key", "airport_sk"))
    cleaned = C.clean_flights(feed, airlines, airports, ctx.feeds.fix_rules, C.PER_FILE, _stage_rules(ctx, "flights"))
    incoming = (
        cleaned.clean()
        .join(batches, "source_file")
        .join(bounded_broadcast(airlines), "airline_key", "left")
        .join(bounded_broadcast(keep_small(airports, lambda d: d.withColumnsRenamed(
            {"airport_key": "origin_airport_key", "airport_sk": "origin_airport_sk"}))), "origin_airport_key", "left")
        .join(bounded_broadcast(keep_small(airports, lambda d: d.withColumnsRenamed(
            {"airport_key": "destination_airport_key", "airport_sk": "destination_airport_sk"}))),
              "destination_airport_key", "left")
        .select(
            surrogate_key(F.col("flight_key")).alias("flight_sk"),
            "flight_key", "airline_sk", "origin_airport_sk", "destination_airport_sk", "aircraft_type",
            "batch_id", "source_file", "source_row",
        )
    )
    ctx.txn.replace("dim_flight", upsert_latest(ctx.txn.read("dim_flight"), incoming, "flight_key"))
    ctx.touched.append(cleaned.clean().select("flight_key"))
    loaded = loaded_per_batch(ctx.txn.read("dim_flight"), batches)
    _record(ctx, "flights", cleaned, batches, loaded)


# --------------------------------------------------------------------------- sales


def upsert_fact(ctx: LoadContext, fact: str, incoming: DataFrame) -> set[int]:
    """Upsert tickets, rewriting only the months that hold one of them before or after; returns these months."""
    txn = ctx.txn
    incoming = txn.work(f"{fact}_incoming", incoming)
    stored = txn.read(fact).select("transaction_id", "date_key", "flight_sk").join(
        incoming.select("transaction_id").distinct(), "transaction_id", "left_semi")
    stored = txn.work(f"{fact}_stored", stored)
    months = txn.parts_with(fact, incoming.select("date_key").union(stored.select("date_key")))
    latest = upsert_latest(txn.read(fact, months), incoming, "transaction_id", stage=lambda df: txn.work(f"{fact}_repeated", df))
    txn.replace(fact, latest, months)
    flights = incoming.select("flight_sk").union(stored.select("flight_sk")).distinct()
    ctx.touched.append(txn.read("dim_flight").join(flights, "flight_sk", "left_semi").select("flight_key"))
    return months


def load_sales(ctx: LoadContext, channel: str) -> None:
    feed_name = "agency_ticket_feed" if channel == "agency_sales" else "corporate_ticket_feed"
    fact = FACT_OF_CHANNEL[channel]
    feed = ctx.feeds.feed(feed_name)
    batches = _batches(ctx, feed, channel)
    date_col = "transaction_date" if channel == "agency_sales" else "date_key"
    pass_col = "passenger_id" if channel == "agency_sales" else "passenger_key"
    flight_col = "flight_id" if channel == "agency_sales" else "flight_key"
    _stage(ctx, f"stg_{channel}", feed.select(
        "source_file", "source_row", F.lit(channel).alias("dataset_name"), "transaction_id",
        F.col(date_col).alias("transaction_date"), F.col(pass_col).alias("passenger_id"),
        F.col(flight_col).alias("flight_key"), "ticket_price", "taxes", "baggage_fees", "total_amount",
    ), batches)
    passengers = prove_small(current_versions(ctx, "dim_passenger", "passenger_id", "passenger_sk"))
    flights = prove_small(ctx.txn.read("dim_flight").select("flight_key", "flight_sk"))
    cleaned = C.clean_sales(feed, channel, passengers, flights, ctx.feeds.fix_rules, C.PER_FILE, ctx.options,
                            _stage_rules(ctx, channel))
    incoming = (
        cleaned.clean()
        .join(batches, "source_file")
        .join(passengers, "passenger_id")
        .select(
            "transaction_id", "date_key", "transaction_date", "passenger_sk",
            surrogate_key(F.col("flight_key")).alias("flight_sk"),
            "ticket_price", "taxes", "baggage_fees", "total_amount", "batch_id", "source_file", "source_row",
        )
    )
    months = upsert_fact(ctx, fact, incoming)
    loaded = loaded_per_batch(ctx.txn.read(fact, months), batches)
    _record(ctx, channel, cleaned, batches, loaded)


# --------------------------------------------------------------------------- status events


def store_events(txn: Transaction, events: DataFrame) -> set[int]:
    """Append events to the log and bring their flights' last status up to date; returns the parts of these flights."""
    txn.append("flight_status_events", events)
    parts = txn.parts_with("flight_last_status", events)
    known = txn.read("flight_last_status", parts)
    last = latest_per_key(known.unionByName(events.select(known.columns)), "flight_key", known.columns[1:], ["event_time", "load_seq", "position"])
    txn.replace("flight_last_status", last, parts)
    return parts


def load_status_events(ctx: LoadContext) -> None:
    feed = ctx.feeds.feed("status_feed")
    batches = _batches(ctx, feed, "flight_status_events")
    _stage(ctx, "stg_flight_status_events", feed, batches)
    flights = prove_small(ctx.txn.read("dim_flight").select("flight_key"))
    cleaned = C.clean_flight_events(feed, flights, C.PER_FILE, _stage_rules(ctx, "events"))
    incoming = cleaned.clean().join(batches, "source_file").select(
        "flight_key", "event_time", "status", "delay_minutes", F.lit("FILE").alias("source"), "batch_id",
        F.col("batch_id").alias("load_seq"), F.col("source_row").alias("position"), "source_file", "source_row",
    )
    key = ["flight_key", "event_time", "status"]
    # Only months that the files hold events of can have these events already.
    incoming = ctx.txn.work("incoming_events", incoming)
    log = ctx.txn.read("flight_status_events", ctx.txn.parts_with("flight_status_events", incoming))
    appended = ctx.txn.work("appended_events", append_first(log, incoming, key))
    store_events(ctx.txn, appended)
    ctx.touched.append(appended.select("flight_key"))
    loaded = appended.groupBy("batch_id").agg(F.count("*").alias("rows_loaded"))
    _record(ctx, "flight_status_events", cleaned, batches, loaded)


# --------------------------------------------------------------------------- marts and ledger


def refresh_marts(ctx: LoadContext) -> tuple[DataFrame, DataFrame]:
    """Replace both marts in full from the warehouse as this transaction sees it."""
    ctx.txn.replace("mart_passenger_ticket", ticket_mart(ctx.txn.read, ctx.threshold), scattered=True)
    ticket = ctx.txn.read("mart_passenger_ticket")
    ctx.txn.replace("mart_sales_summary", monthly_summary(ticket))
    return ticket, ctx.txn.read("mart_sales_summary")


def refresh_touched(ctx: LoadContext) -> None:
    """Bring both marts up to date with what this load has changed; other flights' tickets keep their files.

    Passengers, airlines and airports change nothing here: tickets and flights stay bound to the versions they were loaded with.
    """
    txn, mart = ctx.txn, "mart_passenger_ticket"
    if not txn.tables.get(mart):
        refresh_marts(ctx)
        return
    if not ctx.touched:
        return
    parts = txn.parts_with(mart, _union_all(ctx.touched))
    flights = txn.read("dim_flight").select("flight_key").filter(F.expr(PART_OF[mart]).isin(parts))
    _replace_tickets(txn, parts, ticket_mart_of_flights(txn.read, flights, ctx.threshold), scattered=True)


def refresh_status(txn: Transaction, events: DataFrame, parts: set[int], threshold: int) -> None:
    """Bring both marts up to date with new events, whose flights lie in ``parts``, from the last status alone."""
    latest = txn.read("flight_last_status", parts).join(events.select("flight_key").distinct(), "flight_key", "left_semi")
    _replace_tickets(txn, parts, with_new_status(txn.read("mart_passenger_ticket", parts), latest, threshold))


def _replace_tickets(txn: Transaction, parts: set[int], tickets: DataFrame, scattered: bool = False) -> None:
    """Replace parts of the ticket mart, and change the summary by the difference."""
    before = txn.read("mart_passenger_ticket", parts)
    txn.replace("mart_passenger_ticket", tickets, parts, scattered)
    after = txn.read("mart_passenger_ticket", parts)
    txn.replace("mart_sales_summary", changed_summary(txn.read("mart_sales_summary"), before, after))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out


def write_logs(ctx: LoadContext) -> None:
    """Write the quarantine, the repair log and, last, the ledger rows of every batch."""
    if ctx.rejects:
        ctx.txn.append("rejected_records", _union_all(ctx.rejects))
    if ctx.repairs:
        ctx.txn.append("repair_log", _union_all(ctx.repairs))
    if ctx.ledgers:
        ledger = _union_all(ctx.ledgers).withColumn("completed_at", F.localtimestamp())
        ctx.txn.append("ingestion_batches", ledger)


STEPS: dict[str, Callable[[LoadContext], None]] = {
    "calendar": load_calendar,
    "airlines": load_airlines,
    "airports": load_airports,
    "passengers": lambda ctx: load_passengers(ctx, updates=False),
    "flights": load_flights,
    "corporate_sales": lambda ctx: load_sales(ctx, "corporate_sales"),
    "agency_sales": lambda ctx: load_sales(ctx, "agency_sales"),
    "passenger_updates": lambda ctx: load_passengers(ctx, updates=True),
    "flight_status_events": load_status_events,
}
BOOTSTRAP_ORDER = tuple(STEPS)


def run_load(spark: SparkSession, store: WarehouseStore, feeds: FeedTables, steps=BOOTSTRAP_ORDER,
             reset: bool = False, refresh: bool = True, options: CleaningOptions = CleaningOptions(),
             threshold: int = DEFAULT_THRESHOLD_MINUTES, record_failure: bool = True,
             delivered: dict[str, list[str]] | None = None,
             refused: list[tuple[str, str | None]] | None = None, rebuild_marts: bool = False) -> DataFrame:
    """Run load steps in order inside one transaction and commit; returns the new ledger rows.

    The run is all or nothing. If it fails, its files are loaded again in halves, and halves of these, until
    each file that fails is found: only these get a ``FAILED`` ledger row and change nothing else, all others
    are loaded, and then the first failure is raised. Without ``record_failure`` it is raised at once. ``delivered`` names the files of each step
    where they are known beforehand. ``refused`` files (name, dataset) only get
    a ``FAILED`` ledger row.
    """
    txn = store.begin()
    if reset:
        txn.reset()
    previous = txn.read("ingestion_batches").agg(F.max("batch_id")).first()[0] or 0
    ctx = LoadContext(spark, feeds, txn, options, threshold, next_batch_id=previous + 1,
                      delivered=delivered or {})
    try:
        for name in steps:
            STEPS[name](ctx)
        if refresh:
            (refresh_marts if rebuild_marts else refresh_touched)(ctx)
        if refused:
            rows = [(ctx.next_batch_id + i, dataset, name, 0, 0, 0) for i, (name, dataset) in enumerate(refused)]
            ctx.next_batch_id += len(rows)
            ctx.ledgers.append(ledger_rows(ctx, rows, "FAILED"))
        new_ids = (previous + 1, ctx.next_batch_id - 1)
        write_logs(ctx)
        txn.commit()
    except Exception:
        if record_failure:
            for step in steps:
                _load_in_halves(spark, store, feeds, step, delivered, options, threshold)
            if refresh or refused:
                run_load(spark, store, feeds, (), refresh=refresh, threshold=threshold, record_failure=False, refused=refused, rebuild_marts=True)
        raise
    return store.read("ingestion_batches").where(F.col("batch_id").between(*new_ids))


FEED_OF_STEP = {
    "airlines": ("airline_feed", None),
    "airports": ("airport_lines", None),
    "passengers": ("passenger_lines", MASTER_PREFIX),
    "flights": ("flight_feed", None),
    "corporate_sales": ("corporate_ticket_feed", None),
    "agency_sales": ("agency_ticket_feed", None),
    "passenger_updates": ("passenger_lines", UPDATE_PREFIX),
    "flight_status_events": ("status_feed", None),
}


class SomeFiles:
    """Feeds cut down to some of their files; everything else is as in the feeds given."""

    def __init__(self, feeds: FeedTables, names: list[str]):
        self.feeds = feeds
        self.names = names

    def __getattr__(self, name: str):
        return getattr(self.feeds, name)

    def feed(self, name: str) -> DataFrame:
        return self.feeds.feed(name).filter(F.col("source_file").isin(self.names))


def _load_in_halves(spark: SparkSession, store: WarehouseStore, feeds: FeedTables, step: str,
                    delivered: dict[str, list[str]] | None, options: CleaningOptions, threshold: int) -> None:
    """Load the files of one step in as few commits as their failures allow, and record the files that fail."""
    def load(some: FeedTables | SomeFiles, names: list[str] | None) -> None:
        run_load(spark, store, some, (step,), refresh=False, options=options, threshold=threshold, record_failure=False,
                 delivered={step: names} if names else None)

    if step not in FEED_OF_STEP:
        load(feeds, None)
        return
    table, prefix = FEED_OF_STEP[step]
    try:
        names = (delivered or {}).get(step) or sorted(
            row[0] for row in feeds.feed(table).select("source_file").distinct().collect() if row[0].startswith(prefix or ""))
    except Exception:
        # The delivery itself is unreadable: one row for the whole feed.
        _record_failure(spark, store, step, table)
        return
    waiting = [names]
    while waiting:
        some = waiting.pop()
        try:
            load(SomeFiles(feeds, some), some)
        except Exception:
            if len(some) == 1:
                _record_failure(spark, store, step, some[0])
            else:
                # The first half comes next, so files still apply in the order of their names.
                waiting += [some[len(some) // 2 :], some[: len(some) // 2]]


def _record_failure(spark: SparkSession, store: WarehouseStore, step: str, name: str) -> None:
    """A ``FAILED`` ledger row for one file, in a commit of its own."""
    txn = store.begin()
    last = txn.read("ingestion_batches").agg(F.max("batch_id")).first()[0] or 0
    ctx = LoadContext(spark, None, txn)
    ctx.ledgers.append(ledger_rows(ctx, [(last + 1, step, name, 0, 0, 0)], "FAILED"))
    write_logs(ctx)
    txn.commit()


def bootstrap(spark: SparkSession, store: WarehouseStore, feeds: FeedTables, reset: bool = False,
              options: CleaningOptions = CleaningOptions(),
              threshold: int = DEFAULT_THRESHOLD_MINUTES) -> DataFrame:
    """Build the warehouse from all feeds in the fixed order, refresh the marts once.

    Returns the row counts of the dimensions, facts and ticket mart.
    """
    from ticketlake.plans.reports import table_row_counts

    run_load(spark, store, feeds, BOOTSTRAP_ORDER, reset=reset, options=options, threshold=threshold,
             record_failure=False)
    return table_row_counts(store.read)
