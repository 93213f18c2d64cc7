"""Runnable jobs: each takes a Spark session and the folder holding the feed
tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that report on the warehouse build it first from the folder's feeds
(``warehouse_for``): the build runs once per session and folder, into a
folder below the cluster's shared checkpoint location, and later jobs read
the committed tables. Every job reads the whole feeds.
"""

from __future__ import annotations

import hashlib
import threading
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.config import DEFAULT_ALLIANCE, DEFAULT_THRESHOLD_MINUTES, LOYALTY_TIERS, CleaningOptions
from ticketlake.functions import (
    date_key,
    eligibility,
    full_match,
    money_text,
    norm_text,
    norm_title,
    norm_upper,
    normalize_status,
    parse_date,
    parse_delay,
    parse_money,
    parse_timestamp,
    record_hash,
    sales_passenger_crosswalk,
    strip_passenger_zeros,
    valid_passenger_key,
)
from ticketlake.operators.lookups import fix_by_key_and_value, fix_by_value, lookup, rules_for
from ticketlake.operators.prefix_join import longest_prefix
from ticketlake.plans import cleaning as C
from ticketlake.plans import deliveries as D
from ticketlake.plans import marts as M
from ticketlake.plans import reports as R
from ticketlake.plans import warehouse as W
from ticketlake.session import materialize, scratch_path
from ticketlake.sinks.store import WarehouseStore
from ticketlake.sources.contract import source_contract as gate_files
from ticketlake.sources.delivered_files import gate_deliveries, scan_records
from ticketlake.sources.lines import wrapped_scan
from ticketlake.sources.tables import FeedTables, keep_small, prove_small
from ticketlake.streaming import status_stream as S

_LOCK = threading.RLock()
_CACHE: dict[tuple, object] = {}


def _key(spark: SparkSession, source_dir: str, name: str) -> tuple:
    """Results are kept for as long as the feed files stay as they are."""
    return (spark.sparkContext.applicationId, _fingerprint(spark, source_dir), name)


def _memo(spark: SparkSession, source_dir: str, name: str, build):
    key = _key(spark, source_dir, name)
    with _LOCK:
        if key not in _CACHE:
            _CACHE[key] = build()
        return _CACHE[key]


def feeds(spark: SparkSession, source_dir: str) -> FeedTables:
    return _memo(spark, source_dir, "feeds", lambda: FeedTables(spark, source_dir))


def _fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Identifies a build: the feed files (path, size, modification time) and this library's code."""
    from ticketlake.sources.tables import FEED_TABLES, RULE_TABLES

    digest = hashlib.sha256(source_dir.rstrip("/").encode())
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in (*FEED_TABLES, *RULE_TABLES):
        path = jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        for status in fs.listStatus(path) if fs.exists(path) else ():
            digest.update(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}".encode())
    digest.update(_code_digest())
    return digest.hexdigest()[:20]


@lru_cache(maxsize=1)
def _code_digest() -> bytes:
    return hashlib.sha256(b"".join(code.read_bytes() for code in sorted(Path(__file__).resolve().parents[1].rglob("*.py")))).digest()


def _committed(store: WarehouseStore) -> bool:
    return store.commit_number > 0 and store.read("ingestion_batches").limit(1).count() > 0


def warehouse_for(spark: SparkSession, source_dir: str) -> WarehouseStore:
    """The warehouse bootstrapped from ``source_dir``.

    Built once per session and folder. When the session names a shared
    ``spark.checkpoint.dir``, the build lives at a path derived from the
    feeds and the library code, so later sessions reuse a committed build of
    the same inputs instead of loading them again.
    """
    def build() -> WarehouseStore:
        shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if shared:
            store = WarehouseStore(spark, f"{shared.rstrip('/')}/ticketlake-warehouses/"
                                          f"{_fingerprint(spark, source_dir)}")
            if _committed(store):
                return store
        else:
            tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
            store = WarehouseStore(spark, scratch_path(spark, f"warehouse-{tag}"))
        W.bootstrap(spark, store, feeds(spark, source_dir))
        return store
    return _memo(spark, source_dir, "warehouse", build)


def _read(spark: SparkSession, source_dir: str):
    return warehouse_for(spark, source_dir).read


# --------------------------------------------------------------------------- shared clean results


@dataclass
class FeedCleaning:
    airlines: C.Cleaned
    airports: C.Cleaned
    passengers: C.Cleaned
    flights: C.Cleaned


def _cleaning(spark: SparkSession, source_dir: str, scope=C.PER_FILE) -> FeedCleaning:
    """Clean airlines, airports, master passengers and flights; key sets are materialised."""
    def build() -> FeedCleaning:
        f = feeds(spark, source_dir)
        airlines = C.clean_airlines(f.feed("airline_feed"), scope)
        airports = C.clean_airports(f.feed("airport_lines"), f.airport_defaults, f.country_aliases,
                                    f.airport_seeds, scope)
        airlines = C.Cleaned("airlines", materialize(spark, airlines.annotated, "airlines"), airlines.values)
        airports = C.Cleaned("airports", materialize(spark, airports.annotated, "airports"), airports.values)
        masters = f.feed("passenger_lines").where(F.col("source_file").startswith(W.MASTER_PREFIX))
        passengers = C.clean_passengers(masters, f.fix_rules, scope)
        passengers = C.Cleaned("passengers", materialize(spark, passengers.annotated, "passengers"),
                               passengers.values)
        airline_keys = prove_small(airlines.clean().select("airline_key"))
        airport_keys = prove_small(airports.clean().select("airport_key"))
        flights = C.clean_flights(f.feed("flight_feed"), airline_keys, airport_keys, f.fix_rules, scope)
        flights = C.Cleaned("flights", materialize(spark, flights.annotated, "flights"), flights.values)
        return FeedCleaning(airlines, airports, passengers, flights)
    return _memo(spark, source_dir, f"cleaning-{len(scope)}", build)


def _sales(spark: SparkSession, source_dir: str, channel: str, scope=C.PER_FILE) -> C.Cleaned:
    def build() -> C.Cleaned:
        base = _cleaning(spark, source_dir, scope)
        f = feeds(spark, source_dir)
        table = "agency_ticket_feed" if channel == "agency_sales" else "corporate_ticket_feed"
        return C.clean_sales(f.feed(table), channel, base.passengers.clean(), base.flights.clean(),
                             f.fix_rules, scope, stage=lambda d: materialize(spark, d, channel))
    return _memo(spark, source_dir, f"{channel}-{len(scope)}", build)


def _events(spark: SparkSession, source_dir: str, scope=C.PER_FILE) -> C.Cleaned:
    def build() -> C.Cleaned:
        base = _cleaning(spark, source_dir, scope)
        cleaned = C.clean_flight_events(feeds(spark, source_dir).feed("status_feed"), base.flights.clean(), scope)
        return C.Cleaned(cleaned.dataset, materialize(spark, cleaned.annotated, "events"), cleaned.values)
    return _memo(spark, source_dir, f"events-{len(scope)}", build)


# --------------------------------------------------------------------------- cleaning jobs


def clean_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airline master rows: clean values or the first failing rule's reason."""
    return _cleaning(spark, source_dir).airlines.rows()


def clean_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean airports (feed and added seeds) with their origin."""
    return _cleaning(spark, source_dir).airports.clean().select(
        "airport_key", "airport_name", "city", "country", "origin")


def clean_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passenger master and update lines: clean values or the reason."""
    f = feeds(spark, source_dir)
    cleaned = C.clean_passengers(f.feed("passenger_lines"), f.fix_rules, C.PER_FILE)
    return cleaned.rows().select("source_file", F.col("source_row").alias("line_no"), "passenger_id", "full_name",
                                 "email", "loyalty_status", "reason")


def clean_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cleaning(spark, source_dir).flights.rows()


SALES_OUT = ("source_file", "source_row", "transaction_id", "transaction_date", "passenger_id", "flight_key",
             "ticket_price", "taxes", "baggage_fees", "total_amount", "reason")


def clean_corporate_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sales(spark, source_dir, "corporate_sales").rows().select(*SALES_OUT)


def clean_agency_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sales(spark, source_dir, "agency_sales").rows().select(*SALES_OUT)


def clean_flight_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _events(spark, source_dir).rows()


def first_valid_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agency rows with an integer id, flagged when an earlier valid row of the file claimed the id."""
    a = _sales(spark, source_dir, "agency_sales").annotated
    return a.where(F.col("transaction_id").isNotNull()).select(
        "source_file", "source_row", "transaction_id", "is_duplicate")


def collapse_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airport key among valid lines: the kept line, later repeats, and whether a name differs."""
    a = _cleaning(spark, source_dir).airports.annotated
    valid = a.where(F.col("reason").isNull() & ~F.col("is_added"))
    return valid.groupBy("airport_key").agg(
        F.min("source_row").alias("kept_line_no"),
        (F.count("*") - 1).alias("collapsed"),
        (F.count_distinct("airport_name") > 1).alias("name_differs"),
    )


def seed_missing_members(spark: SparkSession, source_dir: str) -> DataFrame:
    a = _cleaning(spark, source_dir).airports.annotated
    return a.where(F.col("is_added")).select("airport_key", "airport_name", "city", "country", "source_row")


# --------------------------------------------------------------------------- column jobs


def normalize_text(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = feeds(spark, source_dir).feed("airline_feed")
    return feed.select("source_file", "source_row", norm_upper("airline_key").alias("airline_key"),
                       norm_text("airline_name").alias("airline_name"), norm_text("alliance").alias("alliance"))


def record_hash_job(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = feeds(spark, source_dir).feed("airline_feed")
    return feed.select("source_file", "source_row", record_hash("airline_name", "alliance").alias("record_hash"))


def standardize_money(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = feeds(spark, source_dir).feed("agency_ticket_feed")
    amount, reason = parse_money(F.col("ticket_price"))
    return feed.select("source_file", "source_row", amount.alias("ticket_price"), reason.alias("reason"))


def standardize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = feeds(spark, source_dir).feed("agency_ticket_feed")
    d, reason = parse_date(F.col("transaction_date"))
    return feed.withColumn("_d", d).select("source_file", "source_row", F.col("_d").alias("transaction_date"),
                                           date_key(F.col("_d")).alias("date_key"), reason.alias("reason"))


def standardize_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = feeds(spark, source_dir).feed("status_feed")
    ts, reason = parse_timestamp(F.col("event_time"))
    return feed.select("source_file", "source_row", ts.alias("event_time"), reason.alias("reason"))


def standardize_integers(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = feeds(spark, source_dir).feed("status_feed")
    delay, ok = parse_delay(F.col("delay_minutes"))
    return feed.select("source_file", "source_row", delay.alias("delay_minutes"), ok.alias("is_valid"))


def _airport_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    f = feeds(spark, source_dir)
    return C.scan_airports(f.feed("airport_lines"), f.airport_defaults)


def standardize_country(spark: SparkSession, source_dir: str) -> DataFrame:
    f = feeds(spark, source_dir)
    scan = _airport_scan(spark, source_dir).where(F.col("raw").isNull())
    scan = scan.withColumn("_c", norm_text("country"))
    aliases = keep_small(f.country_aliases, lambda d: d.select(F.upper(norm_text("alias")).alias("alias"),
                                                               "canonical"))
    out = lookup(scan, aliases, F.upper(F.col("_c")), "alias", {"canonical": "_canonical"})
    return out.select("source_file", "line_no", F.coalesce("_canonical", "_c").alias("country"),
                      F.col("_canonical").isNotNull().alias("changed"))


def _passenger_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return wrapped_scan(feeds(spark, source_dir).feed("passenger_lines"), C.PASSENGER_COLUMNS)


def normalize_passenger_key(spark: SparkSession, source_dir: str,
                            options: CleaningOptions = CleaningOptions()) -> DataFrame:
    f = feeds(spark, source_dir)
    scan = _passenger_scan(spark, source_dir).where(F.col("raw").isNull()).withColumn(
        "_k", norm_text("passenger_key"))
    scan = fix_by_value(scan, rules_for(f.fix_rules, "passengers", "passenger_id"), F.col("_k"), "_pk")
    repaired = strip_passenger_zeros(F.coalesce(F.col("_pk_new"), F.col("_k")))
    valid = valid_passenger_key(repaired, options.passenger_key_digits)
    return scan.select(
        "source_file", "line_no",
        F.when(valid, repaired).alias("passenger_id"),
        F.when(valid & (repaired != F.col("_k")), F.lit("Normalized passenger key")).alias("note"),
        F.when(~valid, F.concat(F.lit("Invalid passenger key: "), F.col("_k"))).alias("reason"),
    )


def map_sales_passenger_id(spark: SparkSession, source_dir: str,
                           options: CleaningOptions = CleaningOptions()) -> DataFrame:
    f = feeds(spark, source_dir)
    feed = f.feed("agency_ticket_feed").withColumn("_p", norm_text("passenger_id"))
    feed = fix_by_value(feed, rules_for(f.fix_rules, "sales", "passenger_id"), F.col("_p"), "_px")
    mapped = F.coalesce(F.col("_px_new"),
                        sales_passenger_crosswalk(F.col("_p"), options.sales_id_digits, options.sales_id_offset))
    reason = F.when(F.col("_p") == "", F.lit("Missing passenger ID")).when(
        mapped.isNull(), F.concat(F.lit("Invalid sales passenger ID: "), F.col("_p")))
    return feed.select("source_file", "source_row", F.when(reason.isNull(), mapped).alias("passenger_id"),
                       reason.alias("reason"))


def normalize_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = feeds(spark, source_dir).feed("status_feed")
    status = normalize_status(F.col("status"))
    return feed.select("source_file", "source_row", status.alias("status"),
                       status.isin("ON_TIME", "DELAYED", "CANCELLED").alias("valid"))


def disruption_eligibility(spark: SparkSession, source_dir: str,
                           threshold: int = DEFAULT_THRESHOLD_MINUTES) -> DataFrame:
    clean = _events(spark, source_dir).clean()
    ok, reason = eligibility(F.col("status"), F.col("delay_minutes"), threshold)
    return clean.select("source_file", "source_row", ok.alias("is_eligible"), reason.alias("eligibility_reason"))


# --------------------------------------------------------------------------- checks and repairs


def reject_structural_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    scan = _passenger_scan(spark, source_dir)
    reason = F.when(F.col("raw").isNotNull(), F.lit("Non-data marker row")).when(
        norm_text("passenger_key") == "PassengerKey", F.lit("Repeated header row"))
    return scan.select("source_file", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def _filled_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    f = feeds(spark, source_dir)
    scan = _airport_scan(spark, source_dir).where(F.col("raw").isNull())
    scan = scan.withColumn("_key", norm_upper("airport_key")).withColumn("_city", norm_text("city")).withColumn(
        "_country", norm_text("country"))
    scan = lookup(scan, f.airport_defaults, F.col("_key"), "airport_key",
                  {"city": "_def_city", "country": "_def_country"})
    city_fill = (F.col("_city") == "") & F.col("_def_city").isNotNull()
    country_fill = (F.col("_country") == "") & F.col("_def_country").isNotNull()
    return scan.select(
        "*",
        F.when(city_fill, F.col("_def_city")).otherwise(F.col("_city")).alias("_city_f"),
        F.when(country_fill, F.col("_def_country")).otherwise(F.col("_country")).alias("_country_f"),
        city_fill.alias("_city_filled"),
        country_fill.alias("_country_filled"),
    )


def check_required(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _filled_airports(spark, source_dir).where(full_match(F.col("_key"), "[A-Z]{3}"))
    reason = (F.when(norm_text("airport_name") == "", F.lit("Missing airport name"))
              .when(F.col("_city_f") == "", F.lit("Missing city"))
              .when(F.col("_country_f") == "", F.lit("Missing country")))
    return df.select("source_file", "line_no", reason.alias("reason"))


def fill_keyed_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _filled_airports(spark, source_dir)
    return df.select("source_file", "line_no", F.col("_city_f").alias("city"), F.col("_country_f").alias("country"),
                     F.col("_city_filled").alias("city_filled"), F.col("_country_filled").alias("country_filled"))


def check_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    scan = _passenger_scan(spark, source_dir).where(F.col("raw").isNull())
    email = F.lower(norm_text("email"))
    ok = F.col("email").isNotNull() & full_match(email, r"[^@\s]+@[^@\s]+\.[^@\s]+")
    return scan.select("source_file", "line_no", ok.alias("email_ok"))


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    scan = _passenger_scan(spark, source_dir).where(F.col("raw").isNull())
    tier = norm_title("loyalty_status")
    return scan.select("source_file", "line_no", tier.alias("loyalty_status"),
                       tier.isin(*LOYALTY_TIERS).alias("loyalty_ok"))


def check_row_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = feeds(spark, source_dir).feed("flight_feed")
    return feed.select("source_file", "source_row",
                       (norm_upper("origin_airport_key") == norm_upper("destination_airport_key")).alias(
                           "same_airport"))


def fill_constant_default(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = feeds(spark, source_dir).feed("airline_feed")
    a = norm_text("alliance")
    return feed.select("source_file", "source_row",
                       F.when(a == "", F.lit(DEFAULT_ALLIANCE)).otherwise(a).alias("alliance"),
                       (a == "").alias("filled"))


def apply_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    f = feeds(spark, source_dir)
    feed = f.feed("flight_feed").withColumn("_key", norm_upper("flight_key")).withColumn(
        "_origin", norm_upper("origin_airport_key"))
    feed = fix_by_key_and_value(feed, rules_for(f.fix_rules, "flights", "origin_airport_key"), F.col("_key"),
                                F.col("_origin"), "_of")
    return feed.select("source_file", "source_row",
                       F.coalesce("_of_new", "_origin").alias("origin_airport_key"),
                       (F.col("_of_new").isNotNull() & F.col("_of_reason").isNotNull()).alias("corrected"))


def reconcile_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = feeds(spark, source_dir).feed("agency_ticket_feed")
    parts = {}
    for name in ("ticket_price", "taxes", "baggage_fees", "total_amount"):
        amount, reason = parse_money(F.col(name))
        feed = feed.withColumn(f"_{name}", amount)
        parts[name] = F.col(f"_{name}")
    total = (parts["ticket_price"] + parts["taxes"] + parts["baggage_fees"]).try_cast("decimal(12,2)")
    return feed.where(F.col("_ticket_price").isNotNull() & F.col("_taxes").isNotNull()
                      & F.col("_baggage_fees").isNotNull() & F.col("_total_amount").isNotNull()).select(
        "source_file", "source_row", total.alias("total_amount"), F.col("_total_amount").alias("source_total"),
        (F.col("_total_amount") != total).alias("mismatch"))


def zero_on_time_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = feeds(spark, source_dir).feed("status_feed")
    delay, ok = parse_delay(F.col("delay_minutes"))
    feed = feed.withColumn("_delay", delay).withColumn("_ok", ok)
    return feed.where((normalize_status(F.col("status")) == "ON_TIME") & F.col("_ok") & (F.col("_delay") >= 0)).select(
        "source_file", "source_row", F.lit(0).alias("delay_minutes"), (F.col("_delay") > 0).alias("repaired"))


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    mapped = map_sales_passenger_id(spark, source_dir).where(F.col("passenger_id").isNotNull())
    known = _cleaning(spark, source_dir).passengers.clean().select(
        F.col("passenger_id").alias("_known")).distinct()
    return mapped.join(known, F.col("passenger_id") == F.col("_known"), "left").select(
        "source_file", "source_row", "passenger_id", F.col("_known").isNotNull().alias("known"))


def infer_flight_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    keys = feeds(spark, source_dir).feed("flight_feed").select(norm_upper("flight_key").alias("flight_key")).distinct()
    airlines = prove_small(_cleaning(spark, source_dir).airlines.clean().select("airline_key"))
    return longest_prefix(keys, F.col("flight_key"), airlines, "airline_key", "airline_key")


# --------------------------------------------------------------------------- scans and sources


def csv_ragged_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return _airport_scan(spark, source_dir)


def csv_wrapped_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return _passenger_scan(spark, source_dir)


def source_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    f = feeds(spark, source_dir)
    return gate_files(f.feed("passenger_lines").unionByName(f.feed("airport_lines")))


def stage_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales row as received, read back from the staging tables written per batch."""
    read = _read(spark, source_dir)
    out = read("stg_corporate_sales").unionByName(read("stg_agency_sales"))
    return out.select("dataset_name", "source_file", "source_row", "transaction_id", "transaction_date",
                      "passenger_id", "flight_key", "ticket_price", "taxes", "baggage_fees", "total_amount")


def warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The warehouse catalogue: each table with its column count and row count."""
    from ticketlake.schemas import TABLES

    read = _read(spark, source_dir)
    frames = [read(t).agg(F.count("*").alias("row_count")).select(
        F.lit(t).alias("table_name"), F.lit(len(TABLES[t].fields)).alias("column_count"), "row_count")
        for t in TABLES]
    return R._union(frames)


# --------------------------------------------------------------------------- loads


# What each load step fills.
FILLED_BY = {
    "airlines": ("dim_airline", "stg_airlines"),
    "airports": ("dim_airport", "stg_airports"),
    "passengers": ("dim_passenger", "stg_passengers"),
    "passenger_updates": (),
    "flights": ("dim_flight", "stg_flights"),
    "corporate_sales": ("fact_corporate_sales", "stg_corporate_sales"),
    "agency_sales": ("fact_agency_sales", "stg_agency_sales"),
    "flight_status_events": ("flight_status_events", "flight_last_status", "stg_flight_status_events"),
}


def before_load(spark: SparkSession, source_dir: str, *steps: str) -> WarehouseStore:
    """A copy of the built warehouse as if ``steps`` had not run yet, marts included."""
    store = warehouse_for(spark, source_dir).fork(scratch_path(spark, "load"))
    txn = store.begin()
    txn.reset([table for step in steps for table in FILLED_BY[step]])
    ctx = W.LoadContext(spark, feeds(spark, source_dir), txn)
    if set(steps) & set(W.FACT_OF_CHANNEL):
        # Sales load after the passengers' master files and before their updates.
        txn.replace("dim_passenger", R.versions_of(txn.read("dim_passenger"), txn.read("ingestion_batches"), "passengers"))
        W.refresh_marts(ctx)
    txn.commit()
    return store


def _load(spark: SparkSession, source_dir: str, *steps: str) -> DataFrame:
    """Load one feed into a warehouse that lacks it; one row per file."""
    store = before_load(spark, source_dir, *steps)
    ledger = W.run_load(spark, store, feeds(spark, source_dir), steps, refresh=bool(set(steps) & {*W.FACT_OF_CHANNEL, "flight_status_events"}))
    return ledger.select("dataset_name", F.col("source_filename").alias("source_file"), "rows_received", "rows_loaded",
                         "rows_rejected", "rows_repaired", "status")


def load_airline_feed(spark, source_dir):
    return _load(spark, source_dir, "airlines")


def load_airport_feed(spark, source_dir):
    return _load(spark, source_dir, "airports")


def load_passenger_feed(spark, source_dir):
    return _load(spark, source_dir, "passengers", "passenger_updates")


def load_flight_feed(spark, source_dir):
    return _load(spark, source_dir, "flights")


def load_corporate_sales(spark, source_dir):
    return _load(spark, source_dir, "corporate_sales")


def load_agency_sales(spark, source_dir):
    return _load(spark, source_dir, "agency_sales")


def load_status_feed(spark, source_dir):
    return _load(spark, source_dir, "flight_status_events")


def bootstrap_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.table_row_counts(_read(spark, source_dir))


def refresh_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild both marts in full (a new commit) and return their row counts."""
    store = warehouse_for(spark, source_dir)
    txn = store.begin()
    ctx = W.LoadContext(spark, feeds(spark, source_dir), txn)
    W.refresh_marts(ctx)
    txn.commit()
    ticket = store.read("mart_passenger_ticket").agg(F.count("*").alias("ticket_rows"))
    summary = store.read("mart_sales_summary").agg(F.count("*").alias("summary_rows"))
    return ticket.withColumn("_one", F.lit(1)).join(summary.withColumn("_one", F.lit(1)), "_one").drop("_one")


# --------------------------------------------------------------------------- marts and reports


def union_sales(spark, source_dir):
    read = _read(spark, source_dir)
    return M.union_sales(read("fact_corporate_sales"), read("fact_agency_sales")).select(
        "source_type", "transaction_id", "total_amount")


def latest_flight_status(spark, source_dir):
    return M.latest_flight_status(_read(spark, source_dir)("flight_status_events"))


def attach_latest_status(spark, source_dir):
    read = _read(spark, source_dir)
    sales = M.union_sales(read("fact_corporate_sales"), read("fact_agency_sales"))
    flights = read("dim_flight").select("flight_sk", "flight_key")
    tickets = sales.join(flights, "flight_sk", "left")
    return M.attach_latest_status(tickets, M.latest_flight_status(read("flight_status_events"))).select(
        "source_type", "transaction_id", "flight_status", "delay_minutes")


def ticket_mart(spark, source_dir):
    return _read(spark, source_dir)("mart_passenger_ticket")


def monthly_sales_summary(spark, source_dir):
    return _read(spark, source_dir)("mart_sales_summary")


def dashboard_metrics(spark, source_dir):
    return R.dashboard_metrics(_read(spark, source_dir)("mart_passenger_ticket"))


def sales_rollup(spark, source_dir):
    read = _read(spark, source_dir)
    return R.sales_rollup(read("mart_passenger_ticket"), read("dim_date"))


def sales_cube(spark, source_dir):
    read = _read(spark, source_dir)
    return R.sales_cube(read("mart_passenger_ticket"), read("dim_date"))


def table_row_counts(spark, source_dir):
    return R.table_row_counts(_read(spark, source_dir))


def amount_mismatches(spark, source_dir):
    return R.amount_mismatches(_read(spark, source_dir))


def disruption_exposure(spark, source_dir):
    return R.disruption_exposure(_read(spark, source_dir)("mart_passenger_ticket"))


def multi_version_keys(spark, source_dir):
    return R.multi_version_keys(_read(spark, source_dir)("dim_passenger"))


def mart_reconciliation(spark, source_dir):
    return R.mart_reconciliation(_read(spark, source_dir))


def integrity_audit(spark, source_dir):
    return R.integrity_audit(_read(spark, source_dir))


def vw_current_passengers(spark, source_dir):
    return R.current_passengers(_read(spark, source_dir)("dim_passenger"))


def vw_passenger_scd_history(spark, source_dir):
    return R.passenger_scd_history(_read(spark, source_dir)("dim_passenger"))


def vw_ticket_data_mart(spark, source_dir):
    return R.ticket_data_view(_read(spark, source_dir)("mart_passenger_ticket"))


def vw_sales_hierarchy(spark, source_dir):
    return R.sales_hierarchy_view(_read(spark, source_dir)("mart_sales_summary"))


def scd2_dimensions(spark, source_dir):
    return R.passenger_scd_history(_read(spark, source_dir)("dim_passenger"))


def search_tickets(spark: SparkSession, source_dir: str, query: str | None = None, limit: int = 30) -> DataFrame:
    """Ticket search; without a query, searches for the busiest flight's key in lower case."""
    ticket = _read(spark, source_dir)("mart_passenger_ticket")
    if query is None:
        busiest = ticket.groupBy("flight_key").count().orderBy(F.desc("count"), "flight_key").first()
        query = busiest["flight_key"].lower() if busiest else ""
    return R.search_tickets(ticket, query, limit).select(
        "source_type", "transaction_id", "transaction_date", "passenger_id", "flight_key", "total_amount")


def passenger_history(spark: SparkSession, source_dir: str, passenger_id: str | None = None) -> DataFrame:
    """All versions of one passenger; without an id, the first passenger with more than one version."""
    dim = _read(spark, source_dir)("dim_passenger")
    if passenger_id is None:
        first = R.multi_version_keys(dim).first()
        passenger_id = first["passenger_id"] if first else ""
    return R.passenger_history(dim, passenger_id)


def recent_batches(spark, source_dir, limit: int = 50):
    return R.recent_batches(_read(spark, source_dir)("ingestion_batches"), limit).select(
        "dataset_name", "source_filename", "status", "rows_received", "rows_loaded", "rows_rejected")


def recent_rejections(spark, source_dir, limit: int = 100):
    return R.recent_rejections(_read(spark, source_dir)("rejected_records"), limit).select(
        "dataset_name", "source_file", "source_row", "reason")


def rejection_summary(spark, source_dir):
    return R.rejection_summary(_read(spark, source_dir)("rejected_records"))


def sales_by_period(spark, source_dir):
    return _read(spark, source_dir)("mart_sales_summary").orderBy("year", "month", "source_type").select(
        "year", "month", "source_type", "transaction_count", "total_sales")


def sales_report_labels(spark, source_dir):
    return R.sales_report_labels(_read(spark, source_dir)("mart_sales_summary"))


def flight_dimension_upsert(spark, source_dir):
    read = _read(spark, source_dir)
    airline = read("dim_airline").select("airline_sk", "airline_key")
    airport = read("dim_airport").select("airport_sk", "airport_key")
    return read("dim_flight").join(airline, "airline_sk").join(
        airport.withColumnsRenamed({"airport_sk": "origin_airport_sk", "airport_key": "origin_airport_key"}),
        "origin_airport_sk").join(
        airport.withColumnsRenamed({"airport_sk": "destination_airport_sk",
                                    "airport_key": "destination_airport_key"}), "destination_airport_sk").select(
        "flight_key", "airline_key", "origin_airport_key", "destination_airport_key", "aircraft_type")


def sales_fact_upsert(spark, source_dir):
    read = _read(spark, source_dir)
    return read("fact_agency_sales").join(read("dim_passenger").select("passenger_sk", "passenger_id"),
                                          "passenger_sk").join(
        read("dim_flight").select("flight_sk", "flight_key"), "flight_sk").select(
        "transaction_id", "transaction_date", "passenger_id", "flight_key", "ticket_price", "taxes",
        "baggage_fees", "total_amount", "source_file", "source_row")


def append_events(spark, source_dir):
    return _read(spark, source_dir)("flight_status_events").where(F.col("source") == "FILE").select(
        "flight_key", "event_time", "status", "delay_minutes", "source", "source_file", "source_row")


def quarantine_rejects(spark, source_dir):
    return _read(spark, source_dir)("rejected_records").where(F.col("dataset_name") == "agency_sales").select(
        "dataset_name", "source_file", "source_row", "reason", "raw_data")


def repair_log(spark, source_dir):
    return _read(spark, source_dir)("repair_log").where(F.col("dataset_name") == "airports").select(
        "source_row", "field", "old_value", "new_value")


def batch_ledger(spark, source_dir):
    return _read(spark, source_dir)("ingestion_batches").select(
        "dataset_name", "source_filename", "rows_received", "rows_loaded", "rows_rejected", "rows_repaired",
        "status", "started_at", "completed_at")


def resolve_surrogate_keys(spark, source_dir):
    read = _read(spark, source_dir)
    sales = M.union_sales(read("fact_corporate_sales"), read("fact_agency_sales"))
    return sales.join(read("dim_passenger").select("passenger_sk", "passenger_id",
                                                  F.col("effective_from").alias("passenger_effective_from")),
                      "passenger_sk").select("source_type", "transaction_id", "passenger_id",
                                             "passenger_effective_from")


# --------------------------------------------------------------------------- dry run and exports


DRY_RUN_DATASETS = ("airlines", "airports", "passengers", "passenger_updates", "flights", "corporate_sales",
                    "agency_sales", "flight_status_events")

EXPORT_COLUMNS = {
    "airlines": ("airline_key", "airline_name", "alliance"),
    "airports": ("airport_key", "airport_name", "city", "country"),
    "passengers": ("passenger_id", "full_name", "email", "loyalty_status"),
    "passenger_updates": ("passenger_id", "full_name", "email", "loyalty_status"),
    "flights": ("flight_key", "airline_key", "origin_airport_key", "destination_airport_key", "aircraft_type"),
    "corporate_sales": ("transaction_id", "transaction_date", "passenger_id", "flight_key", "ticket_price", "taxes",
                        "baggage_fees", "total_amount"),
    "agency_sales": ("transaction_id", "transaction_date", "passenger_id", "flight_key", "ticket_price", "taxes",
                     "baggage_fees", "total_amount"),
    "flight_status_events": ("flight_key", "status", "delay_minutes", "event_time"),
}
MONEY_COLUMNS = ("ticket_price", "taxes", "baggage_fees", "total_amount")


def dry_run_cleaning(spark: SparkSession, source_dir: str) -> dict[str, C.Cleaned]:
    """All eight feeds cleaned whole (rows ordered by file, then row) against each other's clean keys."""
    def build() -> dict[str, C.Cleaned]:
        base = _cleaning(spark, source_dir, C.WHOLE_FEED)
        f = feeds(spark, source_dir)
        updates = f.feed("passenger_lines").where(F.col("source_file").startswith(W.UPDATE_PREFIX))
        upd = C.clean_passengers(updates, f.fix_rules, C.WHOLE_FEED)
        return {
            "airlines": base.airlines,
            "airports": base.airports,
            "passengers": base.passengers,
            "passenger_updates": C.Cleaned("passenger_updates", materialize(spark, upd.annotated, "updates"),
                                           upd.values),
            "flights": base.flights,
            "corporate_sales": _sales(spark, source_dir, "corporate_sales", C.WHOLE_FEED),
            "agency_sales": _sales(spark, source_dir, "agency_sales", C.WHOLE_FEED),
            "flight_status_events": _events(spark, source_dir, C.WHOLE_FEED),
        }
    return _memo(spark, source_dir, "dry-run", build)


def data_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset: rows received, clean (seeds in, collapsed out), rejected and repairs logged."""
    cleaned = dry_run_cleaning(spark, source_dir)
    frames = [c.counts().agg(*[F.sum(x).cast("long").alias(x) for x in
                               ("rows_received", "rows_clean", "rows_rejected", "repairs_logged")])
              .select(F.lit(name).alias("dataset_name"), "*") for name, c in cleaned.items()]
    return R._union(frames)


def _export_frame(cleaned: C.Cleaned, dataset: str) -> DataFrame:
    rows = cleaned.clean()
    cols = []
    for c in EXPORT_COLUMNS[dataset]:
        if c in MONEY_COLUMNS:
            cols.append(money_text(F.col(c)).alias(c))
        elif c == "transaction_date":
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(c))
        elif c == "event_time":
            cols.append(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss").alias(c))
        else:
            cols.append(F.col(c))
    return rows.select(*cols)


def _write_csv(df: DataFrame, path: str) -> None:
    """A folder of headed CSV files, written in parallel. Outer spaces stay: they are often what a repair was about."""
    writer = df.write.option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def _count_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path).agg(F.count("*").alias("rows_written"))


def clean_dry_run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean every feed without a warehouse; write clean rows, rejects, repairs and the audit."""
    out_dir = out_dir or scratch_path(spark, "dry-run")
    cleaned = dry_run_cleaning(spark, source_dir)
    for name, c in cleaned.items():
        _write_csv(_export_frame(c, name), f"{out_dir}/clean/{name}")
        _write_csv(c.rejects().select("source_row", "reason", "raw_data"), f"{out_dir}/rejects/{name}")
        _write_csv(c.repairs().select("source_row", "field", "old_value", "new_value", "reason"),
                   f"{out_dir}/repairs/{name}")
    audit = data_audit(spark, source_dir)
    audit.coalesce(1).write.option("header", True).csv(f"{out_dir}/audit")
    return spark.read.schema("dataset_name string, rows_received long, rows_clean long, rows_rejected long, "
                             "repairs_logged long").option("header", True).csv(f"{out_dir}/audit")


def export_cleaned(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a folder of headed CSV files of clean rows per dataset; returns the agency rows read back."""
    out_dir = out_dir or scratch_path(spark, "clean-export")
    cleaned = dry_run_cleaning(spark, source_dir)
    for name, c in cleaned.items():
        _write_csv(_export_frame(c, name), f"{out_dir}/{name}")
    back = spark.read.option("header", True).schema(
        "transaction_id long, transaction_date string, passenger_id string, flight_key string, "
        "ticket_price string, taxes string, baggage_fees string, total_amount string").csv(f"{out_dir}/agency_sales")
    return back


def export_quality_logs(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a rejects file and a repairs file per dataset; returns rows written per file."""
    out_dir = out_dir or scratch_path(spark, "quality-logs")
    cleaned = dry_run_cleaning(spark, source_dir)
    frames = []
    for name, c in cleaned.items():
        for kind, df in (("rejects", c.rejects().select("source_row", "reason", "raw_data")),
                         ("repairs", c.repairs().select("source_row", "field", "old_value", "new_value",
                                                        "reason"))):
            path = f"{out_dir}/{kind}/{name}"
            _write_csv(df, path)
            frames.append(_count_csv(spark, path).select(F.lit(name).alias("dataset_name"), F.lit(kind).alias("kind"),
                                                         "rows_written"))
    return R._union(frames)


MART_EXPORT = ("source_type", "transaction_id", "transaction_date", "passenger_id", "passenger_name",
               "passenger_email", "loyalty_status", "flight_key", "airline_name", "origin_airport_code",
               "origin_airport_name", "origin_city", "destination_airport_code", "destination_airport_name",
               "destination_city", "aircraft_type", "ticket_price", "taxes", "baggage_fees", "total_amount",
               "flight_status", "delay_minutes", "is_eligible", "eligibility_reason")
SUMMARY_EXPORT = ("year", "quarter", "half_year", "month", "month_name", "source_type", "transaction_count",
                  "total_sales", "average_ticket_value", "delayed_count", "cancelled_count")


def export_marts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ticket mart (24 columns) and the summary (11 columns) as headed CSV."""
    out_dir = out_dir or scratch_path(spark, "mart-export")
    read = _read(spark, source_dir)
    _write_csv(read("mart_passenger_ticket").select(*MART_EXPORT), f"{out_dir}/mart_passenger_ticket")
    _write_csv(read("mart_sales_summary").select(*SUMMARY_EXPORT), f"{out_dir}/mart_sales_summary")
    return R._union([_count_csv(spark, f"{out_dir}/{n}").select(F.lit(n).alias("export_name"), "rows_written")
                     for n in ("mart_passenger_ticket", "mart_sales_summary")])


# --------------------------------------------------------------------------- streams


def publish_status_events(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          servers: str | None = None, topic: str = "flight-status") -> DataFrame:
    """Publish the status-event file feed as keyed JSON messages; returns the messages in feed order."""
    messages = S.status_messages_from_feed(feeds(spark, source_dir).feed("status_feed"))
    folder = out_dir or scratch_path(spark, "status-topic")
    S.publish(messages, servers, topic, None if servers else folder)
    if servers:
        return messages.orderBy("source_file", "source_row")
    return spark.read.parquet(folder).select("source_file", "source_row", "message_key", "message_value").orderBy(
        "source_file", "source_row")


def _messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds(spark, source_dir).feed("status_messages")


def _clean_flight_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cleaning(spark, source_dir).flights.clean().select("flight_key")


def stream_read_events(spark: SparkSession, source_dir: str) -> DataFrame:
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return S.decode_messages(_messages(spark, source_dir), zone).select(
        "topic_partition", "topic_offset", "flight_key", "status", "delay_minutes", "event_time", "source", "decoded")


def _validated(spark: SparkSession, source_dir: str) -> DataFrame:
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return S.validate_events(S.decode_messages(_messages(spark, source_dir), zone),
                             _clean_flight_keys(spark, source_dir))


def stream_validate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _validated(spark, source_dir).select("topic_partition", "topic_offset", "flight_key", "status", "valid")


def stream_dedup_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.first_arrivals(_validated(spark, source_dir).where(F.col("valid"))).select(
        "topic_partition", "topic_offset", "loaded")


def stream_event_eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.judge_messages(_validated(spark, source_dir)).select(
        "topic_partition", "topic_offset", "loaded", "is_eligible", "eligibility_reason")


def _message_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.read_message_files(spark, source_dir, "status_messages.parquet")


def stream_status_events(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                         restarts: int = 1) -> DataFrame:
    """Consume the status topic to its end into a warehouse without events; returns the events stored.

    Every micro-batch refreshes the marts. The stream restarts from its checkpoint ``restarts`` times.
    """
    work_dir = work_dir or scratch_path(spark, "status-stream")
    store = before_load(spark, source_dir, "flight_status_events").fork(f"{work_dir}/warehouse")
    txn = store.begin()
    W.refresh_marts(W.LoadContext(spark, feeds(spark, source_dir), txn))
    txn.commit()
    sink = warehouse_event_sink(spark, store)
    for _ in range(1 + restarts):
        S.start_consumer(_message_stream(spark, source_dir), sink, f"{work_dir}/checkpoint").awaitTermination()
    return store.read("flight_status_events").select("flight_key", "status", "delay_minutes", "event_time", "source")


def stream_refresh_marts(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the topic into a copy of the warehouse, refreshing the marts every micro-batch."""
    work_dir = work_dir or scratch_path(spark, "stream-marts")
    store = warehouse_for(spark, source_dir).fork(f"{work_dir}/warehouse")
    sink = warehouse_event_sink(spark, store)
    query = S.start_consumer(_message_stream(spark, source_dir), sink, f"{work_dir}/checkpoint")
    query.awaitTermination()
    return store.read("mart_sales_summary").select(
        "year", "month", "source_type", "transaction_count", "delayed_count", "cancelled_count")


def warehouse_event_sink(spark: SparkSession, store: WarehouseStore,
                         threshold: int = DEFAULT_THRESHOLD_MINUTES) -> S.StatusEventSink:
    """A stream sink that appends new events to the warehouse log and refreshes its marts, one commit per micro-batch.

    A micro-batch reads the log's months that it holds events of, and rewrites the parts of the marts that its flights
    lie in; the summary changes by the difference. Events, rejects and marts become visible together.
    """
    state: dict = {}

    def read_log(events: DataFrame) -> DataFrame:
        txn = state["txn"] = store.begin()
        state["log"] = txn.read("flight_status_events", txn.parts_with("flight_status_events", events))
        return state["log"]

    def append(df: DataFrame) -> None:
        txn = state["txn"]
        # Only events of one time are told apart by when they were stored, and these lie in one month.
        seq = (state["log"].agg(F.max("load_seq")).first()[0] or 0) + 1
        events = txn.work("stream_events", df.select(
            "flight_key", "status", "delay_minutes", "event_time", "source",
            F.lit(None).cast("long").alias("batch_id"), F.lit(seq).cast("long").alias("load_seq"),
            F.unix_micros(F.col("received_at")).alias("position"),
        ))
        W.refresh_status(txn, events, W.store_events(txn, events), threshold)
        bad = state["bad"].select(
            F.lit(None).cast("long").alias("batch_id"), F.lit("flight_status_stream").alias("dataset_name"),
            F.concat_ws(":", "topic", F.col("topic_partition").cast("string")).alias("source_file"),
            F.col("topic_offset").alias("source_row"), "reason", "raw_data", F.localtimestamp().alias("created_at"))
        # A micro-batch that is replayed after its commit finds its rejects stored, like its events.
        known = txn.read("rejected_records").filter("dataset_name = 'flight_status_stream'").select("source_file", "source_row")
        txn.append("rejected_records", bad.join(known, ["source_file", "source_row"], "left_anti"))
        txn.commit()

    return S.StatusEventSink(
        spark,
        flight_keys=lambda: store.read("dim_flight").select("flight_key"),
        read_log=read_log,
        append_events=append,
        quarantine=lambda df: state.update(bad=df),
    )


# --------------------------------------------------------------------------- deliveries


def _delivered(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds(spark, source_dir).raw("delivered_files")


def csv_file_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record of the delivered files after their headers, fields as delivered."""
    return scan_records(_delivered(spark, source_dir))


def source_contract_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which delivered files may be loaded, and why the others may not."""
    return gate_deliveries(_delivered(spark, source_dir))


def _after_deliveries(spark: SparkSession, source_dir: str) -> tuple[WarehouseStore, DataFrame]:
    """A copy of the built warehouse with the delivered files loaded, and the ledger rows of that load."""
    def build() -> tuple[WarehouseStore, DataFrame]:
        store = warehouse_for(spark, source_dir).fork(scratch_path(spark, "deliveries"))
        return store, D.ingest_files(spark, store, source_dir, _delivered(spark, source_dir))
    return _memo(spark, source_dir, "deliveries", build)


def ingest_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivered files into the built warehouse; one row per file."""
    _, ledger = _after_deliveries(spark, source_dir)
    return ledger.select(F.col("source_filename").alias("source_file"), "dataset_name", "rows_received", "rows_loaded",
                         "rows_rejected", "rows_outdated", "status")


def reprocess_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets recovered from quarantine once the delivered files are loaded."""
    store, _ = _after_deliveries(spark, source_dir)
    return D.reprocess_rejected_sales(spark, store.fork(scratch_path(spark, "recovery")), feeds(spark, source_dir))


def rebuild_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts before and after a warehouse with loaded deliveries is emptied and built from the feeds again."""
    store, _ = _after_deliveries(spark, source_dir)
    return D.rebuild(spark, store.fork(scratch_path(spark, "rebuild")), feeds(spark, source_dir))


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    read = _read(spark, source_dir)
    return R.daily_sales(read("mart_passenger_ticket"), read("dim_date"))


def airline_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    read = _read(spark, source_dir)
    return R.airline_punctuality(read("flight_status_events"), read("dim_flight"), read("dim_airline"))


def compensation_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    read = _read(spark, source_dir)
    return R.compensation_contacts(read("mart_passenger_ticket"), read("dim_passenger"))
