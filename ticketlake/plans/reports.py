"""Reports over the warehouse: KPIs, OLAP roll-ups, audits, views and look-ups."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.config import DEFAULT_THRESHOLD_MINUTES
from ticketlake.functions import dollar_label, norm_text

Reader = Callable[[str], DataFrame]

COUNTED_TABLES = (
    "dim_date", "dim_airline", "dim_airport", "dim_passenger", "dim_flight", "fact_corporate_sales",
    "fact_agency_sales", "mart_passenger_ticket",
)
FACT_TABLES = ("fact_corporate_sales", "fact_agency_sales")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_row_counts(read: Reader, tables=COUNTED_TABLES) -> DataFrame:
    """(table_name, row_count) for the dimensions (all versions), facts and ticket mart."""
    return _union([read(t).agg(F.count("*").alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count") for t in tables])


def dashboard_metrics(ticket: DataFrame, threshold: int = DEFAULT_THRESHOLD_MINUTES) -> DataFrame:
    """One-row KPI summary of the ticket mart (total 0 when empty)."""
    return ticket.agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("total_sales"),
        F.count("*").alias("ticket_count"),
        F.count_if(F.col("flight_status") == "DELAYED").alias("delayed_count"),
        F.count_if(F.col("flight_status") == "CANCELLED").alias("cancelled_count"),
        F.count_if(F.col("is_eligible")).alias("eligible_count"),
    ).withColumn("threshold_minutes", F.lit(threshold).cast("int"))


def _month_source_totals(ticket: DataFrame, calendar: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per (date parts, channel) before any grouping-set expansion."""
    cal = F.broadcast(calendar.select("date_key", "year", "half_year", "quarter", "month"))
    return ticket.join(cal, "date_key").groupBy("year", "half_year", "quarter", "month", "source_type").agg(
        F.count("*").alias("n"), F.sum("total_amount").alias("s")
    )


def _with_grand_total(grouped: DataFrame, base: DataFrame, dims: list[str], extra: dict | None = None) -> DataFrame:
    """Keep the grand-total row even when the input is empty."""
    extra = extra or {}
    total = base.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("transaction_count"),
                     F.sum("s").cast("decimal(22,2)").alias("total_sales"))
    total = total.select(*[F.lit(None).cast(grouped.schema[d].dataType).alias(d) for d in dims],
                         *[F.lit(v).alias(k) for k, v in extra.items()], "transaction_count", "total_sales")
    non_total = grouped.where(~F.col("_is_total")).drop("_is_total")
    return non_total.unionByName(total)


def sales_rollup(ticket: DataFrame, calendar: DataFrame) -> DataFrame:
    """ROLLUP(year, half_year, quarter, month, source_type): counts and sales, nulls sorted last."""
    dims = ["year", "half_year", "quarter", "month", "source_type"]
    base = _month_source_totals(ticket, calendar)
    grouped = base.rollup(*dims).agg(
        F.sum("n").alias("transaction_count"),
        F.sum("s").cast("decimal(22,2)").alias("total_sales"),
        (F.grouping_id() == (1 << len(dims)) - 1).alias("_is_total"),
    )
    out = _with_grand_total(grouped, base, dims)
    return out.orderBy(*[F.col(d).asc_nulls_last() for d in dims])


def sales_cube(ticket: DataFrame, calendar: DataFrame) -> DataFrame:
    """CUBE(year, quarter, month, source_type) with grouping flags, nulls sorted last."""
    dims = ["year", "quarter", "month", "source_type"]
    flags = ["grouped_year", "grouped_quarter", "grouped_month", "grouped_source"]
    base = _month_source_totals(ticket, calendar).groupBy(*dims).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    grouped = base.cube(*dims).agg(
        *[F.grouping(d).cast("int").alias(f) for d, f in zip(dims, flags)],
        F.sum("n").alias("transaction_count"),
        F.sum("s").cast("decimal(22,2)").alias("total_sales"),
        (F.grouping_id() == (1 << len(dims)) - 1).alias("_is_total"),
    )
    out = _with_grand_total(grouped, base, dims, {f: 1 for f in flags})
    return out.orderBy(*[F.col(d).asc_nulls_last() for d in dims], *flags)


def amount_mismatches(read: Reader) -> DataFrame:
    """Per fact, rows whose rounded parts do not add up to the rounded total."""
    def one(t: str) -> DataFrame:
        parts = F.round(F.col("ticket_price") + F.col("taxes") + F.col("baggage_fees"), 2)
        return read(t).agg(F.count_if(parts != F.round("total_amount", 2)).alias("mismatches")).select(
            F.lit(t).alias("table_name"), "mismatches")
    return _union([one(t) for t in FACT_TABLES])


def disruption_exposure(ticket: DataFrame) -> DataFrame:
    """Per flight with eligible tickets: status, delay, eligible tickets and their sales."""
    return ticket.where(F.col("is_eligible")).groupBy("flight_key").agg(
        F.first("flight_status").alias("flight_status"),
        F.first("delay_minutes").alias("delay_minutes"),
        F.count("*").alias("eligible_tickets"),
        F.sum("total_amount").cast("decimal(22,2)").alias("eligible_sales"),
    )


def multi_version_keys(passengers: DataFrame) -> DataFrame:
    """Passengers with more than one version, ordered by id."""
    return passengers.groupBy("passenger_id").agg(F.count("*").alias("version_count")).where(
        F.col("version_count") > 1).orderBy("passenger_id")


def mart_reconciliation(read: Reader) -> DataFrame:
    """The mart total against the two fact totals (one row)."""
    def total(t: str, name: str) -> DataFrame:
        return read(t).agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias(name))
    mart = total("mart_passenger_ticket", "mart_total").withColumn("_one", F.lit(1))
    corp = total("fact_corporate_sales", "corporate_total").withColumn("_one", F.lit(1))
    agen = total("fact_agency_sales", "agency_total").withColumn("_one", F.lit(1))
    out = mart.join(corp, "_one").join(agen, "_one").drop("_one")
    return out.withColumn("balanced", F.col("mart_total") == F.col("corporate_total") + F.col("agency_total"))


def integrity_audit(read: Reader) -> DataFrame:
    """Violation counts: orphans, duplicate ids, duplicate versions, keys without one current row.

    ``duplicate_version`` also counts surrogate keys that different versions or flights share. Surrogate keys
    are hashes, and a shared one would repeat every ticket that refers to it.
    """
    checks: list[DataFrame] = []

    def count(name: str, df: DataFrame) -> None:
        checks.append(df.agg(F.count("*").alias("violations")).select(F.lit(name).alias("check_name"), "violations"))

    facts = _union([read(t).select("passenger_sk", "flight_sk", "date_key", "transaction_id",
                                   F.lit(t).alias("t")) for t in FACT_TABLES])
    count("orphan_fact_passenger", facts.join(read("dim_passenger").select("passenger_sk"), "passenger_sk", "left_anti"))
    count("orphan_fact_flight", facts.join(read("dim_flight").select("flight_sk"), "flight_sk", "left_anti"))
    count("orphan_fact_date", facts.join(read("dim_date").select("date_key"), "date_key", "left_anti"))
    airports = read("dim_airport").select("airport_sk")
    flights = read("dim_flight")
    orphan_airport = flights.join(airports.withColumnRenamed("airport_sk", "origin_airport_sk"),
                                  "origin_airport_sk", "left_anti").select("flight_sk").unionByName(
        flights.join(airports.withColumnRenamed("airport_sk", "destination_airport_sk"),
                     "destination_airport_sk", "left_anti").select("flight_sk"))
    count("orphan_flight_airport", orphan_airport)
    count("duplicate_transaction_id",
          facts.groupBy("t", "transaction_id").count().where(F.col("count") > 1))
    versions = _union([read(t).select(F.col(k).alias("k"), F.col(sk).alias("sk"), "effective_from", "is_current",
                                      F.lit(t).alias("t"))
                       for t, k, sk in (("dim_airline", "airline_key", "airline_sk"),
                                        ("dim_airport", "airport_key", "airport_sk"),
                                        ("dim_passenger", "passenger_id", "passenger_sk"))])
    repeated = versions.groupBy("t", "k", "effective_from").count().where(F.col("count") > 1).select("t")
    members = versions.select("t", "sk", F.struct("k", "effective_from").alias("member")).unionByName(flights.select(
        F.lit("dim_flight").alias("t"), F.col("flight_sk").alias("sk"),
        F.struct(F.col("flight_key").alias("k"), F.lit(None).cast(versions.schema["effective_from"].dataType).alias("effective_from")).alias("member")))
    shared = members.groupBy("t", "sk").agg(F.min("member").alias("first"), F.max("member").alias("last")).where(
        ~F.col("first").eqNullSafe(F.col("last"))).select("t")
    count("duplicate_version", repeated.unionByName(shared))
    count("keys_without_one_current",
          versions.groupBy("t", "k").agg(F.count_if("is_current").alias("c")).where(F.col("c") != 1))
    return _union(checks)


PASSENGER_VIEW = ("passenger_id", "full_name", "email", "loyalty_status", "effective_from", "effective_to", "is_current")


def current_passengers(passengers: DataFrame) -> DataFrame:
    return passengers.where(F.col("is_current")).select(
        "passenger_id", "full_name", "email", "loyalty_status", "effective_from", "is_current")


def versions_of(dimension: DataFrame, ledger: DataFrame, dataset: str) -> DataFrame:
    """The passenger dimension as the files of one dataset left it, without versions that others opened."""
    batches = ledger.filter(F.col("dataset_name") == dataset).select("batch_id").distinct()
    own = dimension.join(batches, "batch_id", "left_semi")
    last = own.groupBy("passenger_id").agg(F.max("effective_from").alias("_last"))
    is_last = F.col("effective_from") == F.col("_last")
    return own.join(last, "passenger_id").select(
        *(c for c in dimension.columns if c not in ("effective_to", "is_current")),
        F.when(~is_last, F.col("effective_to")).alias("effective_to"), is_last.alias("is_current"))


def passenger_scd_history(passengers: DataFrame) -> DataFrame:
    return passengers.select(*PASSENGER_VIEW)


def passenger_history(passengers: DataFrame, passenger_id: str) -> DataFrame:
    """All versions of one passenger (id trimmed and upper-cased), newest first."""
    wanted = norm_text(F.lit(passenger_id))
    return passengers.where(F.col("passenger_id") == F.upper(wanted)).select(*PASSENGER_VIEW).orderBy(
        F.col("effective_from").desc())


def search_tickets(ticket: DataFrame, query: str, limit: int = 30) -> DataFrame:
    """Tickets whose passenger, flight, airline or airport text contains ``query`` (ignoring case).

    '%' and '_' in the query match any run or any one character; an
    all-digit query also matches the transaction id exactly. Newest first.
    """
    q = (query or "").strip()
    if not q:
        return ticket.limit(0)
    pattern = "%" + q.replace("\\", "\\\\") + "%"
    fields = ["passenger_id", "passenger_name", "flight_key", "airline_name", "origin_airport_code",
              "destination_airport_code"]
    cond = None
    for f in fields:
        c = F.col(f).ilike(pattern)
        cond = c if cond is None else cond | c
    if q.isascii() and q.isdigit() and int(q) < 2**63:
        cond = cond | (F.col("transaction_id") == F.lit(int(q)))
    return ticket.where(cond).orderBy(
        F.col("transaction_date").desc(), F.col("transaction_id").desc(), F.col("source_type").asc()
    ).limit(limit)


def recent_batches(ledger: DataFrame, limit: int = 50) -> DataFrame:
    return ledger.orderBy(F.col("batch_id").desc()).limit(limit)


def recent_rejections(rejected: DataFrame, limit: int = 100) -> DataFrame:
    return rejected.orderBy(F.col("batch_id").desc(), F.col("source_row").desc()).limit(limit)


def sales_report_labels(summary: DataFrame) -> DataFrame:
    """Period label 'March 2024 (Q1, H1)' and '$1,734.50'-style amounts per summary row."""
    return summary.select(
        "year", "month", "source_type",
        F.format_string("%s %d (Q%d, H%d)", "month_name", "year", "quarter", "half_year").alias("period_label"),
        dollar_label("total_sales").alias("total_label"),
        dollar_label("average_ticket_value").alias("average_label"),
    )


def rejection_summary(rejected: DataFrame) -> DataFrame:
    """Rejected rows per dataset and reason kind (the reason text before any ':' detail)."""
    kind = F.trim(F.regexp_replace("reason", ":.*$", ""))
    return rejected.groupBy("dataset_name", kind.alias("reason_kind")).agg(
        F.count("*").alias("rejected_rows"), F.count_distinct("source_file").alias("files")
    ).orderBy("dataset_name", F.desc("rejected_rows"), "reason_kind")


TICKET_VIEW = (
    "source_type", "transaction_id", "transaction_date", "passenger_id", "passenger_name", "passenger_email",
    "loyalty_status", "flight_key", "airline_key", "airline_name", "origin_airport_code", "origin_airport_name",
    "origin_city", "destination_airport_code", "destination_airport_name", "destination_city", "aircraft_type",
    "ticket_price", "taxes", "baggage_fees", "total_amount", "flight_status", "delay_minutes", "is_eligible",
    "eligibility_reason",
)
SUMMARY_VIEW = (
    "year", "quarter", "half_year", "month", "month_name", "source_type", "transaction_count", "total_sales",
    "average_ticket_value", "delayed_count", "cancelled_count",
)


def ticket_data_view(ticket: DataFrame) -> DataFrame:
    """The ticket mart's 25 reporting columns (no calendar key)."""
    return ticket.select(*TICKET_VIEW)


def sales_hierarchy_view(summary: DataFrame) -> DataFrame:
    """The monthly summary's 11 columns in calendar-hierarchy order."""
    return summary.select(*SUMMARY_VIEW)


def register_views(read: Reader) -> list[str]:
    """Register the reporting views as session temporary views; returns their names."""
    views = {
        "vw_ticket_data_mart": ticket_data_view(read("mart_passenger_ticket")),
        "vw_sales_hierarchy": sales_hierarchy_view(read("mart_sales_summary")),
        "vw_current_passengers": current_passengers(read("dim_passenger")),
        "vw_passenger_scd_history": passenger_scd_history(read("dim_passenger")),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def daily_sales(ticket: DataFrame, calendar: DataFrame) -> DataFrame:
    """Tickets and sales of every calendar day, days without tickets included."""
    sold = ticket.groupBy("date_key").agg(F.count("*").alias("ticket_count"), F.sum("total_amount").alias("total_sales"))
    return calendar.join(sold, "date_key", "left").select(
        "full_date", "date_key", "day_name", "day_of_week", "month", "month_name", "quarter", "half_year", "year",
        "is_weekend", F.coalesce("ticket_count", F.lit(0)).alias("ticket_count"),
        F.coalesce("total_sales", F.lit(0)).cast("decimal(22,2)").alias("total_sales"))


def airline_punctuality(events: DataFrame, flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """On-time, delayed and cancelled events of each airline by month of the event.

    Events are counted per flight and month before they meet their airline, so a busy flight is no heavy join key.
    """
    status = F.col("status")
    delay = F.when(status == "DELAYED", F.col("delay_minutes"))
    monthly = events.groupBy("flight_key", F.year("event_time").alias("year"), F.month("event_time").alias("month")).agg(
        F.count("*").alias("event_count"), F.count_if(status == "ON_TIME").alias("on_time_count"),
        F.count_if(status == "DELAYED").alias("delayed_count"), F.count_if(status == "CANCELLED").alias("cancelled_count"),
        F.sum(delay).alias("delay"), F.count(delay).alias("delays"))
    owner = flights.select("flight_key", "airline_sk").join(airlines.select("airline_sk", "airline_key"), "airline_sk")
    counts = ("event_count", "on_time_count", "delayed_count", "cancelled_count")
    total = monthly.join(owner, "flight_key").groupBy("airline_key", "year", "month").agg(
        *(F.sum(c).alias(c) for c in counts), F.sum("delay").alias("delay"), F.sum("delays").alias("delays"))
    return total.select("airline_key", "year", "month", *counts,
                        (F.col("on_time_count") / F.col("event_count")).alias("on_time_share"),
                        F.try_divide(F.col("delay").cast("double"), F.col("delays")).alias("average_delay"))


def compensation_contacts(ticket: DataFrame, passengers: DataFrame) -> DataFrame:
    """Passengers with tickets eligible for compensation, with their current contact details."""
    owed = ticket.where("is_eligible").groupBy("passenger_id").agg(
        F.count("*").alias("eligible_tickets"), F.sum("total_amount").cast("decimal(22,2)").alias("eligible_sales"))
    current = passengers.where("is_current").select("passenger_id", "full_name", "email", "loyalty_status")
    return owed.join(current, "passenger_id").select(*current.columns, "eligible_tickets", "eligible_sales")
