"""The ticket mart and the monthly sales summary.

Plan shape: the union of both sales facts joins the passenger version once on
``passenger_sk`` and the flight with its latest status once on ``flight_sk``.
Last, the tickets get the names of airline and airports, which are broadcast. A flight that carries
a large share of all tickets is a skewed join key; its side is broadcast
unless there are very many flights, and adaptive execution splits the skewed
partition otherwise.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.config import DEFAULT_THRESHOLD_MINUTES
from ticketlake.functions import eligibility
from ticketlake.operators.history import latest_per_key
from ticketlake.sources.tables import bounded_broadcast, keep_small, prove_small

Reader = Callable[[str], DataFrame]

SALES_COLUMNS = (
    "transaction_id", "date_key", "transaction_date", "passenger_sk", "flight_sk", "ticket_price", "taxes",
    "baggage_fees", "total_amount",
)


def union_sales(corporate: DataFrame, agency: DataFrame) -> DataFrame:
    """Bag union of both facts tagged 'CORPORATE' or 'AGENCY'; an id may occur in both."""
    return corporate.select(F.lit("CORPORATE").alias("source_type"), *SALES_COLUMNS).unionByName(
        agency.select(F.lit("AGENCY").alias("source_type"), *SALES_COLUMNS)
    )


def latest_flight_status(events: DataFrame) -> DataFrame:
    """Per flight, the event with the greatest time; on a tie the later stored event wins."""
    return latest_per_key(
        events, "flight_key", ["status", "delay_minutes", "event_time"], ["event_time", "load_seq", "position"]
    )


def attach_latest_status(tickets: DataFrame, latest: DataFrame) -> DataFrame:
    """Left join tickets to their flight's latest status; no event gives 'UNKNOWN' and delay 0."""
    joined = tickets.join(latest.select("flight_key", F.col("status").alias("_st"),
                                        F.col("delay_minutes").alias("_dl")), "flight_key", "left")
    return joined.withColumn("flight_status", F.coalesce(F.col("_st"), F.lit("UNKNOWN"))).withColumn(
        "delay_minutes", F.coalesce(F.col("_dl"), F.lit(0)).cast("int")
    ).drop("_st", "_dl")


def flight_profile(read: Reader) -> DataFrame:
    """One row per flight: its own columns and latest status; small if there are few flights."""
    flights = prove_small(read("dim_flight").select(
        "flight_sk", "flight_key", "airline_sk", "origin_airport_sk", "destination_airport_sk", "aircraft_type"))
    return keep_small(flights, lambda d: attach_latest_status(d, latest_flight_status(read("flight_status_events"))))


def with_names(tickets: DataFrame, read: Reader) -> DataFrame:
    """Adds airline and airports as they were when the flight was loaded."""
    airline = prove_small(read("dim_airline").select("airline_sk", "airline_key", "airline_name"))
    airport = prove_small(read("dim_airport").select("airport_sk", "airport_key", "airport_name", "city"))
    tickets = tickets.join(bounded_broadcast(airline), "airline_sk")
    for end in ("origin", "destination"):
        names = keep_small(airport, lambda d: d.select(
            F.col("airport_sk").alias(f"{end}_airport_sk"), F.col("airport_key").alias(f"{end}_airport_code"),
            F.col("airport_name").alias(f"{end}_airport_name"), F.col("city").alias(f"{end}_city")))
        tickets = tickets.join(bounded_broadcast(names), f"{end}_airport_sk")
    return tickets


def ticket_mart(read: Reader, threshold: int = DEFAULT_THRESHOLD_MINUTES) -> DataFrame:
    """One row per (source_type, transaction_id), with the passenger version bound at load time."""
    sales = union_sales(read("fact_corporate_sales"), read("fact_agency_sales"))
    passenger = read("dim_passenger").select(
        "passenger_sk",
        "passenger_id",
        F.col("full_name").alias("passenger_name"),
        F.col("email").alias("passenger_email"),
        "loyalty_status",
    )
    calendar = F.broadcast(read("dim_date").select("date_key"))
    tickets = sales.join(calendar, "date_key").join(passenger, "passenger_sk").join(bounded_broadcast(flight_profile(read)), "flight_sk")
    # The names make up most of a row, so they come after the last shuffle.
    mart = with_names(tickets, read)
    is_eligible, reason = eligibility(F.col("flight_status"), F.col("delay_minutes"), threshold)
    return mart.select(
        "source_type", "transaction_id", "date_key", "transaction_date", "passenger_id", "passenger_name",
        "passenger_email", "loyalty_status", "flight_key", "airline_key", "airline_name", "origin_airport_code",
        "origin_airport_name", "origin_city", "destination_airport_code", "destination_airport_name",
        "destination_city", "aircraft_type", "ticket_price", "taxes", "baggage_fees", "total_amount",
        "flight_status", "delay_minutes", is_eligible.alias("is_eligible"), reason.alias("eligibility_reason"),
    )


def ticket_mart_of_flights(read: Reader, flights: DataFrame, threshold: int = DEFAULT_THRESHOLD_MINUTES) -> DataFrame:
    """The rows of the ticket mart for some flights (flight_key)."""
    def some(table: str) -> DataFrame:
        return read(table).join(flights, "flight_key", "left_semi") if table == "dim_flight" else read(table)

    return ticket_mart(some, threshold)


def half_even_average(total: F.Column, count: F.Column) -> F.Column:
    """total / count rounded half to even to cents, computed exactly in integer cents."""
    cents = (total * 100).cast("decimal(38,0)")
    quotient = F.floor(cents / count).cast("decimal(38,0)")
    remainder = cents - quotient * count
    twice = remainder * 2
    up = (twice > count) | ((twice == count) & (F.pmod(quotient, F.lit(2)) == 1))
    rounded = quotient + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return (rounded / 100).cast("decimal(14,2)")


def monthly_summary(ticket: DataFrame) -> DataFrame:
    """By year, month and channel: counts, total, half-even average, delayed and cancelled tickets."""
    d = F.col("transaction_date")
    grouped = ticket.groupBy(
        F.year(d).alias("year"), F.month(d).alias("month"), "source_type"
    ).agg(
        F.count("*").alias("transaction_count"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_sales"),
        F.count_if(F.col("flight_status") == "DELAYED").alias("delayed_count"),
        F.count_if(F.col("flight_status") == "CANCELLED").alias("cancelled_count"),
    )
    return with_calendar_names(grouped)


def with_calendar_names(grouped: DataFrame) -> DataFrame:
    """The summary's columns from its keys, counts and totals."""
    return grouped.select(
        "year",
        F.ceil(F.col("month") / 3).cast("int").alias("quarter"),
        F.when(F.col("month") <= 6, F.lit(1)).otherwise(F.lit(2)).alias("half_year"),
        "month",
        F.date_format(F.make_date(F.col("year"), F.col("month"), F.lit(1)), "MMMM").alias("month_name"),
        "source_type",
        "transaction_count",
        "total_sales",
        half_even_average(F.col("total_sales"), F.col("transaction_count")).alias("average_ticket_value"),
        "delayed_count",
        "cancelled_count",
    )


def changed_summary(summary: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The monthly summary once the tickets ``before`` have become those ``after``.

    All its measures are sums, so the tickets that went count negatively; months left without tickets go.
    """
    keys = ["year", "month", "source_type"]
    sums = ["transaction_count", "total_sales", "delayed_count", "cancelled_count"]
    gone = monthly_summary(before).select(*keys, *((-F.col(c)).alias(c) for c in sums))
    changes = summary.select(*keys, *sums).unionByName(gone).unionByName(monthly_summary(after).select(*keys, *sums))
    totals = changes.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums)).filter("transaction_count > 0")
    return with_calendar_names(totals.withColumn("total_sales", F.col("total_sales").cast("decimal(22,2)")))


def with_new_status(ticket: DataFrame, latest: DataFrame, threshold: int = DEFAULT_THRESHOLD_MINUTES) -> DataFrame:
    """Tickets with status, delay and eligibility as their flight's row in ``latest`` has them.

    Tickets of other flights stay as they are; no fact or dimension is joined again.
    """
    updates = prove_small(latest.select("flight_key", F.col("status").alias("_status"), F.col("delay_minutes").alias("_delay")))
    joined = ticket.join(bounded_broadcast(updates), "flight_key", "left")
    status = F.coalesce(F.col("_status"), F.col("flight_status"))
    delay = F.when(F.col("_status").isNotNull(), F.col("_delay")).otherwise(F.col("delay_minutes")).cast("int")
    is_eligible, reason = eligibility(status, delay, threshold)
    changed = F.col("_status").isNotNull()
    return joined.select(
        *[c for c in ticket.columns if c not in ("flight_status", "delay_minutes", "is_eligible",
                                                   "eligibility_reason")],
        status.alias("flight_status"),
        delay.alias("delay_minutes"),
        F.when(changed, is_eligible).otherwise(F.col("is_eligible")).alias("is_eligible"),
        F.when(changed, reason).otherwise(F.col("eligibility_reason")).alias("eligibility_reason"),
    ).select(*ticket.columns)
