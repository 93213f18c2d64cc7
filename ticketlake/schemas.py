"""Fixed schemas of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)
AVERAGE = DecimalType(14, 2)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCD = (
    ("effective_from", TimestampNTZType()),
    ("effective_to", TimestampNTZType()),
    ("is_current", BooleanType()),
    ("record_hash", StringType()),
)

FACT = _s(
    ("transaction_id", LongType()),
    ("date_key", IntegerType()),
    ("transaction_date", DateType()),
    ("passenger_sk", LongType()),
    ("flight_sk", LongType()),
    ("ticket_price", MONEY),
    ("taxes", MONEY),
    ("baggage_fees", MONEY),
    ("total_amount", MONEY),
    ("batch_id", LongType()),
    ("source_file", StringType()),
    ("source_row", LongType()),
    ("first_batch_id", LongType()),
)

TABLES: dict[str, StructType] = {
    "ingestion_batches": _s(
        ("batch_id", LongType()),
        ("dataset_name", StringType()),
        ("source_filename", StringType()),
        ("started_at", TimestampNTZType()),
        ("completed_at", TimestampNTZType()),
        ("rows_received", LongType()),
        ("rows_loaded", LongType()),
        ("rows_rejected", LongType()),
        ("rows_repaired", LongType()),
        ("rows_outdated", LongType()),
        ("status", StringType()),
    ),
    "rejected_records": _s(
        ("batch_id", LongType()),
        ("dataset_name", StringType()),
        ("source_file", StringType()),
        ("source_row", LongType()),
        ("reason", StringType()),
        ("raw_data", StringType()),
        ("created_at", TimestampNTZType()),
    ),
    "repair_log": _s(
        ("batch_id", LongType()),
        ("dataset_name", StringType()),
        ("source_file", StringType()),
        ("source_row", LongType()),
        ("field", StringType()),
        ("old_value", StringType()),
        ("new_value", StringType()),
        ("reason", StringType()),
    ),
    "dim_date": _s(
        ("date_key", IntegerType()),
        ("full_date", DateType()),
        ("day_of_month", IntegerType()),
        ("day_name", StringType()),
        ("day_of_week", IntegerType()),
        ("month", IntegerType()),
        ("month_name", StringType()),
        ("quarter", IntegerType()),
        ("half_year", IntegerType()),
        ("year", IntegerType()),
        ("is_weekend", BooleanType()),
    ),
    "dim_airline": _s(
        ("airline_sk", LongType()),
        ("airline_key", StringType()),
        ("airline_name", StringType()),
        ("alliance", StringType()),
        *SCD,
        ("batch_id", LongType()),
    ),
    "dim_airport": _s(
        ("airport_sk", LongType()),
        ("airport_key", StringType()),
        ("airport_name", StringType()),
        ("city", StringType()),
        ("country", StringType()),
        *SCD,
        ("batch_id", LongType()),
    ),
    "dim_passenger": _s(
        ("passenger_sk", LongType()),
        ("passenger_id", StringType()),
        ("full_name", StringType()),
        ("email", StringType()),
        ("loyalty_status", StringType()),
        *SCD,
        ("batch_id", LongType()),
    ),
    "dim_flight": _s(
        ("flight_sk", LongType()),
        ("flight_key", StringType()),
        ("airline_sk", LongType()),
        ("origin_airport_sk", LongType()),
        ("destination_airport_sk", LongType()),
        ("aircraft_type", StringType()),
        ("batch_id", LongType()),
        ("source_file", StringType()),
        ("source_row", LongType()),
        ("first_batch_id", LongType()),
    ),
    "fact_corporate_sales": FACT,
    "fact_agency_sales": FACT,
    "flight_status_events": _s(
        ("flight_key", StringType()),
        ("status", StringType()),
        ("delay_minutes", IntegerType()),
        ("event_time", TimestampNTZType()),
        ("source", StringType()),
        ("batch_id", LongType()),
        ("load_seq", LongType()),
        ("position", LongType()),
        ("source_file", StringType()),
        ("source_row", LongType()),
    ),
    "mart_passenger_ticket": _s(
        ("source_type", StringType()),
        ("transaction_id", LongType()),
        ("date_key", IntegerType()),
        ("transaction_date", DateType()),
        ("passenger_id", StringType()),
        ("passenger_name", StringType()),
        ("passenger_email", StringType()),
        ("loyalty_status", StringType()),
        ("flight_key", StringType()),
        ("airline_key", StringType()),
        ("airline_name", StringType()),
        ("origin_airport_code", StringType()),
        ("origin_airport_name", StringType()),
        ("origin_city", StringType()),
        ("destination_airport_code", StringType()),
        ("destination_airport_name", StringType()),
        ("destination_city", StringType()),
        ("aircraft_type", StringType()),
        ("ticket_price", MONEY),
        ("taxes", MONEY),
        ("baggage_fees", MONEY),
        ("total_amount", MONEY),
        ("flight_status", StringType()),
        ("delay_minutes", IntegerType()),
        ("is_eligible", BooleanType()),
        ("eligibility_reason", StringType()),
    ),
    "mart_sales_summary": _s(
        ("year", IntegerType()),
        ("quarter", IntegerType()),
        ("half_year", IntegerType()),
        ("month", IntegerType()),
        ("month_name", StringType()),
        ("source_type", StringType()),
        ("transaction_count", LongType()),
        ("total_sales", TOTAL),
        ("average_ticket_value", AVERAGE),
        ("delayed_count", LongType()),
        ("cancelled_count", LongType()),
    ),
}

LINEAGE = (("batch_id", LongType()), ("source_file", StringType()), ("source_row", LongType()))
SALES_STAGE = _s(
    *LINEAGE,
    ("dataset_name", StringType()),
    ("transaction_id", StringType()),
    ("transaction_date", StringType()),
    ("passenger_id", StringType()),
    ("flight_key", StringType()),
    ("ticket_price", StringType()),
    ("taxes", StringType()),
    ("baggage_fees", StringType()),
    ("total_amount", StringType()),
)

# Staging: every received row, uncleaned, under canonical names, partitioned by batch.
TABLES.update(
    {
        "stg_airlines": _s(*LINEAGE, ("airline_key", StringType()), ("airline_name", StringType()),
                           ("alliance", StringType())),
        "stg_airports": _s(*LINEAGE, ("airport_key", StringType()), ("airport_name", StringType()),
                           ("city", StringType()), ("country", StringType()), ("raw_line", StringType())),
        "stg_passengers": _s(*LINEAGE, ("dataset_name", StringType()), ("passenger_key", StringType()),
                             ("full_name", StringType()), ("email", StringType()),
                             ("loyalty_status", StringType()), ("raw_line", StringType())),
        "stg_flights": _s(*LINEAGE, ("flight_key", StringType()), ("origin_airport_key", StringType()),
                          ("destination_airport_key", StringType()), ("aircraft_type", StringType())),
        "stg_corporate_sales": SALES_STAGE,
        "stg_agency_sales": SALES_STAGE,
        "stg_flight_status_events": _s(*LINEAGE, ("flight_key", StringType()), ("status", StringType()),
                                       ("delay_minutes", StringType()), ("event_time", StringType())),
    }
)

# The last event of every flight by time, kept beside the log so that new events need not read it.
TABLES["flight_last_status"] = _s(
    ("flight_key", StringType()),
    ("status", StringType()),
    ("delay_minutes", IntegerType()),
    ("event_time", TimestampNTZType()),
    ("load_seq", LongType()),
    ("position", LongType()),
)

# Tables stored in parts, each in a folder of its own, so that a load rewrites or reads only the parts it touches:
# tickets by month of sale, events by month, and what depends on a flight by a hash of its key.
FLIGHT_PARTS = 32
_FLIGHT_PART = f"pmod(xxhash64(flight_key), {FLIGHT_PARTS})"
PART_OF = {
    "fact_corporate_sales": "date_key div 100",
    "fact_agency_sales": "date_key div 100",
    "flight_status_events": "year(event_time) * 100 + month(event_time)",
    "flight_last_status": _FLIGHT_PART,
    "mart_passenger_ticket": _FLIGHT_PART,
}

# Tables a load appends to; all others are rewritten whole by the job that owns them.
APPEND_TABLES = (
    "ingestion_batches", "rejected_records", "repair_log", "flight_status_events",
    *[t for t in TABLES if t.startswith("stg_")],
)


def conform(df, table: str):
    """Select and cast ``df`` to the table's schema (missing columns become NULL)."""
    from pyspark.sql import functions as F

    schema = TABLES[table]
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def part_column(table: str):
    """The part of ``table`` that a row falls into."""
    from pyspark.sql import functions as F

    return F.coalesce(F.expr(PART_OF[table]).cast("long"), F.lit(0))


def by_part(df, table: str):
    """Adds ``part`` and brings the rows of each part together.

    Rebalancing gathers small parts into few files and splits parts that hold a large share of the rows.
    """
    return df.withColumn("part", part_column(table)).hint("rebalance", "part")
