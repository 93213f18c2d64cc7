"""The ticket mart, its reports and the audits over a small made-up warehouse."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ticketlake.plans import marts, reports

OLD, NEW = datetime(2024, 1, 1), datetime(2024, 2, 1)
FACT = ("transaction_id long, date_key int, transaction_date date, passenger_sk long, flight_sk long, ticket_price decimal(12,2), "
        "taxes decimal(12,2), baggage_fees decimal(12,2), total_amount decimal(12,2)")
VERSION = "effective_from timestamp, effective_to timestamp, is_current boolean"
SCHEMAS = {
    "dim_date": "date_key int",
    "dim_airline": f"airline_sk long, airline_key string, airline_name string, {VERSION}",
    "dim_airport": f"airport_sk long, airport_key string, airport_name string, city string, {VERSION}",
    "dim_passenger": f"passenger_sk long, passenger_id string, full_name string, email string, loyalty_status string, {VERSION}",
    "dim_flight": "flight_sk long, flight_key string, airline_sk long, origin_airport_sk long, destination_airport_sk long, aircraft_type string",
    "fact_corporate_sales": FACT,
    "fact_agency_sales": FACT,
    "flight_status_events": "flight_key string, status string, delay_minutes int, event_time timestamp, load_seq long, position long",
}


def sale(transaction, passenger, flight, price, total=None, day=date(2024, 3, 5)):
    price = Decimal(price)
    return (transaction, int(day.strftime("%Y%m%d")), day, passenger, flight, price, Decimal(10), Decimal(5), Decimal(total) if total else price + 15)


def warehouse_rows():
    """Two flights, a passenger with two versions and three tickets, one of them bound to the older version."""
    return {
        "dim_date": [(20240305,)],
        "dim_airline": [(1, "QA", "Quill Air", OLD, None, True)],
        "dim_airport": [(1, "AAA", "Alpha", "Aton", OLD, None, True), (2, "BBB", "Beta", "Bton", OLD, None, True)],
        "dim_passenger": [(1, "P1", "Ann Old", "ann@old.example", "Silver", OLD, NEW, False), (2, "P1", "Ann New", "ann@new.example", "Gold", NEW, None, True)],
        "dim_flight": [(1, "QA100", 1, 1, 2, "A320"), (2, "QA200", 1, 2, 1, "B737")],
        "fact_corporate_sales": [sale(7, 1, 1, "100.00")],
        "fact_agency_sales": [sale(7, 2, 1, "200.00"), sale(8, 2, 2, "50.50")],
        "flight_status_events": [
            ("QA100", "ON_TIME", 0, datetime(2024, 3, 1, 8), 1, 1),
            ("QA100", "DELAYED", 300, datetime(2024, 3, 1, 9), 1, 2),
            ("QA100", "CANCELLED", 0, datetime(2024, 3, 1, 9), 1, 3),
        ],
    }


def reader(spark, rows):
    frames = {name: spark.createDataFrame(rows[name], schema) for name, schema in SCHEMAS.items()}
    return lambda name: frames[name] if name in frames else marts.ticket_mart(lambda t: frames[t])


@pytest.fixture(scope="module")
def read(spark):
    return reader(spark, warehouse_rows())


@pytest.fixture(scope="module")
def tickets(read):
    return read("mart_passenger_ticket")


def test_last_stored_event_wins_a_tie(read):
    assert [r["status"] for r in marts.latest_flight_status(read("flight_status_events")).collect()] == ["CANCELLED"]


def test_tickets_carry_the_attributes_of_their_keys(tickets):
    rows = {(r["source_type"], r["transaction_id"]): r for r in tickets.collect()}
    assert set(rows) == {("CORPORATE", 7), ("AGENCY", 7), ("AGENCY", 8)}
    old = rows["CORPORATE", 7]
    assert (old["passenger_name"], old["passenger_email"], old["loyalty_status"]) == ("Ann Old", "ann@old.example", "Silver")
    assert (old["airline_name"], old["origin_city"], old["destination_airport_code"], old["aircraft_type"]) == ("Quill Air", "Aton", "BBB", "A320")
    assert (old["flight_status"], old["is_eligible"], old["total_amount"]) == ("CANCELLED", True, Decimal("115.00"))
    unknown = rows["AGENCY", 8]
    assert (unknown["flight_status"], unknown["delay_minutes"], unknown["is_eligible"]) == ("UNKNOWN", 0, False)
    assert (unknown["passenger_name"], unknown["origin_airport_name"]) == ("Ann New", "Beta")


def test_dashboard_and_exposure(tickets):
    kpis = reports.dashboard_metrics(tickets).first()
    assert tuple(kpis)[:5] == (Decimal("395.50"), 3, 0, 2, 2)
    assert [tuple(r) for r in reports.disruption_exposure(tickets).collect()] == [("QA100", "CANCELLED", 0, 2, Decimal("330.00"))]
    assert reports.dashboard_metrics(tickets.limit(0)).first()["total_sales"] == 0


@pytest.mark.parametrize(("query", "found"), [
    ("ann new", [8, 7]), ("qa100", [7, 7]), ("8", [8]), ("bbb", [8, 7, 7]), ("_A200", [8]), ("", []), ("²", []), ("9" * 45, []), ("nobody", []),
])
def test_search(tickets, query, found):
    assert [r["transaction_id"] for r in reports.search_tickets(tickets, query).collect()] == found


def test_passenger_versions(read):
    assert [r["full_name"] for r in reports.passenger_history(read("dim_passenger"), " p1 ").collect()] == ["Ann New", "Ann Old"]
    assert [tuple(r) for r in reports.multi_version_keys(read("dim_passenger")).collect()] == [("P1", 2)]


def test_summary_labels(tickets):
    rows = {r["source_type"]: r for r in reports.sales_report_labels(marts.monthly_summary(tickets)).collect()}
    assert rows["AGENCY"]["period_label"] == "March 2024 (Q1, H1)"
    assert (rows["AGENCY"]["total_label"], rows["AGENCY"]["average_label"]) == ("$280.50", "$140.25")


def violations(read):
    return {r["check_name"]: r["violations"] for r in reports.integrity_audit(read).collect() if r["violations"]}


def test_audit_of_a_sound_warehouse(read):
    assert violations(read) == {}
    assert {r["mismatches"] for r in reports.amount_mismatches(read).collect()} == {0}
    assert reports.mart_reconciliation(read).first()["balanced"]


@pytest.mark.parametrize(("table", "row", "check"), [
    ("fact_agency_sales", sale(9, 99, 1, "1.00"), "orphan_fact_passenger"),
    ("fact_agency_sales", sale(9, 1, 99, "1.00"), "orphan_fact_flight"),
    ("fact_agency_sales", sale(9, 1, 1, "1.00", day=date(2031, 1, 1)), "orphan_fact_date"),
    ("fact_agency_sales", sale(8, 1, 1, "1.00"), "duplicate_transaction_id"),
    ("dim_flight", (3, "QA300", 1, 1, 99, "A320"), "orphan_flight_airport"),
    ("dim_flight", (2, "QA300", 1, 1, 2, "A320"), "duplicate_version"),
    ("dim_passenger", (2, "P2", "Bo", "bo@x.example", "Gold", NEW, None, True), "duplicate_version"),
    ("dim_passenger", (3, "P1", "Ann Old", "ann@old.example", "Silver", OLD, NEW, False), "duplicate_version"),
    ("dim_airline", (2, "ZZ", "Zed", OLD, NEW, False), "keys_without_one_current"),
])
def test_audit_reports_one_broken_row(spark, table, row, check):
    rows = warehouse_rows()
    rows[table].append(row)
    assert violations(reader(spark, rows)) == {check: 1}


def test_wrong_total_and_lost_ticket_are_reported(spark):
    rows = warehouse_rows()
    rows["fact_corporate_sales"].append(sale(9, 99, 1, "1.00", total="99.00"))
    broken = reader(spark, rows)
    assert {r["table_name"]: r["mismatches"] for r in reports.amount_mismatches(broken).collect()} == {"fact_corporate_sales": 1, "fact_agency_sales": 0}
    assert not reports.mart_reconciliation(broken).first()["balanced"]


def test_names_join_tickets_after_the_last_shuffle(read, capsys):
    marts.ticket_mart(read).explain()
    plan = capsys.readouterr().out.splitlines()
    assert not any("REBALANCE_PARTITIONS_BY_COL" in line for line in plan)
    joined = next(i for i, line in enumerate(plan) if "Join" in line and "_airport_sk" not in line and "airline_sk" not in line)
    assert sum("Join" in line and "_airport_sk" in line for line in plan[:joined]) == 2
    assert not any("hashpartitioning" in line for line in plan[:joined])
