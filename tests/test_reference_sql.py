"""Column jobs agree with their reference SQL run by DuckDB on the same feeds."""

from decimal import Decimal

import duckdb
import pytest

from ticketlake.plans import jobs
from ticketlake.plans.reference_sql import REFERENCE_SQL

JOBS = {
    "normalize_text": jobs.normalize_text,
    "record_hash": jobs.record_hash_job,
    "fill_constant_default": jobs.fill_constant_default,
    "check_row_constraints": jobs.check_row_constraints,
    "normalize_status": jobs.normalize_status_job,
    "standardize_integers": jobs.standardize_integers,
    "zero_on_time_delay": jobs.zero_on_time_delay,
    "standardize_money": jobs.standardize_money,
    "map_sales_passenger_id": jobs.map_sales_passenger_id,
    "clean_airlines": jobs.clean_airlines,
    "infer_flight_airline": jobs.infer_flight_airline,
}
TABLES = ("airline_feed", "flight_feed", "status_feed", "agency_ticket_feed", "fix_rules")


def _norm(v):
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, feed_dir, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feed_dir}/{t}.parquet')")
    want = sorted(tuple(_norm(v) for v in row) for row in con.execute(REFERENCE_SQL[name]).fetchall())
    got = sorted(tuple(_norm(v) for v in row) for row in JOBS[name](spark, feed_dir).collect())
    assert len(got) == len(want)
    assert got == want
