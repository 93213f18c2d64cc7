"""Exports read back equal to what was written."""

from ticketlake.plans import jobs
from ticketlake.schemas import TABLES


def test_mart_export_round_trip(spark, small_dir, tmp_root):
    out = f"{tmp_root}/exports"
    counts = {r["export_name"]: r["rows_written"] for r in jobs.export_marts(spark, small_dir, out).collect()}
    mart = jobs.warehouse_for(spark, small_dir).read("mart_passenger_ticket").select(*jobs.MART_EXPORT)
    assert counts["mart_passenger_ticket"] == mart.count()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES["mart_passenger_ticket"].fields
                       if f.name in jobs.MART_EXPORT)
    back = spark.read.option("header", True).option("escape", '"').schema(schema).csv(
        f"{out}/mart_passenger_ticket").select(*jobs.MART_EXPORT)
    assert back.exceptAll(mart).count() == 0 and mart.exceptAll(back).count() == 0


def test_quality_logs_match_the_audit(spark, small_dir, tmp_root):
    written = {(r["dataset_name"], r["kind"]): r["rows_written"]
               for r in jobs.export_quality_logs(spark, small_dir, f"{tmp_root}/logs").collect()}
    for r in jobs.data_audit(spark, small_dir).collect():
        assert written[(r["dataset_name"], "rejects")] == r["rows_rejected"]
        assert written[(r["dataset_name"], "repairs")] == r["repairs_logged"]
