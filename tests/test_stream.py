"""The status stream: decoding, validation, first-arrival storage, restarts."""

import datetime as dt

from pyspark.sql import functions as F

from ticketlake.plans import jobs


def test_stream_equals_batch_and_restart_adds_nothing(spark, small_dir, tmp_root):
    streamed = jobs.stream_status_events(spark, small_dir, work_dir=f"{tmp_root}/s", restarts=1)
    keys = ["flight_key", "event_time", "status"]
    assert streamed.count() == streamed.select(*keys).distinct().count()
    judged = jobs.stream_event_eligibility(spark, small_dir)
    validated = jobs._validated(spark, small_dir).where(F.col("valid"))
    batch = validated.join(judged.where("loaded"), ["topic_partition", "topic_offset"]).select(*keys)
    assert sorted(map(tuple, streamed.select(*keys).collect())) == sorted(map(tuple, batch.collect()))


def test_streamed_marts_equal_a_full_rebuild(spark, small_dir, tmp_root):
    from ticketlake.plans import marts as M
    from ticketlake.sinks.store import WarehouseStore

    summary = jobs.stream_refresh_marts(spark, small_dir, work_dir=f"{tmp_root}/m")
    store = WarehouseStore(spark, f"{tmp_root}/m/warehouse")
    assert store.read("flight_status_events").where(F.col("batch_id").isNull()).count() > 0
    rebuilt = M.ticket_mart(store.read)
    cols = ["source_type", "transaction_id", "flight_status", "delay_minutes", "is_eligible", "eligibility_reason"]
    assert sorted(map(tuple, store.read("mart_passenger_ticket").select(*cols).collect())) == sorted(
        map(tuple, rebuilt.select(*cols).collect()))
    full = M.monthly_summary(rebuilt).select(*summary.columns)
    assert sorted(map(tuple, summary.collect())) == sorted(map(tuple, full.collect()))
