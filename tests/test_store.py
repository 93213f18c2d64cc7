"""The warehouse store: writes become visible only at commit; forks share snapshots."""

from ticketlake.sinks.store import WarehouseStore


def _ledger_row(spark, batch_id):
    return spark.createDataFrame([(batch_id, "airlines", f"f{batch_id}.csv", 1, 1, 0, 0, "COMPLETED")],
                                 "batch_id long, dataset_name string, source_filename string, rows_received long, "
                                 "rows_loaded long, rows_rejected long, rows_repaired long, status string")


def test_uncommitted_writes_are_invisible(spark, tmp_root):
    store = WarehouseStore(spark, f"{tmp_root}/wh")
    txn = store.begin()
    txn.append("ingestion_batches", _ledger_row(spark, 1))
    assert txn.read("ingestion_batches").count() == 1
    assert WarehouseStore(spark, f"{tmp_root}/wh").read("ingestion_batches").count() == 0
    txn.commit()
    assert WarehouseStore(spark, f"{tmp_root}/wh").read("ingestion_batches").count() == 1
    abandoned = store.begin()
    abandoned.append("ingestion_batches", _ledger_row(spark, 2))
    assert WarehouseStore(spark, f"{tmp_root}/wh").read("ingestion_batches").count() == 1


def test_appends_accumulate_and_forks_share(spark, tmp_root):
    store = WarehouseStore(spark, f"{tmp_root}/wh")
    for batch in (1, 2, 3):
        txn = store.begin()
        txn.append("ingestion_batches", _ledger_row(spark, batch))
        txn.commit()
    assert sorted(r[0] for r in store.read("ingestion_batches").select("batch_id").collect()) == [1, 2, 3]
    fork = store.fork(f"{tmp_root}/fork")
    txn = fork.begin()
    txn.append("ingestion_batches", _ledger_row(spark, 4))
    txn.commit()
    assert fork.read("ingestion_batches").count() == 4
    assert WarehouseStore(spark, f"{tmp_root}/wh").read("ingestion_batches").count() == 3


def test_joins_with_a_table_never_written_are_left_out(spark, tmp_root, capsys):
    store = WarehouseStore(spark, tmp_root)
    flights = spark.range(3).selectExpr("cast(id as string) AS flight_key")
    known = flights.join(store.read("dim_flight"), "flight_key", "left_anti")
    assert known.count() == 3
    capsys.readouterr()
    known.explain()
    assert "Join" not in capsys.readouterr().out
