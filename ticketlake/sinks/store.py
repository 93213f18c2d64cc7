"""A folder of Parquet tables with all-or-nothing commits.

Every write goes to a new snapshot folder ``<root>/<table>/<txn>``; nothing
is overwritten or deleted. A commit then records, in one small manifest
``<root>/_commits/commit=<n>``, which snapshot folders make up each table.
Readers take the latest manifest, so a load that fails before its commit
leaves every table as it was. The store assumes a single writer at a time.

Tables of ``schemas.PART_OF`` are written with one folder per part, and the
manifest names these folders, so parts are replaced and read one by one.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ticketlake.schemas import FLIGHT_PARTS, PART_OF, TABLES, by_part, conform, part_column

# Tables written partitioned by batch (staging and the quarantine and repair logs).
PARTITIONED = frozenset({"rejected_records", "repair_log", *[t for t in TABLES if t.startswith("stg_")]})

# Every row is written several times on its way into the warehouse.
COMPRESSION = "zstd"


def part_of(path: str) -> int:
    """The part that a folder of a table stored in parts holds."""
    return int(path.rsplit("part=", 1)[1])


class WarehouseStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifest: dict[str, list[str]] | None = None
        self._commit: int | None = None

    # ------------------------------------------------------------------ manifest
    def _load_manifest(self) -> None:
        try:
            commits = self.spark.read.parquet(f"{self.root}/_commits")
            latest = commits.agg(F.max("commit")).first()[0]
        except AnalysisException:
            latest = None
        if latest is None:
            self._manifest, self._commit = {}, 0
            return
        rows = commits.where(F.col("commit") == latest).select("table", "paths").collect()
        self._manifest = {r["table"]: list(r["paths"]) for r in rows}
        self._commit = int(latest)

    @property
    def manifest(self) -> dict[str, list[str]]:
        if self._manifest is None:
            self._load_manifest()
        return self._manifest

    @property
    def commit_number(self) -> int:
        if self._commit is None:
            self._load_manifest()
        return self._commit

    def read_paths(self, table: str, paths: list[str]) -> DataFrame:
        schema = TABLES[table]
        if not paths:
            # With the limit the optimizer knows that there are no rows, and leaves out joins with them.
            return self.spark.createDataFrame([], schema).limit(0)
        if table not in PARTITIONED:
            return self.spark.read.schema(schema).parquet(*paths)
        # Each snapshot of a batch-partitioned table is its own partitioned root.
        frames = [self.spark.read.schema(schema).parquet(p).select(*schema.fieldNames()) for p in paths]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def read(self, table: str) -> DataFrame:
        """The committed rows of ``table`` (empty with its schema if never written)."""
        return self.read_paths(table, self.manifest.get(table, []))

    def begin(self) -> "Transaction":
        return Transaction(self)

    def fork(self, root: str) -> "WarehouseStore":
        """A new store at ``root`` whose first commit shares this store's snapshots (no data is copied)."""
        other = WarehouseStore(self.spark, root)
        txn = other.begin()
        txn.tables = {k: list(v) for k, v in self.manifest.items()}
        txn.commit()
        return other


class Transaction:
    """Writes that become visible together at ``commit()``."""

    def __init__(self, store: WarehouseStore):
        self.store = store
        self.spark = store.spark
        self.id = uuid.uuid4().hex[:16]
        self.started_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        self.tables = {k: list(v) for k, v in store.manifest.items()}
        self._n = 0

    def _path(self, name: str) -> str:
        self._n += 1
        return f"{self.store.root}/{name}/{self.id}-{self._n:04d}"

    def read(self, table: str, parts: Iterable[int] | None = None) -> DataFrame:
        """Rows of ``table``, or of some of its parts, as this transaction sees them (its own writes included)."""
        paths = self.tables.get(table, [])
        return self.store.read_paths(table, paths if parts is None else [p for p in paths if part_of(p) in parts])

    def replace(self, table: str, df: DataFrame, parts: Iterable[int] | None = None, scattered: bool = False) -> None:
        """Write ``df`` as the whole new content of ``table``, or of these parts of it; other parts keep their files.

        With ``scattered``, for tables of many wide rows in few parts, every task writes a file for each part.
        """
        kept = [] if parts is None else [p for p in self.tables.get(table, []) if part_of(p) not in parts]
        self.tables[table] = [*kept, *self._write(table, df, scattered)]

    def _write(self, table: str, df: DataFrame, scattered: bool = False) -> list[str]:
        """Write the rows of ``df`` to new folders and return these."""
        path, rows = self._path(table), conform(df, table)
        if table not in PART_OF:
            rows.write.parquet(path, compression=COMPRESSION)
            return [path]
        if scattered:
            with self._open_files(FLIGHT_PARTS):
                rows.withColumn("part", part_column(table)).write.partitionBy("part").parquet(path, compression=COMPRESSION)
        else:
            by_part(rows, table).write.partitionBy("part").parquet(path, compression=COMPRESSION)
        written = self.spark.read.schema("part long").parquet(path).distinct().collect()
        return [f"{path}/part={row.part}" for row in sorted(written)]

    @contextmanager
    def _open_files(self, number: int) -> Iterator[None]:
        """Lets a task keep so many files open at once, so that it need not sort its rows by part."""
        name = "spark.sql.maxConcurrentOutputFileWriters"
        before = self.spark.conf.get(name)
        self.spark.conf.set(name, str(number))
        try:
            yield
        finally:
            self.spark.conf.set(name, before)

    def append(self, table: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Add the rows of ``df`` to ``table``."""
        if table in PART_OF:
            self.tables[table] = [*self.tables.get(table, []), *self._write(table, df)]
            return
        path = self._path(table)
        writer = conform(df, table).write
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path, compression=COMPRESSION)
        self.tables[table] = [*self.tables.get(table, []), path]

    def parts_with(self, table: str, rows: DataFrame) -> set[int]:
        """The parts of ``table`` that ``rows``, which have the columns it is parted by, fall into."""
        return {int(row[0] or 0) for row in rows.select(F.expr(PART_OF[table])).distinct().collect()}

    def reset(self, tables: Iterable[str] = tuple(TABLES)) -> None:
        """Empty these tables, all by default (the old snapshots stay on disk, unreferenced)."""
        self.tables |= {table: [] for table in tables}

    def work(self, name: str, df: DataFrame) -> DataFrame:
        """Materialise an intermediate result below the transaction and read it back.

        This cuts lineage at a durable, shared location, so later steps
        neither recompute it nor depend on executors that may be lost.
        """
        path = self._path(f"_work/{name}")
        df.write.parquet(path, compression=COMPRESSION)
        return self.spark.read.parquet(path)

    def commit(self) -> None:
        number = self.store.commit_number + 1
        rows = [(t, p) for t, p in sorted(self.tables.items())]
        manifest = self.spark.createDataFrame(rows, "table string, paths array<string>")
        manifest.coalesce(1).write.parquet(f"{self.store.root}/_commits/commit={number}")
        self.store._manifest = {t: list(p) for t, p in rows}
        self.store._commit = number
