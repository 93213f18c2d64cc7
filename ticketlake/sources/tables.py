"""Access to the delivered feed tables.

Feeds arrive as one table per feed: either text columns exactly as delivered
(with ``source_file`` and ``source_row``) or raw lines (``source_file``,
``line_no``, ``line``) for files whose layout needs line-level repair.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.config import BROADCAST_ROW_LIMIT

FEED_TABLES = (
    "airline_feed",
    "airport_lines",
    "passenger_lines",
    "flight_feed",
    "corporate_ticket_feed",
    "agency_ticket_feed",
    "status_feed",
    "status_messages",
)
RULE_TABLES = ("airport_defaults", "airport_seeds", "country_aliases", "fix_rules")

# Columns that identify a delivered record; rows equal on them are copies.
RECORD_KEYS = {
    "airline_feed": ("source_file", "source_row"),
    "flight_feed": ("source_file", "source_row"),
    "corporate_ticket_feed": ("source_file", "source_row"),
    "agency_ticket_feed": ("source_file", "source_row"),
    "status_feed": ("source_file", "source_row"),
    "airport_lines": ("source_file", "line_no"),
    "passenger_lines": ("source_file", "line_no"),
    "status_messages": ("topic", "topic_partition", "topic_offset"),
}


class FeedTables:
    """Reads the feed and rule tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def feed(self, name: str) -> DataFrame:
        """A feed spread over the session's parallelism.

        Feed tables hold each delivered record once (a record is identified by
        ``RECORD_KEYS``), so no de-duplication shuffle is needed. A feed that
        arrives in fewer input splits than the session has cores (a small,
        unsplittable file) is spread round-robin so its row-level cleaning runs
        in parallel; large inputs already have enough splits and are left alone.
        """
        return spread(self.raw(name))

    def rules(self, name: str) -> DataFrame:
        """A rule table, exact repeats removed, marked small once its size is proven."""
        return prove_small(self.raw(name).dropDuplicates())

    @cached_property
    def airport_defaults(self) -> DataFrame:
        return keep_small(self.rules("airport_defaults"), lambda d: d.dropDuplicates(["airport_key"]))

    @cached_property
    def airport_seeds(self) -> DataFrame:
        return keep_small(self.rules("airport_seeds"), lambda d: d.dropDuplicates(["airport_key"]))

    @cached_property
    def country_aliases(self) -> DataFrame:
        return self.rules("country_aliases")

    @cached_property
    def fix_rules(self) -> DataFrame:
        return self.rules("fix_rules")


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism only if it has fewer partitions.

    Rows are dealt out evenly, whatever file they came in, so one large
    delivery uses every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


_SMALL = "_ticketlake_small"


def prove_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Count ``df`` once and mark it small when it has at most ``limit`` rows."""
    setattr(df, _SMALL, df.count() <= limit)
    return df


def is_small(df: DataFrame) -> bool:
    return bool(getattr(df, _SMALL, False))


def keep_small(source: DataFrame, derive) -> DataFrame:
    """A frame derived from ``source`` by filtering or aggregating keeps its size proof."""
    out = derive(source)
    setattr(out, _SMALL, is_small(source))
    return out


def bounded_broadcast(df: DataFrame, small: bool | None = None) -> DataFrame:
    """Broadcast ``df`` only when its size is proven small.

    Otherwise the plain DataFrame is returned: Spark plans a shuffle join and
    adaptive execution still broadcasts it at run time if its measured size
    falls under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
    """
    return F.broadcast(df) if (is_small(df) if small is None else small) else df
