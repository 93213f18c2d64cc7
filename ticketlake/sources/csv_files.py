"""Reading delivered CSV files with their line numbers.

Row numbers matter: the first valid row of a key wins, and every reject and
repair points back at its line. Files are read as text and split by Spark;
each split numbers its own lines (``row_number`` over the split, whose order
``monotonically_increasing_id`` keeps), and a small table of line counts per
(file, split) gives each split its offset. No file is ever read by a single
task just to number it.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.sources.lines import BOM, split_csv_line


def _number(df: DataFrame, counted: str) -> DataFrame:
    """Adds ``n``: 1-based position of rows flagged ``counted`` within their file, in file order."""
    w = Window.partitionBy("source_file", "_block").orderBy("_seq")
    df = df.withColumn("_in_block", F.sum(F.col(counted).cast("long")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    blocks = df.groupBy("source_file", "_block").agg(F.sum(F.col(counted).cast("long")).alias("_cnt"))
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    return df.join(blocks, ["source_file", "_block"]).withColumn(
        "n", F.col("_offset") + F.col("_in_block")).drop("_offset", "_in_block")


def _split_lines(spark: SparkSession, paths: str | Sequence[str], separator: str | None = None) -> DataFrame:
    """Lines with their file, split (block) start and read order. By default LF, CRLF and CR all end a line."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths, lineSep=separator).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )


def _quoted_after(line: Column, quoted_before: bool) -> Column:
    """Whether a quoted field is open after ``line``, given whether one was open before it.

    A quote opens a field only at its start; elsewhere outside quotes it is plain text.
    """
    plain, quoted, may_open = F.lit(0), F.lit(1), F.lit(2)
    # Each piece is the text between two quotes, so a step reads a piece and the quote after it.
    pieces = F.split(line, '"')
    state = F.aggregate(
        F.slice(pieces, 1, F.size(pieces) - 1), quoted if quoted_before else may_open,
        lambda before, piece: F.when(before == quoted, may_open)
        .when(piece.endswith(",") | ((before == may_open) & (piece == "")), quoted).otherwise(plain))
    return F.when(F.contains(line, F.lit('"')), state == quoted).otherwise(F.lit(quoted_before))


def _quoted_before(df: DataFrame, within: Sequence[str], order: str, first: Column) -> DataFrame:
    """Adds ``_quoted``: whether a quoted field is open before each row, ``first`` being so before the first one.

    ``_if_plain`` and ``_if_quoted`` say what holds after a row for either state before it. Where they agree,
    the state is known whatever came before; elsewhere a row keeps or swaps it. So the state is that after
    the last such row, swapped as often as rows have done so since.
    """
    earlier = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    swaps = F.col("_if_plain") & ~F.col("_if_quoted")
    df = df.withColumn("_odd", F.coalesce(F.sum(swaps.cast("long")).over(earlier), F.lit(0)) % 2 == 1)
    settled = F.when(F.col("_if_plain") == F.col("_if_quoted"), F.col("_if_plain") != F.col("_odd"))
    df = df.withColumn("_settled", settled).withColumn("_last", F.last("_settled", ignorenulls=True).over(earlier))
    return df.withColumn("_quoted", F.coalesce("_last", first) != F.col("_odd")).drop("_settled", "_last", "_odd")


def _with_open_quotes(lines: DataFrame) -> DataFrame:
    """Adds ``_quoted`` and ``_stays``: whether a quoted field is open before and after each line of its file.

    Every split is scanned on its own for both states it may begin in; one row per split then settles which it was.
    """
    lines = lines.withColumns({"_if_plain": _quoted_after(F.col("line"), False), "_if_quoted": _quoted_after(F.col("line"), True)})
    split = ["source_file", "_block"]
    for name, state in (("_from_plain", False), ("_from_quoted", True)):
        lines = _quoted_before(lines, split, "_seq", F.lit(state)).withColumnRenamed("_quoted", name)

    def after(start: str) -> Column:
        return F.when(F.col(start), F.col("_if_quoted")).otherwise(F.col("_if_plain"))

    ends = lines.groupBy(*split).agg(
        F.max_by(after("_from_plain"), "_seq").alias("_if_plain"), F.max_by(after("_from_quoted"), "_seq").alias("_if_quoted"))
    starts = _quoted_before(ends, ["source_file"], "_block", F.lit(False)).select(*split, F.col("_quoted").alias("_start"))
    lines = lines.join(starts, split).withColumn("_quoted", F.when(F.col("_start"), F.col("_from_quoted")).otherwise(F.col("_from_plain")))
    return lines.withColumn("_stays", after("_quoted")).drop("_if_plain", "_if_quoted", "_from_plain", "_from_quoted", "_start")


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(source_file, line_no, line) for every physical line of the files, blank lines included."""
    lines = _number(_split_lines(spark, paths).withColumn("_any", F.lit(True)), "_any")
    return lines.select("source_file", F.col("n").alias("line_no"), "line")


def read_csv_records(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Headed CSV records as text, bound to ``columns`` by header name (ignoring case and space).

    Each record keeps ``source_file`` and ``source_row``: records are
    numbered from 2 and blank lines are skipped. Missing header names give
    NULL columns; extra columns are ignored. LF or CRLF ends a record, and a
    quoted field may hold line breaks, also where a large file is split over
    tasks. A quote that is never closed runs to the end of its file. The
    header is one line.
    """
    lines = _with_open_quotes(_split_lines(spark, paths, "\n"))
    ended = F.regexp_replace("line", r"\r\z", "")
    lines = lines.withColumn("_record", ~F.col("_quoted") & (ended != ""))
    numbered = _number(lines, "_record").where(F.col("_record") | F.col("_quoted"))
    whole = numbered.where(~F.col("_quoted") & ~F.col("_stays")).select("source_file", "n", ended.alias("line"))
    parts = numbered.where(F.col("_quoted") | F.col("_stays")).groupBy("source_file", "n").agg(
        F.array_sort(F.collect_list(F.struct("_block", "_seq", "line"))).alias("parts"))
    joined = F.array_join(F.col("parts.line"), "\n")
    records = whole.unionByName(parts.select("source_file", "n", F.regexp_replace(joined, r"\r\z", "").alias("line")))
    header = records.where(F.col("n") == 1).select(
        "source_file",
        F.transform(split_csv_line(F.regexp_replace("line", "^" + BOM, "")),
                    lambda h: F.lower(F.trim(h))).alias("_header"))
    fields = records.where(F.col("n") > 1).join(header, "source_file").withColumn("_fields", split_csv_line(F.col("line")))
    values = [
        F.get(F.col("_fields"), F.array_position("_header", c.lower()).cast("int") - 1).alias(c)
        for c in columns
    ]
    return fields.select("source_file", F.col("n").alias("source_row"), *values)
