"""CSV scans over raw text lines.

Some feeds cannot be read by a plain CSV reader: airport names hold unquoted
commas, and passenger files wrap each whole line in quotes. These scans take a
table of lines (``source_file``, ``line_no``, ``line``), split each line by CSV
rules (double quotes enclose a field, doubled quotes escape one) and keep the
lines whose field count is wrong as ``raw`` with ``field_count``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import norm_text
from ticketlake.sources.tables import bounded_broadcast, is_small

# One CSV field: a quoted run (possibly unterminated, possibly followed by
# stray text) or any text without a comma. Possessive quantifiers keep very
# long fields off the stack.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'"{_QUOTED}"?[^,]*+|[^,]*+'
# Matched against the line with a comma in front, so every field match starts by consuming a comma.
_FIELDS = r",(" + _FIELD + r")"
BOM = "\ufeff"


def split_csv_line(line: Column) -> Column:
    """array<string> of the line's fields; an empty line has none."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELDS), F.lit(1))
    quoted = rf'^"({_QUOTED})"?(.*)$'
    values = F.transform(
        tokens,
        lambda t: F.when(
            t.startswith('"'),
            F.concat(F.replace(F.regexp_extract(t, quoted, 1), F.lit('""'), F.lit('"')),
                     F.regexp_extract(t, quoted, 2)),
        ).otherwise(t),
    )
    return F.when(line == "", F.array().cast("array<string>")).otherwise(values)


def _strip_bom(c: Column) -> Column:
    return F.regexp_replace(c, "^" + BOM, "")


def ragged_scan(lines: DataFrame, comma_in_name_keys: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Airport-style scan: one row per line after line 1 of each file.

    A line with one field too many whose first field (trimmed) is a key in
    ``comma_in_name_keys`` (column ``key``) gets fields 2 and 3 rejoined with a
    comma. Lines with another count keep ``raw`` and ``field_count``.
    """
    n = len(columns)
    data = lines.where(F.col("line_no") > 1).withColumn("_fields", split_csv_line(F.col("line")))
    data = data.withColumn("_first", norm_text(F.get(F.col("_fields"), 0)))
    flagged = comma_in_name_keys.select(F.col("key").alias("_first"), F.lit(True).alias("_comma_in_name"))
    data = data.join(bounded_broadcast(flagged, is_small(comma_in_name_keys)), "_first", "left")
    rejoin = (F.size("_fields") == n + 1) & F.coalesce(F.col("_comma_in_name"), F.lit(False))
    fields = F.when(
        rejoin,
        F.concat(
            F.slice("_fields", 1, 1),
            F.array(F.concat_ws(",", F.get(F.col("_fields"), 1), F.get(F.col("_fields"), 2))),
            F.slice("_fields", 4, n),
        ),
    ).otherwise(F.col("_fields"))
    data = data.withColumn("_fields", fields)
    good = F.size("_fields") == n
    return data.select(
        "source_file",
        "line_no",
        *[F.when(good, F.get(F.col("_fields"), i)).alias(c) for i, c in enumerate(columns)],
        F.when(~good, F.col("line")).alias("raw"),
        F.when(~good, F.size("_fields")).cast("int").alias("field_count"),
    )


def wrapped_scan(lines: DataFrame, columns: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Passenger-style scan: whole-line quotes are unwrapped before splitting. ``keep`` names columns of ``lines`` to return too."""
    n = len(columns)
    line = F.col("line")
    wrapped = (F.length(line) >= 2) & line.startswith('"') & line.endswith('"')
    inner = F.regexp_replace(F.substring(line, F.lit(2), F.length(line) - 2), '""', '"')
    data = lines.where(F.col("line_no") > 1).withColumn(
        "_fields", split_csv_line(F.when(wrapped, inner).otherwise(line))
    )
    good = F.size("_fields") == n
    return data.select(
        "source_file",
        "line_no",
        *[F.when(good, F.get(F.col("_fields"), i)).alias(c) for i, c in enumerate(columns)],
        F.when(~good, F.col("line")).alias("raw"),
        F.when(~good, F.size("_fields")).cast("int").alias("field_count"),
        *keep,
    )


def header_fields(lines: DataFrame) -> DataFrame:
    """(source_file, header array<string>) from line 1, BOM removed, whole-line quotes unwrapped."""
    line = _strip_bom(F.col("line"))
    wrapped = (F.length(line) >= 2) & line.startswith('"') & line.endswith('"')
    inner = F.regexp_replace(F.substring(line, F.lit(2), F.length(line) - 2), '""', '"')
    return lines.where(F.col("line_no") == 1).select(
        "source_file", split_csv_line(F.when(wrapped, inner).otherwise(line)).alias("header")
    )
