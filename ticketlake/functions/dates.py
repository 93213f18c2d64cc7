"""Date and timestamp parsing from the textual forms the feeds use."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.functions.text import col_of, norm_text

# English month abbreviations, January first; matched ignoring case.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Accepted date layouts, tried in this order; the first real date wins. There is no year 0.
ISO_DATE = r"^(?!0000)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"  # yyyy-M-d
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})$"  # M/d/yyyy
DAY_MON_YY = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$"  # d-MMM-yy
DAY_MON_YYYY = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$"  # d-MMM-yyyy
COMPACT_DATE = r"^(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})$"  # yyyyMMdd, exactly 8 digits

# Accepted time stamps: yyyy-MM-ddTHH:mm:ss[Z], yyyy-MM-dd HH:mm:ss, yyyy-MM-dd.
ISO_T_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$"
SPACED_TIME = r"^(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?$"


MONTH_LETTERS = "".join(MONTH_ABBREVIATIONS)
DAY_MON_YEAR = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2}|(?!0000)[0-9]{4})$"  # d-MMM-yy or d-MMM-yyyy


def _three_parts(s: Column, sep: str) -> tuple[Column, Column, Column]:
    """First, second and third field of ``s`` split on a literal separator (no regex)."""
    return (F.substring_index(s, sep, 1), F.substring_index(F.substring_index(s, sep, 2), sep, -1),
            F.substring_index(F.substring_index(s, sep, 3), sep, -1))


def _month_number(abbrev: Column) -> Column:
    """1-12 for an English month abbreviation in any case, else NULL."""
    pos = F.instr(F.lit(MONTH_LETTERS), F.upper(abbrev))
    return F.when((F.length(abbrev) == 3) & (pos % 3 == 1), ((pos + 2) / 3).cast("int"))


def parse_date(raw: Column | str, normalized: Column | None = None) -> tuple[Column, Column]:
    """Return (date, reason) for date text in any accepted layout.

    The layouts have distinct shapes, so the first layout giving a real date
    is the one whose shape matches. Two-digit years 69-99 are 1969-1999 and
    00-68 are 2000-2068. Pass the already normalised text as ``normalized``
    to avoid normalising twice.
    """
    raw = col_of(raw)
    s = norm_text(raw) if normalized is None else normalized
    month, day, year = _three_parts(s, "/")
    d, mon, y = _three_parts(s, "-")
    century = F.when(F.length(y) == 4, F.lit("")).when(y >= "69", F.lit("19")).otherwise(F.lit("20"))
    # Each layout is rewritten as yyyy-M-d, so that the date is worked out once and only by the layout that matches.
    iso = (
        F.when(s.rlike(ISO_DATE), s)
        .when(s.rlike(COMPACT_DATE), F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2)))
        .when(s.rlike(US_DATE), F.concat_ws("-", year, month, day))
        .when(s.rlike(DAY_MON_YEAR), F.concat(century, y, F.lit("-"), _month_number(mon).cast("string"), F.lit("-"), d))
    )
    value = iso.try_cast("date")
    return value, F.when(value.isNull(), date_problem(raw))


def date_problem(raw: Column) -> Column:
    """Why a text holds no date, for texts that ``parse_date`` finds none in."""
    return F.concat(F.lit("Unsupported date format: "), F.coalesce(raw.cast("string"), F.lit("")))


def date_key(d: Column | str) -> Column:
    """Integer yyyyMMdd key of a date."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def in_calendar(d: Column, start: _dt.date, end: _dt.date) -> Column:
    return d.between(F.lit(start), F.lit(end))


def parse_timestamp(raw: Column | str, normalized: Column | None = None) -> tuple[Column, Column]:
    """Return (timestamp_ntz, reason) for time text in an accepted form.

    A trailing 'Z' after a 'T' form is a literal; a date alone is midnight.
    Fractions, offsets and other forms are rejected.
    """
    raw = col_of(raw)
    trimmed = norm_text(raw) if normalized is None else normalized
    s = F.regexp_replace(trimmed, ISO_T_TIME, "$1 $2")
    # Only outer spaces may differ from the accepted form; white space within the text must be as it is there.
    matched = s.rlike(SPACED_TIME) & F.contains(raw.cast("string"), trimmed)
    value = F.when(matched, s.try_cast("timestamp_ntz"))
    reason = F.when(
        value.isNull(), F.concat(F.lit("Unsupported datetime format: "), F.coalesce(raw.cast("string"), F.lit("")))
    )
    return value, reason


def file_date(source_file: Column | str) -> Column:
    """Midnight of the yyyyMMdd delivery date embedded in a file name."""
    digits = F.regexp_extract(col_of(source_file), r"(\d{8})", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd").cast("timestamp_ntz")
