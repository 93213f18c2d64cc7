"""Integer typing of identifiers and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.functions.text import col_of, norm_text


def parse_delay(raw: Column | str) -> tuple[Column, Column]:
    """Return (delay int, is_valid) for delay text.

    NULL or empty text is 0. Otherwise the normalised text must be an
    optionally signed run of ASCII digits that fits a 32-bit integer.
    """
    raw = col_of(raw)
    empty = raw.isNull() | (raw == "")
    s = norm_text(raw)
    value = F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))
    delay = F.when(empty, F.lit(0)).otherwise(value)
    return delay, delay.isNotNull()


def parse_transaction_id(text: Column) -> Column:
    """A transaction id: normalised ASCII digits fitting a long, else NULL."""
    s = norm_text(text)
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint")).when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))
