"""Business-key standardisation: passenger keys, sales passenger ids, status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.functions.text import col_of, norm_text


def strip_passenger_zeros(key: Column) -> Column:
    """'P' followed by zeros and digits loses the leading zeros ('P002345' -> 'P2345')."""
    return F.regexp_replace(key, r"^P0+([0-9]+)$", "P$1")


def valid_passenger_key(key: Column, digits: int) -> Column:
    return F.coalesce(key.rlike(rf"^P[0-9]{{{digits}}}$"), F.lit(False))


def sales_passenger_crosswalk(sales_id: Column, digits: int, offset: int) -> Column:
    """'P' + n (exactly ``digits`` digits) maps to 'P' + (offset + n); else NULL."""
    pattern = rf"^P([0-9]{{{digits}}})$"
    number = F.regexp_extract(sales_id, pattern, 1).try_cast("decimal(38,0)") + F.lit(offset)
    return F.when(sales_id.rlike(pattern), F.concat(F.lit("P"), number.cast("string")))


def normalize_status(raw: Column | str) -> Column:
    """Upper case with spaces as underscores ('on time' -> 'ON_TIME')."""
    return F.translate(F.upper(norm_text(col_of(raw))), " ", "_")
