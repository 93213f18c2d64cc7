"""Text normalisation and record fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every run of Unicode white space or of the control separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c: Column | str) -> Column:
    """NULL becomes ''; white-space runs collapse to one space; ends are trimmed."""
    return F.trim(F.regexp_replace(F.coalesce(col_of(c).cast("string"), F.lit("")), WHITESPACE_RUN, " "))


def norm_texts(*cols: Column | str) -> Column:
    """The array of all normalised texts; where none has anything but visible ASCII characters, they stay as they are."""
    texts = F.array(*[col_of(c).cast("string") for c in cols])
    return F.when(F.array_join(texts, "").rlike("[^!-~]"), F.transform(texts, norm_text)).otherwise(
        F.transform(texts, lambda text: F.coalesce(text, F.lit(""))))


def norm_upper(c: Column | str) -> Column:
    return F.upper(norm_text(c))


def norm_title(c: Column | str) -> Column:
    """Normalised text with the first letter of each word upper case, the rest lower."""
    return F.initcap(norm_text(c))


def blank(c: Column | str) -> Column:
    """True when the normalised text is empty (NULL included)."""
    return norm_text(c) == F.lit("")


def record_hash(*cols: Column | str) -> Column:
    """Lower-case hex SHA-256 of the normalised values joined by '|'."""
    return F.sha2(F.concat_ws("|", *[norm_text(c) for c in cols]), 256)


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (NULL gives false)."""
    return F.coalesce(c.rlike(r"\A(?:" + pattern + r")\z"), F.lit(False))
