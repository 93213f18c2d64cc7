"""Money parsing: text to exact decimal(12,2), with a reason on failure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.functions.text import col_of, norm_text

MONEY_TYPE = "decimal(12,2)"
# An ASCII decimal number, optionally signed, with an optional exponent.
DECIMAL_SYNTAX = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# What nearly all amounts look like: they fit as they are, with nothing to round.
PLAIN_SYNTAX = r"^[0-9]{1,10}([.][0-9]{1,2})?$"


def parse_money(raw: Column | str, normalized: Column | None = None) -> tuple[Column, Column]:
    """Return (amount decimal(12,2), reason) for raw money text.

    The text is normalised and every '$' and ',' removed. Blank gives
    'Missing numeric value'; text that is not a finite ASCII decimal number
    gives 'Invalid numeric value: <raw>'. The value is rounded half-even to
    cents; a negative result gives 'Negative amounts are not allowed' and one
    that does not fit decimal(12,2) is invalid.
    """
    raw = col_of(raw)
    text = norm_text(raw) if normalized is None else normalized
    cleaned = F.trim(F.translate(text, "$,", ""))
    rounded = F.bround(cleaned.try_cast("decimal(38,18)"), 2)
    # Below zero, only what rounds to zero is an amount.
    amount = (
        F.when(text.rlike(PLAIN_SYNTAX), text.try_cast(MONEY_TYPE))
        .when(cleaned.rlike(DECIMAL_SYNTAX) & (~cleaned.startswith("-") | (rounded == 0)), rounded.try_cast(MONEY_TYPE))
    )
    return amount, F.when(amount.isNull(), money_problem(raw, text))


def money_problem(raw: Column, normalized: Column) -> Column:
    """Why a text holds no amount, for texts that ``parse_money`` finds none in."""
    cleaned = F.trim(F.translate(normalized, "$,", ""))
    return (
        F.when(cleaned == "", F.lit("Missing numeric value"))
        .when(cleaned.startswith("-") & cleaned.rlike(DECIMAL_SYNTAX), F.lit("Negative amounts are not allowed"))
        .otherwise(F.concat(F.lit("Invalid numeric value: "), F.coalesce(raw.cast("string"), F.lit(""))))
    )


def money_text(amount: Column | str) -> Column:
    """Plain two-decimal text without separators (1734.5 -> '1734.50')."""
    return col_of(amount).cast(MONEY_TYPE).cast("string")


def dollar_label(amount: Column | str) -> Column:
    """'$' + amount with comma thousands separators and two decimals."""
    return F.concat(F.lit("$"), F.format_number(col_of(amount), 2))
