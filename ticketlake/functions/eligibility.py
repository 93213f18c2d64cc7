"""Disruption-compensation eligibility of a flight status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.config import DEFAULT_THRESHOLD_MINUTES
from ticketlake.functions.text import col_of, norm_text


def eligibility(status: Column | str, delay: Column | str, threshold: int = DEFAULT_THRESHOLD_MINUTES) -> tuple[Column, Column]:
    """Return (is_eligible, reason).

    Cancelled flights qualify; delayed ones qualify from ``threshold`` minutes.
    """
    status = F.upper(norm_text(col_of(status)))
    delay = col_of(delay)
    delayed = status == "DELAYED"
    reached = delayed & F.coalesce(delay >= F.lit(threshold), F.lit(False))
    is_eligible = (status == "CANCELLED") | reached
    reason = (
        F.when(status == "CANCELLED", F.lit("Eligible because the flight was cancelled."))
        .when(reached, F.format_string("Eligible because the delay reached %d minutes.", delay))
        .when(delayed, F.lit(f"Not eligible because the delay was below {threshold} minutes."))
        .when(status == "ON_TIME", F.lit("Not eligible because the flight was on time."))
        .otherwise(F.lit("No qualifying flight disruption was recorded."))
    )
    return is_eligible, reason
