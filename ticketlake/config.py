"""Defaults shared by the jobs. Every job takes these as arguments too."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Delay, in minutes, from which a delayed flight qualifies for compensation.
DEFAULT_THRESHOLD_MINUTES = 180

# Inclusive calendar covered by the date dimension; sales outside it are rejected.
CALENDAR_START = _dt.date(2023, 1, 1)
CALENDAR_END = _dt.date(2026, 12, 31)

# Master passenger keys are "P" followed by this many digits.
PASSENGER_KEY_DIGITS = 10
# Sales feeds reference passengers as "P" + SALES_ID_DIGITS digits n; the
# master key is "P" + (SALES_ID_OFFSET + n), zero-padded to the master width.
SALES_ID_DIGITS = 9
SALES_ID_OFFSET = 1_000_000_000

# Default alliance for airlines delivered without one.
DEFAULT_ALLIANCE = "Independent"

# Allowed values of the passenger loyalty tier and the flight status.
LOYALTY_TIERS = ("Bronze", "Silver", "Gold", "Platinum")
FLIGHT_STATUSES = ("ON_TIME", "DELAYED", "CANCELLED")

# Largest rule or lookup table we agree to broadcast (rows).
BROADCAST_ROW_LIMIT = 2_000_000


@dataclass(frozen=True)
class CleaningOptions:
    """Parameters of the cleaning rules."""

    calendar_start: _dt.date = CALENDAR_START
    calendar_end: _dt.date = CALENDAR_END
    passenger_key_digits: int = PASSENGER_KEY_DIGITS
    sales_id_digits: int = SALES_ID_DIGITS
    sales_id_offset: int = SALES_ID_OFFSET
    default_alliance: str = DEFAULT_ALLIANCE
