"""Column functions: each takes and returns Spark ``Column`` expressions."""

from ticketlake.functions.dates import date_key, date_problem, file_date, in_calendar, parse_date, parse_timestamp
from ticketlake.functions.eligibility import eligibility
from ticketlake.functions.keys import (
    normalize_status,
    sales_passenger_crosswalk,
    strip_passenger_zeros,
    valid_passenger_key,
)
from ticketlake.functions.money import dollar_label, money_problem, money_text, parse_money
from ticketlake.functions.numbers import parse_delay, parse_transaction_id
from ticketlake.functions.text import blank, full_match, norm_text, norm_texts, norm_title, norm_upper, record_hash

__all__ = [
    "blank",
    "date_key",
    "date_problem",
    "dollar_label",
    "eligibility",
    "file_date",
    "full_match",
    "in_calendar",
    "money_problem",
    "money_text",
    "norm_text",
    "norm_texts",
    "norm_title",
    "norm_upper",
    "normalize_status",
    "parse_date",
    "parse_delay",
    "parse_money",
    "parse_timestamp",
    "parse_transaction_id",
    "record_hash",
    "sales_passenger_crosswalk",
    "strip_passenger_zeros",
    "valid_passenger_key",
]
