"""Reference SQL (DuckDB dialect) for the column jobs whose result plain SQL states.

Each statement reads the feed tables as views named after them. Tests run
them with DuckDB on small feeds and compare with the Spark jobs.
"""

# Unicode white space (as Java's and Python's \s) plus the separators U+001C..U+001F.
_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+"


def _n(col: str) -> str:
    """SQL for normalised text: NULL as '', white-space runs as one space, ends trimmed."""
    return f"trim(regexp_replace(coalesce({col}, ''), '{_WS}', ' ', 'g'))"


NORMALIZED_AIRLINE_TEXT = f"""
SELECT source_file, source_row,
       upper({_n('airline_key')}) AS airline_key,
       {_n('airline_name')} AS airline_name,
       {_n('alliance')} AS alliance
FROM airline_feed
"""

AIRLINE_RECORD_HASH = f"""
SELECT source_file, source_row,
       sha256({_n('airline_name')} || '|' || {_n('alliance')}) AS record_hash
FROM airline_feed
"""

DEFAULT_ALLIANCE_FILL = f"""
SELECT source_file, source_row,
       CASE WHEN {_n('alliance')} = '' THEN 'Independent' ELSE {_n('alliance')} END AS alliance,
       {_n('alliance')} = '' AS filled
FROM airline_feed
"""

SAME_AIRPORT_ROUTES = f"""
SELECT source_file, source_row,
       upper({_n('origin_airport_key')}) = upper({_n('destination_airport_key')}) AS same_airport
FROM flight_feed
"""

NORMALIZED_STATUS = f"""
SELECT source_file, source_row,
       replace(upper({_n('status')}), ' ', '_') AS status,
       replace(upper({_n('status')}), ' ', '_') IN ('ON_TIME', 'DELAYED', 'CANCELLED') AS valid
FROM status_feed
"""

_DELAY = f"""CASE WHEN delay_minutes IS NULL OR delay_minutes = '' THEN 0
                  WHEN regexp_full_match({_n('delay_minutes')}, '[+-]?[0-9]+')
                  THEN TRY_CAST({_n('delay_minutes')} AS INTEGER) END"""

TYPED_DELAYS = f"""
SELECT source_file, source_row, {_DELAY} AS delay_minutes, ({_DELAY}) IS NOT NULL AS is_valid
FROM status_feed
"""

ON_TIME_DELAY_ZEROED = f"""
SELECT source_file, source_row, 0 AS delay_minutes, d > 0 AS repaired
FROM (SELECT source_file, source_row, {_DELAY} AS d,
             replace(upper({_n('status')}), ' ', '_') AS s FROM status_feed)
WHERE s = 'ON_TIME' AND d IS NOT NULL AND d >= 0
"""

_MONEY_TEXT = f"trim(replace(replace({_n('ticket_price')}, '$', ''), ',', ''))"

TICKET_PRICE_MONEY = f"""
WITH c AS (
  SELECT source_file, source_row, ticket_price AS raw, {_MONEY_TEXT} AS s FROM agency_ticket_feed
), p AS (
  SELECT *, regexp_full_match(s, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok,
         round_even(TRY_CAST(s AS DECIMAL(38, 18)), 2) AS r
  FROM c
), v AS (
  SELECT *, CASE
      WHEN s = '' THEN 'Missing numeric value'
      WHEN NOT ok THEN 'Invalid numeric value: ' || coalesce(raw, '')
      WHEN r IS NULL AND starts_with(s, '-') THEN 'Negative amounts are not allowed'
      WHEN r IS NULL THEN 'Invalid numeric value: ' || coalesce(raw, '')
      WHEN r < 0 THEN 'Negative amounts are not allowed'
      WHEN abs(r) >= 10000000000 THEN 'Invalid numeric value: ' || coalesce(raw, '')
    END AS reason
  FROM p
)
SELECT source_file, source_row, CASE WHEN reason IS NULL THEN CAST(r AS DECIMAL(12, 2)) END AS ticket_price, reason
FROM v
"""

SALES_PASSENGER_MAPPING = f"""
WITH a AS (
  SELECT source_file, source_row, {_n('passenger_id')} AS p FROM agency_ticket_feed
), r AS (
  SELECT old_value, min(new_value) AS new_value FROM fix_rules
  WHERE dataset = 'sales' AND field = 'passenger_id' AND new_value IS NOT NULL AND old_value IS NOT NULL
  GROUP BY old_value
), m AS (
  SELECT a.*, coalesce(r.new_value,
           CASE WHEN regexp_full_match(a.p, 'P[0-9]{{9}}')
                THEN 'P' || CAST(1000000000 + CAST(substr(a.p, 2) AS BIGINT) AS VARCHAR) END) AS mapped
  FROM a LEFT JOIN r ON r.old_value = a.p
)
SELECT source_file, source_row,
       CASE WHEN p <> '' THEN mapped END AS passenger_id,
       CASE WHEN p = '' THEN 'Missing passenger ID'
            WHEN mapped IS NULL THEN 'Invalid sales passenger ID: ' || p END AS reason
FROM m
"""

_CLEAN_AIRLINE_ROWS = f"""
  n AS (
    SELECT source_file, source_row, upper({_n('airline_key')}) AS k, {_n('airline_name')} AS nm,
           {_n('alliance')} AS al
    FROM airline_feed
  ), r AS (
    SELECT *,
           CASE WHEN NOT regexp_full_match(k, '[A-Z0-9]{{2,3}}')
                THEN 'Airline key must contain two or three letters or numbers'
                WHEN nm = '' THEN 'Missing airline name' END AS pre,
           CASE WHEN al = '' THEN 'Independent' ELSE al END AS alliance_final
    FROM n
  ), c AS (
    SELECT *, min(CASE WHEN pre IS NULL THEN source_row END) OVER (PARTITION BY source_file, k) AS first_ok
    FROM r
  ), f AS (
    SELECT *, coalesce(pre, CASE WHEN source_row > first_ok THEN 'Duplicate airline key: ' || k END) AS reason
    FROM c
  )"""

CLEAN_AIRLINE_ROWS = f"""
WITH {_CLEAN_AIRLINE_ROWS}
SELECT source_file, source_row,
       CASE WHEN reason IS NULL THEN k END AS airline_key,
       CASE WHEN reason IS NULL THEN nm END AS airline_name,
       CASE WHEN reason IS NULL THEN alliance_final END AS alliance,
       CASE WHEN reason IS NULL THEN sha256(nm || '|' || alliance_final) END AS record_hash,
       reason
FROM f
"""

FLIGHT_AIRLINE_PREFIX = f"""
WITH {_CLEAN_AIRLINE_ROWS},
  keys AS (SELECT DISTINCT k FROM f WHERE reason IS NULL),
  flights AS (SELECT DISTINCT upper({_n('flight_key')}) AS flight_key FROM flight_feed)
SELECT flights.flight_key, arg_max(keys.k, length(keys.k)) AS airline_key
FROM flights LEFT JOIN keys ON starts_with(flights.flight_key, keys.k)
GROUP BY flights.flight_key
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "normalize_text": NORMALIZED_AIRLINE_TEXT,
    "record_hash": AIRLINE_RECORD_HASH,
    "fill_constant_default": DEFAULT_ALLIANCE_FILL,
    "check_row_constraints": SAME_AIRPORT_ROUTES,
    "normalize_status": NORMALIZED_STATUS,
    "standardize_integers": TYPED_DELAYS,
    "zero_on_time_delay": ON_TIME_DELAY_ZEROED,
    "standardize_money": TICKET_PRICE_MONEY,
    "map_sales_passenger_id": SALES_PASSENGER_MAPPING,
    "clean_airlines": CLEAN_AIRLINE_ROWS,
    "infer_flight_airline": FLIGHT_AIRLINE_PREFIX,
}
