"""ticketlake: a Spark-native warehouse for airline ticket-sales feeds.

Raw CSV feeds (airlines, airports, passengers, flights, corporate and agency
ticket sales, flight-status events) are standardised, repaired, validated and
de-duplicated with a full audit trail; loaded into slowly changing dimensions
and sales facts; and summarised into a ticket mart, a monthly summary and
reports. Every job is a DataFrame -> DataFrame function built from Spark's
built-in expressions, so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
