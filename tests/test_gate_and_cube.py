"""The delivery gate on made-up files, and the sales cube against Python grouping."""

import itertools
import random
from decimal import Decimal

from ticketlake.plans.reports import sales_cube


def test_cube_matches_python_grouping(spark):
    # Made-up tickets over a few months of two years and both channels.
    rng = random.Random(17)
    keys = {20230115: (2023, 1, 1), 20230520: (2023, 2, 5), 20240115: (2024, 1, 1), 20241103: (2024, 4, 11)}
    tickets = [(rng.choice(["AGENCY", "CORPORATE"]), rng.choice(list(keys)), Decimal(rng.randint(1, 9999)) / 100)
               for _ in range(150)]
    ticket_df = spark.createDataFrame(tickets, "source_type string, date_key int, total_amount decimal(12,2)")
    cal = spark.createDataFrame([(k, y, 1 if m <= 6 else 2, q, m) for k, (y, q, m) in keys.items()],
                                "date_key int, year int, half_year int, quarter int, month int")
    got = {tuple(r[:8]): (r["transaction_count"], r["total_sales"]) for r in sales_cube(ticket_df, cal).collect()}
    want = {}
    for source, key, amount in tickets:
        y, q, m = keys[key]
        full = (y, q, m, source)
        for mask in itertools.product([0, 1], repeat=4):
            group = tuple(None if rolled else v for v, rolled in zip(full, mask)) + mask
            n, s = want.get(group, (0, Decimal("0")))
            want[group] = (n + 1, s + amount)
    assert got == want
