"""Price periods from crawl batches merged in different orders, against a plain reading. All rows are made up."""

import random
from datetime import date, datetime, timedelta

from rankclean.plans.price_history import PriceHistory

SCHEMA = ("product_id string, stats_date date, crawl_date timestamp_ntz, update_date timestamp_ntz, price double, "
          "violations array<string>")


def expected(rows):
    best = {}
    for product, day, crawl, update, price, faults in rows:
        if not faults and None not in (product, day, crawl, price):
            best.setdefault(product, {}).setdefault(day, []).append((crawl, update or datetime.min, price))
    out = []
    for product, days in best.items():
        periods = []
        for day in sorted(days):
            price = max(days[day])[2]
            if periods and periods[-1][3] == price:
                periods[-1][4] += 1
            else:
                if periods:
                    periods[-1][2] = day
                periods.append([product, day, None, price, 1])
        out += map(tuple, periods)
    return sorted(out, key=lambda r: r[:2])


def test_any_order_gives_the_same_history(spark, tmp_path):
    rng = random.Random(5)
    start = datetime(2026, 1, 1)
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice([None, *(date(2026, 1, d) for d in range(1, 15))]),
             start + timedelta(hours=rng.randrange(6)), rng.choice([None, start, start + timedelta(days=1)]),
             rng.choice([None, 1.0, 2.0, 2.0]), rng.choice([[], [], [], ["price"]])) for _ in range(160)]
    batches = [rows[:50], rows[50:120], rows[120:]]
    for name, order in (("forth", (0, 1, 2)), ("back", (2, 1, 0, 1))):
        history = PriceHistory(spark, str(tmp_path / name))
        for k in order:
            periods = history.merge(spark.createDataFrame(batches[k], SCHEMA))
        assert sorted((tuple(r) for r in periods.collect()), key=lambda r: r[:2]) == expected(rows)
    faults = spark.read.parquet(str(tmp_path / "forth" / "quarantine"))
    assert faults.count() == sum(bool(r[5]) or None in (r[0], r[1], r[4]) for r in rows)
