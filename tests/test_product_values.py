"""Values of crawled products in many formats, and sales from running totals. All rows are made up for the tests."""

import random
from datetime import date, datetime, timedelta

import pytest

from rankclean.operators.canonical import FieldRule
from rankclean.operators.recover import recover_values
from rankclean.plans.sales import rolling_sales

VALUES = {
    "double": {"59.90": 59.9, "-1": -1.0, "¥59.9": 59.9, "59.9元": 59.9, "47.9-59.9": 47.9, "9~¥8元": 8.0, "1,299.00": 1299.0, "12,99": None,
               "暂无": None, "": None, " 4.7分 ": 4.7, "98%": 0.98, "1.1k": 1100.0, "1.13w+": 11300.0, "1e-3%": 0.00001, "5--6": None,
               "0.07%": 0.0007, "5w-3": 3.0, "1-2-3": None, "¥-5": None, None: None, "12.": 12.0},
    "bigint": {"3000": 3000, "1.2w": 12000, "3000+": 3000, "1.2万+": 12000, "5000.0": 5000, "1e3": 1000, "充足": None, "-": None, "1.5": None,
               "1.23456w": None, "1千-2千": 1000, "99999999999999999999": None, "9223372036854775807": 9223372036854775807, "50%": None, "200%": 2},
    "date": {"2026-03-01": date(2026, 3, 1), "2026/03/01": date(2026, 3, 1), "20260301": date(2026, 3, 1), "2026年03月01日": date(2026, 3, 1),
             "2026-02-30": None, "20260230": None, "2026/3/1": None, "未知": None},
    "timestamp_ntz": {"2026-03-01 12:34:56": datetime(2026, 3, 1, 12, 34, 56), "2026/03/01 12:34": datetime(2026, 3, 1, 12, 34),
                      "2026-03-01T12:34:56+08:00": datetime(2026, 3, 1, 12, 34, 56), "2026-03-01T12:34:56-01:30": datetime(2026, 3, 1, 22, 4, 56),
                      "2026-03-01 12:34:56.250": datetime(2026, 3, 1, 12, 34, 56, 250000), "1767225600": datetime(2026, 1, 1, 8),
                      "0000-00-00 00:00:00": None, "2026/13/01 12:34": None, "2026-02-30T00:00:00+08:00": None, "123": None},
}


@pytest.mark.parametrize("kind", VALUES)
def test_values_in_every_format(spark, kind):
    df = spark.createDataFrame([(text,) for text in VALUES[kind]], "raw string")
    found = recover_values(df, [FieldRule("源", "value", kind, False, "raw")]).collect()
    assert [r.value for r in found] == list(VALUES[kind].values())


def test_product_ids_come_from_the_address_if_lost(spark):
    rows = [("1", "http://x/2"), (None, "http://x/34?id=5"), (" ", "http://x/34 "), ("3.62000E+18", "http://x/9?"), ("3e5", "http://x/a"), ("3e5", None)]
    rules = [FieldRule("", "product_id", "string", True, "a"), FieldRule("", "product_url", None, True, "b")]
    found = recover_values(spark.createDataFrame(rows, "a string, b string"), rules).collect()
    assert [r.product_id for r in found] == ["1", "34", "34", "9", None, None]


def test_sales_from_running_totals(spark):
    rng, start, rows = random.Random(3), datetime(2026, 1, 1), []
    for _ in range(250):
        rows.append((rng.choice("ab"), rng.choice([None, *(date(2026, 1, 1) + timedelta(days=d) for d in range(0, 60, rng.choice([1, 3])))]),
                     start + timedelta(hours=rng.randrange(4)), rng.choice([None, start]), rng.choice([None, 1.0, 2.0]),
                     rng.choice([None, *range(100, 900, 50)]), rng.choice([[], [], ["price"]])))
    best = {}
    for product, day, crawl, update, price, total, faults in rows:
        if not faults and None not in (day, price, total):
            key = (product, day)
            best[key] = max(best.get(key, (datetime.min,)), (crawl, update or datetime.min, price, total))
    expected = set()
    for (product, day), (*_, total) in best.items():
        spans = []
        for span in (1, 7, 30):
            back = [d for p, d in best if p == product and d <= day - timedelta(days=span)]
            spans.append(total - best[product, max(back)][3] if back else None)
        expected.add((product, day, total, *spans))
    schema = ("product_id string, stats_date date, crawl_date timestamp_ntz, update_date timestamp_ntz, price double, "
              "sales_volume bigint, violations array<string>")
    rng.shuffle(rows)
    assert {tuple(r) for r in rolling_sales(spark.createDataFrame(rows + rows[:50], schema)).collect()} == expected
