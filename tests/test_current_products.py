"""Merging crawls into the current-product table: reruns change nothing, new rows are merged. All rows are made up."""

from datetime import datetime

from rankclean.operators.canonical import CurrentTable, content_id

SCHEMA = ("product_id string, crawl_date timestamp_ntz, update_date timestamp_ntz, price double, sales_volume long, "
          "product_title string, shop_id string")


def test_batches_are_known_by_content(spark, tmp_path):
    rows = [(p, datetime(2026, 1, day), None, float(day), 1, "cup", "s") for p, day in (("a", 1), ("a", 3), ("b", 2), ("a", 2))]
    first, second = (spark.createDataFrame(part, SCHEMA) for part in (rows[:2], rows[2:]))
    assert content_id(first) == content_id(spark.createDataFrame(rows[1::-1], SCHEMA)) != content_id(second)
    table = CurrentTable(spark, str(tmp_path / "products"))
    for batch in (first, first, second, first):
        current = table.merge(batch, content_id(batch))
    assert sorted((r.product_id, r.price, r.n_snapshots) for r in current.collect()) == [("a", 3.0, 3), ("b", 2.0, 1)]


def test_equal_batches_with_ids_of_their_own_both_count(spark, tmp_path):
    """Repeated rows give the same table whether they come in one batch or in two."""
    row = ("a", datetime(2026, 1, 1), None, 2.0, 1, "cup", "s")
    one, two = spark.createDataFrame([row], SCHEMA), spark.createDataFrame([row, row], SCHEMA)
    parted = CurrentTable(spark, str(tmp_path / "parted"))
    for batch_id in ("monday", "tuesday", "tuesday"):
        current = parted.merge(one, batch_id)
    assert current.collect() == CurrentTable(spark, str(tmp_path / "whole")).merge(two, "both").collect()
