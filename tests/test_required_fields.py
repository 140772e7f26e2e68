"""Valid rows and the quarantine of products with missing required fields."""

from rankclean.plans import jobs


def test_rows_go_to_one_of_two_tables(spark, sf_small, tmp_path):
    rows = jobs.check_required_fields(spark, sf_small, str(tmp_path / "out")).collect()
    rules = spark.read.parquet(f"{sf_small}/field_rules.parquet").where("required").collect()
    snapshots = spark.read.parquet(f"{sf_small}/product_snapshots.parquet").collect()
    # Blank means nothing but white space, U+3000 included, as Python's strip has it.
    missing = [sum(not (s[r.column_name] or "").strip() for r in rules) for s in snapshots]
    assert sorted(len(r.violations) for r in rows) == sorted(missing)
    assert spark.read.parquet(str(tmp_path / "out/valid")).count() == missing.count(0)
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == len(missing) - missing.count(0)
