"""Parse coverage per export and field, checked against a plain-Python count."""

import os
from collections import defaultdict

import pytest

from rankclean import config
from rankclean.operators import clean, profile
from rankclean.plans import ranking


def _blank(raw):
    return raw is None or "".join(raw.split()) == ""


def _brute_force(rows, helpers):
    counts = defaultdict(lambda: [0, 0, 0])
    for row in rows:
        for raw, helper in helpers.items():
            entry = counts[(row[config.SOURCE_COLUMN], raw)]
            entry[0] += 1
            if not _blank(row[raw]):
                entry[1] += 1
                if row[helper] is not None:
                    entry[2] += 1
    return {key: (n, p, k, k / p if p else None) for key, (n, p, k) in counts.items()}


def _as_dict(df):
    return {(r["source_file"], r["field"]): (r["n_rows"], r["n_present"], r["n_parsed"], r["parsed_share"])
            for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_coverage_matches_row_by_row_count(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    got = ranking.helper_coverage_rows(spark, base)
    assert got.columns == ["source_file", "field", "n_rows", "n_present", "n_parsed", "parsed_share"]
    source = ranking.ranking_rows(spark, base).select(config.SOURCE_COLUMN, *ranking.SOURCE_FIELDS)
    helpers = {name[: -len(config.HELPER_SUFFIX)]: name
               for name in clean.strict_helpers(source, config.RANKING_HEADERS)}
    rows = ranking.strict_table(source).collect()
    assert _as_dict(got) == _brute_force(rows, helpers)


def test_blank_values_are_not_counted_as_present(spark):
    rows = [
        ("a.csv", "20%"),
        ("a.csv", "　"),
        ("a.csv", " \t "),
        ("a.csv", None),
        ("a.csv", "-"),
        ("b.csv", None),
    ]
    df = spark.createDataFrame(rows, "source_file string, commission_rate string")
    cleaned = ranking.strict_table(df)
    got = _as_dict(profile.helper_coverage(cleaned, "source_file", {"commission_rate": "commission_rate_filter"}))
    assert got[("a.csv", "commission_rate")] == (5, 2, 1, 0.5)
    assert got[("b.csv", "commission_rate")] == (1, 0, 0, None)
