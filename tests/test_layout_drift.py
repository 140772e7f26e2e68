"""Header layout drift per report, checked against a plain-Python grouping of the recovered tables."""

import os
import re
from collections import defaultdict

import pytest

from rankclean.plans import exports


def _report(path):
    base = path.rsplit("/", 1)[-1]
    m = re.match(exports.REPORT_NAME_PATTERN, base)
    if m:
        return m.group(1)
    return re.sub(r"^_?(.*?)(\.[^.]*)?$", r"\1", base)


def _brute_force(rows):
    groups = defaultdict(list)
    for row in rows:
        for table in row["tables"] or []:
            columns = tuple(table["columns"] or [])
            if not columns:
                continue
            key = (_report(row["path"]), table["table_name"] or "", columns)
            groups[key].append((row["modified"], row["path"]))
    by_table = defaultdict(list)
    for (report, name, columns), seen in groups.items():
        first = min(seen)
        by_table[(report, name)].append((first[0], first[1], columns, len(seen), max(s[0] for s in seen)))
    expected = {}
    for (report, name), layouts in by_table.items():
        for number, (first_seen, first_path, columns, n, last_seen) in enumerate(sorted(layouts), start=1):
            expected[(report, name, columns)] = (n, first_seen, last_seen, first_path, number)
    return expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_layouts_match_plain_grouping(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    files = exports.analysed(spark, base).select("path", "modified", "tables").collect()
    got = {(r["report_name"], r["table_name"], tuple(r["columns"])):
           (r["n_tables"], r["first_seen"], r["last_seen"], r["first_path"], r["layout_no"])
           for r in exports.table_layout_drift(spark, base).collect()}
    assert got == _brute_force(files)


def test_report_name_strips_date_sequence_and_suffix(spark):
    # Made-up export paths for the test.
    paths = ["/x/_SKU商品库_20260408_00013.CSV", "/x/rank_20260429_00008.csv", "/x/odd name.xlsx", "/x/plain"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [r[0] for r in df.select(exports.report_name("path")).collect()]
    assert got == ["SKU商品库", "rank", "odd name", "plain"]
