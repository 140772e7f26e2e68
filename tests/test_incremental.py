"""Repeated cleaning runs over a changing set of export files, stopped runs among them. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from rankclean.operators import extract
from rankclean.streaming.exports_stream import IncrementalExports

GOOD = "排名,商品,商品链接,品牌,佣金比例,周销量\n1,杯子,http://x/1,甲,20%,1w~2w\n2,盘子,http://x/2,乙,10%,500"


def files(spark, *rows):
    return spark.createDataFrame([(i, f"/in/{i}.csv", len(text.encode()), bytearray(text.encode())) for i, text in rows],
                                 "file_id long, path string, length long, content binary").withColumn(
        "modified", F.lit("2026-01-01").cast("timestamp"))


def check(state, now):
    """The rows and the manifest equal those of one run over all files."""
    rows, manifest = state.update(now, {})
    fresh = extract.analyse_exports(now)
    key = lambda r: (r.file_id, r["row_no"] if "row_no" in r else 0)
    assert sorted(rows.collect(), key=key) == sorted(extract.clean_records(fresh, {}).collect(), key=key)
    assert sorted(manifest.collect()) == sorted(extract.manifest(fresh).collect())
    return rows.count()


def test_changed_and_failed_files(spark, tmp_path):
    state = IncrementalExports(spark, str(tmp_path))
    assert check(state, files(spark, (1, "nothing"))) == 0
    assert check(state, files(spark, (1, "nothing"), (2, GOOD), (3, GOOD))) == 4
    assert check(state, files(spark, (1, GOOD + "0"), (2, "no table now"), (3, GOOD))) == 4
    assert check(state, files(spark, (3, GOOD))) == 2


@pytest.mark.parametrize("kind", ["records", "manifest"])
def test_restart_after_a_stopped_write(spark, tmp_path, kind):
    (tmp_path / kind / "run=1" / "_temporary").mkdir(parents=True)
    state = IncrementalExports(spark, str(tmp_path))
    assert check(state, files(spark, (2, GOOD))) == 2
    assert check(state, files(spark, (2, GOOD), (3, GOOD))) == 4
