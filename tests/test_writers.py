"""Writers round-trip exactly: what is written reads back as the same rows."""

import os
import tempfile

import pytest

from rankclean.sinks import writers

# Made-up rows with the awkward values exports carry: quotes, delimiters,
# line breaks, surrounding blanks, empty strings and nulls.
ROWS = [
    (1, "plain", 1.5, None),
    (2, ' "quoted", with comma ', -0.25, ""),
    (3, "line\nbreak\tand tab", None, "　全角空格　"),
    (4, None, 1e20, "emoji 😀"),
    (5, "", 0.0, "a;b|c"),
]
SCHEMA = "id bigint, name string, value double, note string"


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: r[0])


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="rankclean-writers-")


def test_parquet_round_trip(spark, out_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = writers.write_parquet(df, os.path.join(out_dir, "p"))
    assert _sorted(spark.read.parquet(path).collect()) == _sorted(ROWS)


def test_parquet_refuses_existing_target_unless_forced(spark, out_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = writers.write_parquet(df, os.path.join(out_dir, "p"))
    with pytest.raises(Exception):
        writers.write_parquet(df, path)
    writers.write_parquet(df.limit(2), path, force=True)
    assert spark.read.parquet(path).count() == 2


def test_csv_round_trip(spark, out_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = writers.write_csv(df, os.path.join(out_dir, "c"))
    assert _sorted(writers.read_csv(spark, path, df.schema).collect()) == _sorted(ROWS)


def test_csv_bom_round_trip_and_mark(spark, out_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = writers.write_csv_bom(df, os.path.join(out_dir, "b"))
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert parts
    for part in parts:
        with open(os.path.join(path, part), "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"
    assert _sorted(writers.read_csv_bom(spark, path, df.schema).collect()) == _sorted(ROWS)


def test_json_round_trip_keeps_nulls(spark, out_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = writers.write_json(df, os.path.join(out_dir, "j"))
    back = spark.read.schema(df.schema).json(path)
    assert _sorted(back.collect()) == _sorted(ROWS)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.startswith("part-"))
    assert '"name":null' in text
