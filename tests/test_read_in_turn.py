"""Files read in Python hand back their results bit by bit. The contents are made up for the tests."""

import pandas as pd

from rankclean.sources.files import READ_BYTES, decode_files, read_in_turn


def test_results_of_a_batch_are_never_held_together():
    contents = pd.Series([b"x" * (READ_BYTES // 4)] * 16 + [None])
    sizes = [len(results) for results in read_in_turn(iter([contents, contents[:0]]), lambda content: content)]
    assert sizes == [4, 4, 4, 4, 1]


def test_results_much_larger_than_their_files_are_bounded_too():
    contents = pd.Series([b"x"] * 8)
    for grown in ("x" * (READ_BYTES // 2), ("utf-8", "x" * (READ_BYTES // 2), None)):
        assert [len(results) for results in read_in_turn(iter([contents]), lambda content: grown)] == [2, 2, 2, 2]


def test_results_stay_with_their_files(spark):
    texts = {k: f"商品{k}\n" * (60_000 if k % 3 else 1) for k in range(12)}
    files = spark.createDataFrame([(k, f"/in/{k}.csv", bytearray(t.encode("gbk" if k % 2 else "utf-8"))) for k, t in texts.items()],
                                  "file_id long, path string, content binary").coalesce(1)
    for charsets in (None, ["utf-8", "gbk"]):
        assert {r.file_id: r.text for r in decode_files(files, charsets).collect()} == texts
