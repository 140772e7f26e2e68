"""Outputs of many sources are written by the tasks, whatever their number and columns. All rows are made up for the tests."""

import gzip
import os
from rankclean.session import shared_dir
from rankclean.sources.folder import read_folder


def test_reading_a_folder_copies_no_files(spark, tmp_path):
    for name in ("a.csv", "_b.csv", ".c.csv", "sub/_d/e.csv", "cleaned/f.csv", ".a.csv.crc"):
        os.makedirs(os.path.dirname(tmp_path / name), exist_ok=True)
        (tmp_path / name).write_text(name)
    stored = lambda: {os.path.join(at, name) for at, _, names in os.walk(shared_dir(spark).removeprefix("file:")) for name in names}
    before = stored()
    rows = read_folder(spark, str(tmp_path), "*").collect()
    assert {r.path: bytes(r.content).decode() for r in rows} == {n: n for n in ("a.csv", "_b.csv", ".c.csv", "sub/_d/e.csv")}
    assert stored() == before
