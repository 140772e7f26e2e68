"""Quoted uploads in several charsets, on made-up files."""

import random
from pathlib import Path

import pytest

from rankclean.plans.uploads import clean_uploads
from rankclean.sources.files import decode_files
from rankclean.sources.quoted_uploads import column_names, records_of


def as_files(spark, contents):
    rows = [(i, f"/up/{i}.csv", len(b), bytearray(b)) for i, b in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, path string, length long, content binary")


def test_uploads_keep_texts_and_gain_numbers(spark, tmp_path):
    text = ('商品,佣金比例,周销量,直播销售额,周销量,,备注,30天转化率\r\n" 杯,子 ",20%,1w~2w,"1,5",3k,x,"a ""b""\r\n\r\nc",10%~15%\r\n\r\n'
            '灯,,abc,12.5\r\n"",5,10-20,7,,,,8%,more,,\r\n')
    contents = [text.encode(), text.encode("gb18030"), text.encode("utf-16"), "﻿a\n1".encode(), b"", b"\n\n", b'a,b\n1,"2', b"a\xff\xff",
                "商品,周销量".encode()]
    rows = clean_uploads(as_files(spark, contents), str(tmp_path)).orderBy("file_id", "record_no").collect()
    names = ["商品", "佣金比例", "周销量", "直播销售额", "周销量.1", "col_5", "备注", "30天转化率"]
    fields = [dict(zip(names, [" 杯,子 ", "20%", "1w~2w", "1,5", "3k", "x", 'a "b"\r\n\r\nc', "10%~15%"])),
              dict(zip(names, ["灯", None, "abc", "12.5", None, None, None, None])),
              {**dict(zip(names, [None, "5", "10-20", "7", None, None, None, "8%"])), "col_8": "more", "col_9": None, "col_10": None}]
    for i in range(3):
        own = [r for r in rows if r.file_id == i]
        assert [(r.path, r.record_no, r.fields) for r in own] == [(f"/up/{i}.csv", n, f) for n, f in enumerate(fields)]
        first, second, third = (r.numbers for r in own)
        assert first["佣金比例"] == 0.2 and (first["周销量_min"], first["周销量_max"], first["周销量_avg"]) == (1e4, 2e4, 1.5e4)
        assert first["直播销售额"] is None and second["直播销售额"] == 12.5 and second["直播销售额_min"] == 12.5 and first["周销量.1_avg"] == 3000
        assert (first["30天转化率_min"], third["30天转化率_max"]) == (0.1, 0.08) and second["周销量_min"] is None
        assert set(first) == {"佣金比例", *(f"{c}_{p}" for c in ("周销量", "直播销售额", "周销量.1", "30天转化率") for p in ("min", "max", "avg")), "直播销售额"}
    assert [(r.file_id, r.fields, r.numbers) for r in rows if r.file_id > 2] == [(3, {"a": "1"}, {})]
    failed = {r.file_id: r.error for r in spark.read.parquet(f"{tmp_path}/failed").collect()}
    assert set(failed) == {4, 5, 6, 7} and "quotes" in failed[6] and "utf-16" in failed[7]
    written = {p.parent.name: p.read_bytes().decode() for p in Path(tmp_path, "cleaned").rglob("part-*") if "file_id=8" in str(p) or "file_id=1/" in str(p)}
    assert written["entry=8_cleaned.csv"] == "﻿商品,周销量_min,周销量_max,周销量_avg\n"
    assert written["entry=1_cleaned.csv"].startswith("﻿商品,佣金比例,周销量_min,周销量_max,周销量_avg,直播销售额_min,")
    assert written["entry=1_cleaned.csv"].split("\n")[1].startswith('" 杯,子 ",0.2,10000,20000,15000,')


def test_first_charset_that_decodes_the_whole_file_wins(spark):
    files = as_files(spark, ["é".encode("latin-1"), "é中".encode(), "中".encode("gbk"), b""])
    found = lambda *charsets: [tuple(r)[1:] for r in decode_files(files, list(charsets)).orderBy("file_id").collect()]
    assert found("ascii", "utf-8") == [(None, False, None), ("utf-8", False, "é中"), (None, False, None), ("ascii", False, "")]
    assert [r[0] for r in found("gbk", "latin-1")] == ["latin-1", "latin-1", "gbk", "gbk"]


def test_records_survive_quoting():
    rng = random.Random(2)
    for _ in range(300):
        rows = [["".join(rng.choices('a ,"\r\n', k=rng.randint(0, 6))) for _ in range(rng.randint(1, 4))] for _ in range(5)]
        text = "".join(",".join('"' + v.replace('"', '""') + '"' for v in row) + rng.choice(["\n", "\r\n", "\n\n"]) for row in rows)
        assert list(records_of(text)) == rows and list(records_of(text.rstrip("\r\n"))) == rows
        with pytest.raises(ValueError):
            list(records_of(text + '"'))
    assert column_names(["a", "a", "a.1", " ", "a", "col_3"]) == ["a", "a.2", "a.1", "col_3", "a.3", "col_3.1"]
