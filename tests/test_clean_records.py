"""Cleaned rows of small export files with known answers, damaged files among them."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from rankclean.plans import exports
from rankclean.sources.workbook_xml import UnreadableWorkbook, format_number, read_workbook

HEADER = "排名,商品,商品链接,品牌,佣金比例,周销量"
# Made-up ranking rows.
ROWS = ["1,杯子,http://x/1,甲,20%,1w~2w", "2,盘子,http://x/2,乙,10%,500", "3,碗,http://x/3,,5%,-"]


def _workbook(sheet: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                         'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                         '<sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        archive.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                         'relationships"><Relationship Id="r1" Target="worksheets/sheet1.xml" Type="w"/></Relationships>')
        archive.writestr("xl/worksheets/sheet1.xml", sheet)
    return out.getvalue()


def _damaged_workbook() -> bytes:
    """A workbook whose sheet data was overwritten on purpose; its directory is intact."""
    content = bytearray(_workbook(bytes(range(256)) * 40))
    at = content.index(b"xl/worksheets/sheet1.xml") + 30
    content[at:at + 60] = b"\xff" * 60
    return bytes(content)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("exports"))
    good = "\n".join([HEADER, *ROWS]).encode()
    files = [(1, "/in/good.csv", good), (2, "/in/bad.xlsx", _damaged_workbook()), (3, "/in/cut.xlsx", _workbook(b"<x/>")[:200]),
             (4, "/in/bom.csv", b"\xef\xbb\xbf" + good)]
    spark.createDataFrame([(i, p, len(c), bytearray(c)) for i, p, c in files], "file_id long, path string, length long, content binary") \
        .withColumn("modified", F.lit("2026-01-01").cast("timestamp")).write.parquet(f"{base}/export_files.parquet")
    spark.createDataFrame([("佣金比例", "commission", "double", False, "x")],
                          "source_name string, canonical_name string, data_type string, required boolean, column_name string") \
        .write.parquet(f"{base}/field_rules.parquet")
    return base


def test_rows_and_helpers(spark, folder):
    rows = {(r.file_id, r.fields["商品"]): r for r in exports.clean_exports(spark, folder).collect()}
    assert set(rows) == {(f, p) for f in (1, 4) for p in ("杯子", "盘子", "碗")}
    assert rows[1, "杯子"].fields["commission"] == "20%" and "佣金比例" not in rows[1, "杯子"].fields
    assert rows[1, "杯子"].helpers == {"佣金比例_filter": 0.2, "周销量_filter": 10000.0}
    assert rows[4, "碗"].helpers == {"佣金比例_filter": 0.05, "周销量_filter": None}


def test_damaged_files_stop_no_others(spark, folder):
    status = {r.file_id: (r.status, r.n_rows) for r in exports.batch_manifest(spark, folder).collect()}
    assert status[1] == status[4] == ("ok", 3)
    assert status[2][0] == status[3][0] == "failed"


def test_workbook_errors_and_numbers():
    with pytest.raises(UnreadableWorkbook):
        read_workbook(b"PK\x03\x04 no archive")
    assert read_workbook(_damaged_workbook()) == []
    assert [format_number(x) for x in ("3620000000000000123", "5000.0", "0.25")] == ["3620000000000000123", "5000", "0.25"]
