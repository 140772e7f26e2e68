"""What each job over export files returns, on a few made-up files with answers worked out by hand."""

import datetime
import io
import zipfile

import pytest

from rankclean.plans import exports

STACKED = """导出说明

抖音销量榜 , 第1页
排名,商品,佣金比例,周销量
1, 杯子 ,20%,1w~2w
2,一盏名字长得超过二十个字的可以自动调光的台灯,,3000+
商品库
商品,佣金比例,商品,商品链接

杯子,甲,x,http://a
"""
SECTIONS = "SKU one, x\nh1,,h2\n1,2,3\n9"
WHOLE = "a,b,c,d\n1,2,3,4\n排名,商品,佣金比例,销量"
RELAXED = "a\tb\tc\td\te\tf\tg\th\n销量\tx\ty\n1\t2\t3"
LAMP = "一盏名字长得超过二十个字的可以自动调光的台灯"
SHEET = ("商品库", None, None, None), None, ("排名", "商品", "佣金比例", "上架时间"), (1, "杯", 0.25, True)
BOOK = {"首页": SHEET, "空": (), "二": (("a", "a"), (5000.0, None))}


def workbook(sheets):
    """A workbook of ``sheets``, each a name and its rows; None stands for a missing row or cell."""
    namespace = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'

    def cell(at, value):
        place = f'r="{chr(65 + at[1])}{at[0] + 1}"'
        if isinstance(value, str):
            return f'<c {place} t="inlineStr"><is><t>{value}</t></is></c>'
        return f'<c {place} t="b"><v>{int(value)}</v></c>' if isinstance(value, bool) else f'<c {place}><v>{value}</v></c>'

    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        names = "".join(f'<sheet name="{name}" sheetId="{k}"/>' for k, name in enumerate(sheets, 1))
        archive.writestr("xl/workbook.xml", f"<workbook {namespace}><sheets>{names}</sheets></workbook>")
        for k, rows in enumerate(sheets.values(), 1):
            body = "".join(f'<row r="{r + 1}">' + "".join(cell((r, c), v) for c, v in enumerate(row) if v is not None) + "</row>"
                           for r, row in enumerate(rows) if row is not None)
            archive.writestr(f"xl/worksheets/sheet{k}.xml", f"<worksheet {namespace}><sheetData>{body}</sheetData></worksheet>")
    return out.getvalue()


FILES = {
    1: ("/in/抖音_20260101_1.csv", STACKED.encode()),
    2: ("/in/gbk.txt", "排名;商品;佣金比例\n1;杯子;5%".encode("gbk")),
    3: ("/in/sections.csv", SECTIONS.encode()),
    4: ("/in/whole.csv", WHOLE.encode()),
    5: ("/in/relaxed.tsv", RELAXED.encode()),
    6: ("/in/book.XLSX", workbook(BOOK)),
    7: ("/in/old.xls", b"\xd0\xcf\x11\xe0"),
    8: ("/in/empty.csv", b""),
    9: ("/in/damaged.csv", b"a\xff|b"),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("exports"))
    day = datetime.datetime(2026, 1, 1)
    rows = [(i, path, day, len(content), bytearray(content)) for i, (path, content) in FILES.items()]
    spark.createDataFrame(rows, "file_id long, path string, modified timestamp, length long, content binary") \
        .write.parquet(f"{base}/export_files.parquet")
    spark.createDataFrame([("商品", "product", None, False, "x")],
                          "source_name string, canonical_name string, data_type string, required boolean, column_name string") \
        .write.parquet(f"{base}/field_rules.parquet")
    return base


HEADER_1, HEADER_2 = ["排名", "商品", "佣金比例", "周销量"], ["商品", "佣金比例", "商品_1", "商品链接"]
SHEET_HEADER = ["排名", "商品", "佣金比例", "上架时间"]

#: For each job, all rows it returns.
EXPECTED = {
    exports.decoded_files: [
        (1, "utf-8", False, STACKED), (2, "gbk", False, "排名;商品;佣金比例\n1;杯子;5%"), (3, "utf-8", False, SECTIONS),
        (4, "utf-8", False, WHOLE), (5, "utf-8", False, RELAXED), (8, "utf-8", False, ""), (9, "utf-8-lossy", True, "a�|b")],
    exports.scan_lines: [
        *((1, k, line) for k, line in enumerate(line.strip() for line in STACKED.split("\n") if line)),
        (2, 0, "排名;商品;佣金比例"), (2, 1, "1;杯子;5%"),
        *((f, k, line) for f, text in ((3, SECTIONS), (4, WHOLE), (5, RELAXED)) for k, line in enumerate(text.split("\n"))),
        (9, 0, "a�|b")],
    exports.detect_delimiter: [(1, ",", True), (2, ";", True), (3, ",", True), (4, ",", True), (5, "\t", True), (9, "|", True)],
    exports.split_grid: [
        (1, 0, 4, ["导出说明", "", "", ""]), (1, 1, 4, ["抖音销量榜", "第1页", "", ""]), (1, 2, 4, HEADER_1),
        (1, 3, 4, ["1", "杯子", "20%", "1w~2w"]), (1, 4, 4, ["2", LAMP, "", "3000+"]), (1, 5, 4, ["商品库", "", "", ""]),
        (1, 6, 4, ["商品", "佣金比例", "商品", "商品链接"]), (1, 7, 4, ["杯子", "甲", "x", "http://a"]),
        (2, 0, 3, ["排名", "商品", "佣金比例"]), (2, 1, 3, ["1", "杯子", "5%"]),
        (3, 0, 3, ["SKU one", "x", ""]), (3, 1, 3, ["h1", "", "h2"]), (3, 2, 3, ["1", "2", "3"]), (3, 3, 3, ["9", "", ""]),
        (4, 0, 4, ["a", "b", "c", "d"]), (4, 1, 4, ["1", "2", "3", "4"]), (4, 2, 4, ["排名", "商品", "佣金比例", "销量"]),
        (5, 0, 8, list("abcdefgh")), (5, 1, 8, ["销量", "x", "y", *[""] * 5]), (5, 2, 8, ["1", "2", "3", *[""] * 5]),
        (9, 0, 2, ["a�", "b"])],
    exports.scan_workbook_grid: [
        (6, 0, "首页", 0, ["商品库", None, None, None]), (6, 0, "首页", 2, SHEET_HEADER), (6, 0, "首页", 3, ["1", "杯", "0.25", "TRUE"]),
        (6, 2, "二", 0, ["a", "a"]), (6, 2, "二", 1, ["5000", None])],
    exports.scan_workbook_tables: [
        (6, 0, row, name, value) for row, cells in ((2, SHEET_HEADER), (3, ["1", "杯", "0.25", "TRUE"]))
        for name, value in zip(["商品库", "col_1", "col_2", "col_3"], cells)],
    exports.segment_tables: [(1, 0, 1, 3, 2), (1, 0, 1, 4, 2), (1, 0, 2, 7, 6), (2, 0, 1, 1, 0), (5, 0, 1, 2, 1), (6, 0, 1, 3, 2)],
    exports.promote_headers: [
        (f, 0, table, k, name) for f, table, names in (
            (1, 1, HEADER_1), (1, 2, HEADER_2), (2, 1, ["排名", "商品", "佣金比例"]), (4, 1, ["排名", "商品", "佣金比例", "销量"]),
            (5, 1, ["销量", "x", "y", "col_3", "col_4", "col_5", "col_6", "col_7"]), (6, 1, SHEET_HEADER))
        for k, name in enumerate(names)],
    exports.name_tables: [
        (1, 0, 1, "抖音销量榜 第1页", 1), (1, 0, 2, "商品库", 5), (2, 0, 1, "数据表_1", None), (4, 0, 1, "数据表_1", None),
        (5, 0, 1, "数据表_1", None), (6, 0, 1, "商品库", 0)],
    exports.canonical_table_names: [
        (1, 0, 1, "抖音销量榜 第1页", "抖音销量榜"), (1, 0, 2, "商品库", "SKU商品库"), (2, 0, 1, "数据表_1", "数据表_1"),
        (3, 0, 1, "SKU one", "SKUone"), (4, 0, 1, "数据表_1", "数据表_1"), (5, 0, 1, "数据表_1", "数据表_1"), (6, 0, 1, "商品库", "SKU商品库")],
    exports.whole_sheet_table: [(4, 0, "main_数据表", 0, 1), (4, 0, "main_数据表", 0, 2)],
    exports.segment_by_title: [
        (3, 1, "SKU one", 2, 0, "h1", "1"), (3, 1, "SKU one", 2, 1, "h2", "2")],    # a line without commas is no row
    exports.select_main_table: [
        (1, 0, 1, "抖音销量榜 第1页", 2), (2, 0, 1, "数据表_1", 1), (3, 0, 1, "SKU one", 1), (4, 0, 1, "main_数据表", 2),
        (5, 0, 1, "数据表_1", 1), (6, 0, 1, "商品库", 1)],
    exports.batch_summary: [(6, 3, 8, 4)],
    exports.table_catalog: [
        (f, FILES[f][0], len(FILES[f][1]), n, *table) for f, n, table in (
            (1, 2, (0, 1, "抖音销量榜 第1页", 2, 4, HEADER_1)), (1, 2, (0, 2, "商品库", 1, 4, HEADER_2)),
            (2, 1, (0, 1, "数据表_1", 1, 3, ["排名", "商品", "佣金比例"])), (3, 1, (0, 1, "SKU one", 1, 2, ["h1", "h2"])),
            (4, 1, (0, 1, "main_数据表", 2, 4, ["a", "b", "c", "d"])), (5, 1, (0, 1, "数据表_1", 1, 8, ["销量", "x", "y", "col_3", "col_4"])),
            (6, 1, (0, 1, "商品库", 1, 4, SHEET_HEADER)), *((f, 0, (None,) * 6) for f in (7, 8, 9)))],
    exports.before_after: [
        (1, 3, "佣金比例", "20%", 0.2), (1, 3, "周销量", "1w~2w", 10000.0), (1, 4, "佣金比例", "", None), (1, 4, "周销量", "3000+", None),
        (2, 1, "佣金比例", "5%", 0.05), (6, 3, "佣金比例", "0.25", 0.0025)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_all_its_rows(spark, folder, job):
    rows = [tuple(row) for row in job(spark, folder).collect()]
    assert sorted(rows, key=repr) == sorted(EXPECTED[job], key=repr)


def test_header_flags(spark, folder):
    strict = {(r.file_id, r.row_no) for r in exports.detect_headers(spark, folder).where("is_header").collect()}
    assert strict == {(1, 2), (1, 6), (2, 0), (4, 2), (6, 2)}
    relaxed = exports.detect_headers_relaxed(spark, folder).collect()
    assert {(r.file_id, r.row_no) for r in relaxed if r.is_header} == strict | {(5, 1)}
    assert {(r.file_id, r.sheet_no) for r in relaxed if r.relaxed} == {(3, 0), (5, 0), (6, 2), (9, 0)}


def test_cells_of_all_tables(spark, folder):
    cells = exports.extract_tables(spark, folder).where("file_id in (1, 6)").collect()
    found = {(c.file_id, c.table_no, c.row_no, c.column_no): (c.table_name, c.column_name, c.value) for c in cells}
    rows = ((1, 1, 3, "抖音销量榜 第1页", HEADER_1, ["1", "杯子", "20%", "1w~2w"]), (1, 1, 4, "抖音销量榜 第1页", HEADER_1, ["2", LAMP, "", "3000+"]),
            (1, 2, 7, "商品库", HEADER_2, ["杯子", "甲", "x", "http://a"]), (6, 1, 3, "商品库", SHEET_HEADER, ["1", "杯", "0.25", "TRUE"]))
    assert len(cells) == 16 and found == {
        (f, table, row, k): (title, *cell) for f, table, row, title, names, values in rows for k, cell in enumerate(zip(names, values))}


def test_preview_shortens_long_values_and_numbers(spark, folder):
    shown = exports.preview_rows(spark, folder).where("file_id = 1 and row_no = 4 or file_id = 5").orderBy("file_id", "column_no").collect()
    assert [(r.column_no, r.column_name, r.value) for r in shown if r.file_id == 1] == [
        (0, "排名", "2"), (1, "product", LAMP[:17] + "..."), (2, "佣金比例", ""), (3, "周销量", "3000+"),
        (4, "佣金比例_filter", None), (5, "周销量_filter", None)]
    assert [r.column_no for r in shown if r.file_id == 5] == list(range(8))
    sales = exports.preview_rows(spark, folder).where("file_id = 1 and row_no = 3 and column_no > 3").orderBy("column_no").collect()
    assert [r.value for r in sales] == ["0.2", "10000"]


def test_union_names_each_rows_file(spark, folder):
    union = exports.union_with_source(spark, folder, ["product", "佣金比例_filter", "上架时间"])
    assert sorted((tuple(r)[2:] for r in union.where("file_id in (1, 2, 6)").collect()), key=repr) == sorted([
        ("杯子", 0.2, None, "抖音_20260101_1.csv"), (LAMP, None, None, "抖音_20260101_1.csv"),
        ("杯子", 0.05, None, "gbk.txt"), ("杯", 0.0025, "TRUE", "book.XLSX")], key=repr)
