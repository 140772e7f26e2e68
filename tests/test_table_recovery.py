"""From the text of an export to its tables, on made-up files with known answers."""

import datetime

import pytest

from rankclean.operators.extract import analyse_exports


def analysed(spark, texts, keep_title_rows=False):
    rows = [(i, f"/in/{i}.csv", datetime.datetime(2026, 1, 1), len(t.encode()), bytearray(t.encode())) for i, t in enumerate(texts)]
    files = spark.createDataFrame(rows, "file_id long, path string, modified timestamp, length long, content binary")
    return [r for r in analyse_exports(files, keep_title_rows).orderBy("file_id").collect()]


def tables_of(file):
    return [(t.table_no, t.table_name, t.header_row, t.columns, [(d.row_no, d.cells) for d in t.data]) for t in file.tables]


STACKED = """导出说明

抖音销量榜 , 第1页
排名,商品,佣金比例,周销量
1, 杯子 ,20%,1w
2,灯,,3000+
商品库
商品,佣金比例,商品,商品链接

杯子,甲,x,http://a
"""


def test_lines_delimiter_and_grid(spark):
    stacked, tabs, none = analysed(spark, [STACKED, "a;b\tc\tde\r\n \r\n,\td\t\t", "hello"])
    assert len(stacked.lines) == 8 and stacked.split.delimiter == "," and stacked.grid.width == 4
    assert stacked.grid.rows[0] == ["导出说明", "", "", ""] and stacked.grid.rows[3] == ["1", "杯子", "20%", "1w"]
    assert (tabs.split.delimiter, tabs.split.found, tabs.grid.rows) == ("\t", True, [["a;b", "c", "de"], [",", "d", ""]])
    assert not none.split.found and none.grid is None and none.tables == [] and none.main is None


@pytest.mark.parametrize("keep_titles", [False, True])
def test_stacked_tables_with_titles(spark, keep_titles):
    (file,) = analysed(spark, [STACKED], keep_titles)
    title = [(5, ["商品库", "", "", ""])] if keep_titles else []
    assert tables_of(file) == [
        (1, "抖音销量榜 第1页", 2, ["排名", "商品", "佣金比例", "周销量"], [(3, ["1", "杯子", "20%", "1w"]), (4, ["2", "灯", "", "3000+"]), *title]),
        (2, "商品库", 6, ["商品", "佣金比例", "商品_1", "商品链接"], [(7, ["杯子", "甲", "x", "http://a"])])]
    assert file.main.table_name == "抖音销量榜 第1页"


def test_titles_above_headers_in_a_row(spark):
    """One title may name several headers close below it, and each header starts a table, empty or not."""
    header = "排名,商品,佣金比例"
    (file,) = analysed(spark, ["\n".join([header, "1,a,2%", "某榜", header, header, header, header, "2,b,3%"])])
    assert [(t.table_no, t.table_name, t.n_rows) for t in file.tables] == [
        (1, "数据表_1", 1), (2, "某榜", 0), (3, "某榜", 0), (4, "某榜", 0), (5, "数据表_5", 1)]


def test_weaker_header_test_whole_sheet_and_title_sections(spark):
    relaxed, whole, sections = analysed(spark, [
        "a,b,c,d,e,f,g,h\n销量,x,y\n1,2,3", "a,b,c,d\n1,2,3,4\n排名,商品,佣金比例,销量",
        "SKU one, x\nh1,,h2,h2\n1,2,3,4\n5\n,,,\n9,8\n榜 two\nplain"])
    assert [(t.columns[:3], t.n_rows) for t in relaxed.tables] == [(["销量", "x", "y"], 1)] and relaxed.sheets[0].relaxed
    assert tables_of(whole) == [(1, "main_数据表", 0, ["a", "b", "c", "d"], [(1, ["1", "2", "3", "4"]), (2, ["排名", "商品", "佣金比例", "销量"])])]
    assert sections.used_fallback and tables_of(sections) == [
        (1, "SKU one", 1, ["h1", "h2", "h2_1"], [(2, ["1", "2", "3"]), (5, ["9", "8", ""])])]


def test_many_tables_in_one_file(spark):
    """The work grows with the rows, not with rows times tables, which would take minutes here."""
    n = 30_000
    stacked = "\n".join(f"榜{k}\n排名,商品,佣金比例\n{k},a,1%\n{k},b,2%" for k in range(n))
    sections = "\n".join(f"库{k}\nx,y\n{k},1" for k in range(n))
    files = analysed(spark, [stacked, sections])
    for file, name, rows in zip(files, ("榜", "库"), (2, 1)):
        assert [t.table_name for t in file.tables] == [f"{name}{k}" for k in range(n)]
        assert all(t.n_rows == rows and t.data[0].cells[0] == str(k) for k, t in enumerate(file.tables))
