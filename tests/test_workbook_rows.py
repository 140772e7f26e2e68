"""Workbook sheets are read row by row, whatever their length."""

import io
import tracemalloc
import zipfile

from rankclean.sources.workbook_xml import stream_sheets


def long_workbook(n_rows):
    """One sheet with ``n_rows`` made-up rows of two numbers."""
    out = io.BytesIO()
    namespace = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("xl/workbook.xml", f'<workbook {namespace}><sheets><sheet name="a"/></sheets></workbook>')
        with archive.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(f"<worksheet {namespace}><sheetData>".encode())
            for k in range(n_rows):
                sheet.write(f"<row><c><v>{k}</v></c><c><v>0.5</v></c></row>".encode())
            sheet.write(b"</sheetData></worksheet>")
    return out.getvalue()


def test_memory_does_not_grow_with_a_sheets_rows():
    peaks = []
    for n_rows in (5_000, 50_000):
        content = long_workbook(n_rows)
        tracemalloc.start()
        ((_, name, width, rows),) = [(*sheet[:3], sum(cells == [str(k), "0.5"] for k, cells in sheet[3])) for sheet in stream_sheets(content)]
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert (name, width, rows) == ("a", 2, n_rows)
    assert peaks[1] < 2 * peaks[0]
