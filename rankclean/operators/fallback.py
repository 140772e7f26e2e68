"""Last-resort table recovery: comma-separated sections opened by title lines.

Used for text exports whose grid is missing or yields no table. A title line
holds a report word (商品, 销量, 榜, 库, SKU) and at most three commas; the
comma lines after it form its section: the first is the header, the rest are
rows. Like the grid steps, this is one Spark SQL expression over a file row.
"""

from __future__ import annotations

from rankclean import config
from rankclean.functions.text import contains_any, let, strip, var
from rankclean.operators.layout import between, positions, unique_names
from rankclean.sources.text_grid import kept_lines

COMMA = "','"
EMPTY = "''"


def title_sections(text: str, sheet_no: int = 0) -> str:
    """Tables recovered from title-led comma sections of the text.

    Each table: ``table_no`` (order of its title line), ``table_name`` (first
    comma field of the title, stripped, at most 20 characters), ``columns``
    (header fields, blanks removed, made unique), ``n_rows`` and ``data``
    (``row_no`` = line number among the kept lines, ``cells`` split at commas,
    not stripped, padded with ``''`` or cut to the header length). A section
    with an empty name, or with no comma line, yields no table.
    """
    ln = var("ln")
    lines = f"transform({kept_lines(text)}, {ln} -> replace({ln}, '\\uFEFF', ''))"

    def skipped(e: str) -> str:
        return f"({e} = '' OR {strip(f'replace({e}, {COMMA}, {EMPTY})')} = '')"

    def with_lines(lines_: str) -> str:
        i, x = var("i"), var("x")
        title_test = (f"transform({lines_}, {x} -> NOT {skipped(x)} AND "
                      f"{contains_any(x, config.FALLBACK_TITLE_MARKERS)} AND "
                      f"size(split({x}, ',', -1)) - 1 <= {config.FALLBACK_MAX_TITLE_COMMAS})")

        def with_titles(is_title: str) -> str:
            titles = f"filter({positions(lines_)}, {i} -> get({is_title}, {i}))"
            return let(titles, lambda tpos: sections(lines_, tpos))

        return let(title_test, with_titles)

    def sections(lines_: str, tpos: str) -> str:
        t, k, m, c = var("t"), var("k"), var("m"), var("c")
        name = (f"substring({strip(f'split(get({lines_}, {t}), {COMMA}, -1)[0]')}, 1, "
                f"{config.FALLBACK_NAME_LENGTH})")
        # A section's lines are those with commas up to the next title.
        members = (f"filter({between(f'{t} + 1', f'coalesce(get({tpos}, {k} + 1), size({lines_}))')}, "
                   f"{m} -> NOT {skipped(f'get({lines_}, {m})')} AND instr(get({lines_}, {m}), ',') > 0)")

        def table(mem: str) -> str:
            header = (f"filter(transform(split(get({lines_}, get({mem}, 0)), ',', -1), {c} -> {strip(c)}), "
                      f"{c}2 -> {c}2 != '')")
            body = f"slice({mem}, 2, greatest(size({mem}) - 1, 0))"
            r = var("r")
            return let(header, lambda hdr: let(
                f"transform({body}, {r} -> named_struct('row_no', CAST({r} AS BIGINT), 'cells', "
                f"slice(concat(split(get({lines_}, {r}), ',', -1), array_repeat('', size({hdr}))), 1, size({hdr}))))",
                lambda data: (
                    f"CASE WHEN {name} != '' AND size({mem}) > 0 THEN named_struct("
                    f"'sheet_no', {sheet_no}, 'table_no', {k} + 1, 'table_name', {name}, "
                    f"'header_row', CAST(get({mem}, 0) AS BIGINT), 'title_row', CAST({t} AS BIGINT), "
                    f"'columns', {unique_names(hdr)}, 'n_rows', CAST(size({data}) AS BIGINT), "
                    f"'data', {data}) END")))

        x = var("x")
        return (f"filter(transform({tpos}, ({t}, {k}) -> {let(members, table)}), "
                f"{x} -> {x} IS NOT NULL)")

    return let(lines, with_lines)
