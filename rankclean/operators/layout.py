"""Table recovery inside sheet grids: header detection, segmentation, naming.

A sheet is a struct ``(sheet_no, sheet, width, rows)`` where ``rows`` is the
dense list of grid rows (index = 0-based row number; a row absent from a
workbook is null, a blank workbook cell is null, a blank text cell is ``''``).

:func:`analyse_sheet` is one Spark SQL expression over such a struct, applied
with ``transform`` over the ``sheets`` array of a file row. A file's bytes, grid
and tables therefore stay in the row they were read in: recovery is a narrow,
JVM-side projection with no shuffle, however many files a job covers. A table's
rows lie between its header and the next one, so each row is looked at once and
the work grows in proportion to a file's size, however many tables it holds.

The analysed sheet struct carries:

``strict``     per row: strict header test
``relaxed``    the sheet had no strict header, so the relaxed test decides
``flags``      per row: header flag in force
``headers``    header row numbers in order (table ``i`` starts at ``headers[i-1]``)
``blocks``     one struct per header: table_no, table_name, header_row, title_row,
               columns, n_rows, data_rows (empty blocks included)
``whole_sheet`` the whole-sheet fallback applied
``tables``     the sheet's final tables with their data rows
"""

from __future__ import annotations

from rankclean import config
from rankclean.functions.text import array_of, contains_any, let, lit, strip, var

STATS = "struct<cells:array<string>,n:int,k:int,c:int,nb:int,all_null:boolean,text:string>"
BLOCK = ("struct<table_no:int,table_name:string,header_row:bigint,title_row:bigint,"
         "columns:array<string>,n_rows:bigint,data_rows:array<int>>")
DATA_ROW = "struct<row_no:bigint,cells:array<string>>"
TABLE = (f"struct<sheet_no:int,table_no:int,table_name:string,header_row:bigint,title_row:bigint,"
         f"columns:array<string>,n_rows:bigint,data:array<{DATA_ROW}>>")


def positions(arr: str) -> str:
    """0-based positions of an array (empty for an empty or null array)."""
    return (f"(CASE WHEN coalesce(size({arr}), 0) > 0 THEN sequence(0, size({arr}) - 1) "
            f"ELSE CAST(array() AS array<int>) END)")


def between(first: str, after: str) -> str:
    """The whole numbers from ``first`` up to, but without, ``after``."""
    return f"(CASE WHEN {after} > {first} THEN sequence({first}, {after} - 1) ELSE CAST(array() AS array<int>) END)"


# ------------------------------------------------------------- column names

def unique_names(names: str) -> str:
    """Make names unique ignoring case, in order.

    A name already used earlier gets ``_1``, ``_2``, ... — the first suffix whose
    result is itself unused — so ``a,a,a_1`` gives ``a, a_1, a_1_1``.
    """
    acc, name, t, i, cand = var("acc"), var("nm"), var("t"), var("i"), var("cd")
    taken = f"transform({acc}, {t} -> lower({t}))"
    free = (f"get(filter(transform(sequence(1, size({acc}) + 1), {i} -> concat({name}, '_', CAST({i} AS STRING))), "
            f"{cand} -> NOT array_contains({taken}, lower({cand}))), 0)")
    pick = f"CASE WHEN array_contains({taken}, lower({name})) THEN {free} ELSE {name} END"
    return f"aggregate({names}, CAST(array() AS array<string>), ({acc}, {name}) -> array_append({acc}, {pick}))"


def header_names(cells: str, width: str) -> str:
    """Column names from a header row: blank cells become ``col_<j>``, then unique."""
    j = var("j")
    raw = (f"transform(sequence(0, {width} - 1), {j} -> coalesce(nullif({strip(f'get({cells}, {j})')}, ''), "
           f"concat('col_', CAST({j} AS STRING))))")
    return unique_names(raw)


# ---------------------------------------------------------------- row tests

def row_stats(row: str) -> str:
    """Per-row counts used by the header and title tests."""
    c, x = var("c"), var("x")
    nonblank = (f"filter(transform(coalesce({row}, CAST(array() AS array<string>)), {c} -> {strip(c)}), "
                f"{x} -> {x} IS NOT NULL AND {x} != '')")

    def stats(cells: str) -> str:
        return let(f"array_distinct({cells})", lambda d: (
            f"named_struct('cells', {cells}, 'n', size({d}), "
            f"'k', size(array_intersect({d}, {array_of(config.HEADER_KEYWORDS)})), "
            f"'c', size(array_intersect({d}, {array_of(config.CORE_HEADER_CELLS)})), "
            f"'nb', size({cells}), "
            f"'all_null', ({row} IS NULL OR forall({row}, {x}2 -> {x}2 IS NULL)), "
            f"'text', array_join({cells}, ' '))"))

    return let(nonblank, stats)


def strict_header(stat: str, width: str) -> str:
    """Strict header test: enough keyword hits and a fill ratio above 40 %."""
    n, k, c = f"{stat}.n", f"{stat}.k", f"{stat}.c"
    return (f"((({k} >= 2 AND {n} >= 4) OR ({k} >= 1 AND {n} >= 5) OR ({c} >= 2 AND {n} >= 3)) "
            f"AND {n} / {width} > {config.MIN_FILL_RATIO})")


def relaxed_header(stat: str) -> str:
    """Relaxed header test, used only in sheets with no strict header."""
    return f"({stat}.k >= 1 AND {stat}.n >= {config.RELAXED_MIN_CELLS})"


# ------------------------------------------------------------- sheet steps

def title_row(stats: str, header: str) -> str:
    """Earliest of the three rows above ``header`` whose text names a table."""
    j = var("j")
    lookback = (f"(CASE WHEN {header} > 0 THEN sequence(greatest({header} - {config.TITLE_LOOKBACK_ROWS}, 0), "
                f"{header} - 1) ELSE CAST(array() AS array<int>) END)")
    return f"get(filter({lookback}, {j} -> {contains_any(f'get({stats}, {j}).text', config.TITLE_MARKERS)}), 0)"


def blocks(stats: str, rows: str, width: str, headers: str, keep_title_rows: bool) -> str:
    """One table per header: number, name from a title line above, column names and data rows.

    Its data rows are those up to the next header, without all-null rows and
    (unless ``keep_title_rows``) one-cell rows that supply a later table's title.
    """
    h, i, t, j = var("h"), var("i"), var("t"), var("j")

    def tables(titles: str) -> str:
        end = f"coalesce(get({headers}, {i} + 1), size({rows}))"
        title = f"get({titles}, {i})"
        # Titles stand at most so many rows above their headers, so only that many of the next headers matter.
        coming = f"slice({titles}, {i} + 2, {config.TITLE_LOOKBACK_ROWS})"
        dropped = "false" if keep_title_rows else (
            f"(get({stats}, {j}).nb = 1 AND exists({coming}, {t} -> {t} IS NOT NULL AND {t} = {j}))")
        data = f"filter({between(f'{h} + 1', end)}, {j} -> NOT get({stats}, {j}).all_null AND NOT {dropped})"
        return f"transform({headers}, ({h}, {i}) -> " + let(data, lambda data_rows: (
            f"named_struct('table_no', {i} + 1, "
            f"'table_name', coalesce(get({stats}, {title}).text, concat('数据表_', CAST({i} + 1 AS STRING))), "
            f"'header_row', CAST({h} AS BIGINT), 'title_row', CAST({title} AS BIGINT), "
            f"'columns', {header_names(f'get({rows}, {h})', width)}, "
            f"'n_rows', CAST(size({data_rows}) AS BIGINT), 'data_rows', {data_rows})")) + ")"

    x = var("h")
    return let(f"transform({headers}, {x} -> {title_row(stats, x)})", tables)


def whole_sheet(stats: str, rows: str, width: str, sheet_name: str) -> str:
    """Whole-sheet fallback table.

    The first row with at least three non-blank cells heads one table named
    ``<sheet>_数据表`` whose data is every later non-all-null row.
    """
    i, j = var("i"), var("i")
    header = f"get(filter({positions(stats)}, {i} -> get({stats}, {i}).nb >= {config.WHOLE_SHEET_MIN_CELLS}), 0)"

    def build(hdr: str) -> str:
        later = between(f"coalesce({hdr} + 1, size({stats}))", f"size({stats})")
        return let(f"filter({later}, {j} -> NOT get({stats}, {j}).all_null)", lambda data_rows: (
            f"named_struct('table_no', 1, 'table_name', concat({sheet_name}, '_数据表'), "
            f"'header_row', CAST({hdr} AS BIGINT), 'title_row', CAST(NULL AS BIGINT), "
            f"'columns', {header_names(f'get({rows}, coalesce({hdr}, 0))', width)}, "
            f"'n_rows', CAST(size({data_rows}) AS BIGINT), 'data_rows', {data_rows})"))

    return let(header, build)


def with_data(sheet_no: str, rows: str, tables: str) -> str:
    """Attach data rows (row_no, cells) to each table of a sheet."""
    t, j = var("t"), var("j")
    data = f"transform({t}.data_rows, {j} -> named_struct('row_no', CAST({j} AS BIGINT), 'cells', get({rows}, {j})))"
    return (f"transform({tables}, {t} -> named_struct('sheet_no', {sheet_no}, 'table_no', {t}.table_no, "
            f"'table_name', {t}.table_name, 'header_row', {t}.header_row, 'title_row', {t}.title_row, "
            f"'columns', {t}.columns, 'n_rows', {t}.n_rows, 'data', {data}))")


def analyse_sheet(s: str, keep_title_rows: bool = False) -> str:
    """The full analysis of one sheet struct ``s`` (see the module notes)."""
    rows, width = f"{s}.rows", f"{s}.width"
    r, st, x = var("r"), var("st"), var("x")

    def with_stats(stats: str) -> str:
        strict = f"transform({stats}, {st} -> {strict_header(st, width)})"
        return let(strict, lambda strict_flags: let(
            f"NOT exists({strict_flags}, {x} -> {x})",
            lambda relaxed: let(
                f"CASE WHEN {relaxed} THEN transform({stats}, {st}2 -> {relaxed_header(st + '2')}) "
                f"ELSE {strict_flags} END",
                lambda flags: with_flags(stats, strict_flags, relaxed, flags))))

    def with_flags(stats: str, strict_flags: str, relaxed: str, flags: str) -> str:
        i = var("i")
        headers = f"filter({positions(flags)}, {i} -> get({flags}, {i}))"
        return let(headers, lambda hdrs: let(
            blocks(stats, rows, width, hdrs, keep_title_rows),
            lambda blks: finish(stats, strict_flags, relaxed, flags, hdrs, blks)))

    def finish(stats, strict_flags, relaxed, flags, hdrs, blks) -> str:
        b = var("b")
        applies = f"(size({blks}) > 0 AND forall({blks}, {b} -> {b}.n_rows = 0))"
        return let(applies, lambda ws_applies: let(
            f"CASE WHEN {ws_applies} THEN {whole_sheet(stats, rows, width, f'{s}.sheet')} END",
            lambda ws: let(
                f"CASE WHEN {ws_applies} THEN (CASE WHEN {ws}.n_rows > 0 THEN array({ws}) "
                f"ELSE CAST(array() AS array<{BLOCK}>) END) ELSE {blks} END",
                lambda final: (
                    f"named_struct('sheet_no', {s}.sheet_no, 'sheet', {s}.sheet, 'width', {width}, "
                    f"'rows', {rows}, 'strict', {strict_flags}, 'relaxed', {relaxed}, 'flags', {flags}, "
                    f"'headers', {hdrs}, 'blocks', {blks}, 'whole_sheet', {ws_applies}, "
                    f"'tables', {with_data(f'{s}.sheet_no', rows, final)})"))))

    stats = f"transform({rows}, {r} -> {row_stats(r)})"
    return let(stats, with_stats)


# ----------------------------------------------------- report name matching

def canonical_table_name(title: str) -> str:
    """Reduce a table title to a known report name.

    The first known name found in the text; else ``SKU商品库`` for ``商品库``;
    else ``销量榜`` prefixed by the first platform word present; else the first
    20 word, CJK or ``-`` characters; else ``未知表格``.
    """
    known = " ".join(f"WHEN instr({title}, {lit(n)}) > 0 THEN {lit(n)}" for n in config.CANONICAL_TABLE_NAMES)
    prefixed = " ".join(f"WHEN instr({title}, {lit(p)}) > 0 THEN {lit(p + '销量榜')}"
                        for p in config.CANONICAL_PREFIXES)
    cleaned = (f"substring(regexp_replace({title}, {lit(r'[^\p{L}\p{N}_\x{4E00}-\x{9FFF}\-]')}, ''), 1, "
               f"{config.CANONICAL_NAME_LENGTH})")
    return (f"(CASE {known} WHEN instr({title}, '商品库') > 0 THEN 'SKU商品库' "
            f"WHEN instr({title}, '销量榜') > 0 THEN (CASE {prefixed} ELSE '销量榜' END) "
            f"WHEN {cleaned} != '' THEN {cleaned} ELSE {lit(config.UNKNOWN_TABLE_NAME)} END)")
