"""Text exports to line arrays and rectangular cell grids, inside each file row.

Lines, delimiter and grid are array expressions (Spark SQL text) over the
decoded text of one file, so a whole folder of exports is gridded in one
narrow pass with no shuffle.
"""

from __future__ import annotations

from rankclean import config
from rankclean.functions.text import let, lit, regex_quote, strip, var

LINE_BREAK = r"\r\n|\n|\r"


def kept_lines(text: str) -> str:
    """Lines split at ``\\r\\n``, ``\\n`` or ``\\r``, stripped, blanks dropped, in order."""
    x, y = var("l"), var("l")
    return (f"filter(transform(split(coalesce({text}, ''), {lit(LINE_BREAK)}, -1), {x} -> {strip(x)}), "
            f"{y} -> {y} != '')")


def split_at(line: str, delimiter: str) -> str:
    """Split at every occurrence of a one-character delimiter (no quoting)."""
    return f"split({line}, concat('\\\\Q', {delimiter}, '\\\\E'), -1)"


def delimiter_choice(lines: str) -> str:
    """``struct(delimiter, found)`` from the first ten kept lines.

    For each candidate, the mean number of non-blank fields over the sample
    lines that contain it; the highest mean wins, ties in candidate order; no
    candidate present means tab. ``found`` tells whether the chosen delimiter
    occurs in any line of the file.
    """
    sample = f"slice({lines}, 1, {config.DELIMITER_SAMPLE_LINES})"
    ranked = []
    for order, delim in enumerate(config.DELIMITERS):
        line, cell, acc, cnt = (var(p) for p in ("l", "c", "a", "x"))
        counts = (f"transform(filter({sample}, {line} -> instr({line}, {lit(delim)}) > 0), "
                  f"{line}2 -> size(filter(split({line}2, {lit(regex_quote(delim))}, -1), "
                  f"{cell} -> {strip(cell)} != '')))")
        priority = len(config.DELIMITERS) - order
        ranked.append(let(counts, lambda f, d=delim, p=priority, a=acc, x=cnt: (
            f"CASE WHEN size({f}) > 0 THEN named_struct("
            f"'mean', CAST(aggregate({f}, 0L, ({a}, {x}) -> {a} + {x}) AS DOUBLE) / size({f}), "
            f"'priority', {p}, 'delimiter', {lit(d)}) END")))
    best = f"greatest({', '.join(ranked)})"
    ln = var("l")
    return let(f"coalesce(({best}).delimiter, {lit(config.DELIMITERS[0])})", lambda d: (
        f"named_struct('delimiter', {d}, 'found', exists({lines}, {ln} -> instr({ln}, {d}) > 0))"))


def grid_rows(lines: str, delimiter: str) -> str:
    """``struct(width, rows)``: cells of every line, stripped, padded with ``''`` to the widest."""
    line, cell, row = var("l"), var("c"), var("r")
    split_cells = f"transform({lines}, {line} -> transform({split_at(line, delimiter)}, {cell} -> {strip(cell)}))"

    def pad(cells: str) -> str:
        width = f"coalesce(array_max(transform({cells}, {row} -> size({row}))), 0)"
        return let(width, lambda w: (
            f"named_struct('width', {w}, 'rows', transform({cells}, {row}2 -> "
            f"slice(concat({row}2, array_repeat('', {w})), 1, {w})))"))

    return let(split_cells, pad)
