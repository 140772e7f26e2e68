"""String helpers shared by every cleaner, written as Spark SQL expressions.

Every builder takes SQL expression text and returns SQL expression text, so a
whole cleaning rule reaches the JVM as one expression (one parse instead of
one Python-to-JVM call per function node). Wrap the result in
``pyspark.sql.functions.expr`` to use it as a Column.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four information separators U+001C-U+001F, which
# spreadsheet exports treat as blank too.
BLANKS = "".join(map(chr, [*range(0x9, 0xE), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                           0x202F, 0x205F, 0x3000]))

FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# A number: optional sign, digits with an optional point (or a point and digits),
# optional exponent. Full-width digits are mapped to ASCII before matching.
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_names = itertools.count()


def var(prefix: str = "v") -> str:
    """A fresh lambda variable name, so nested lambdas never shadow each other."""
    return f"{prefix}{next(_names)}"


def reset_vars() -> None:
    """Restart lambda numbering, so rebuilding a plan yields identical SQL text.

    Identical text lets Spark reuse generated code across runs of one session.
    Call only before building a new top-level DataFrame.
    """
    global _names
    _names = itertools.count()


def lit(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted column identifier."""
    return "`" + name.replace("`", "``") + "`"


def array_of(values: list[str]) -> str:
    return "array(" + ", ".join(lit(v) for v in values) + ")"


def col(sql: str) -> Column:
    return F.expr(sql)


def strip(x: str) -> str:
    """Remove Unicode white space (tabs, U+3000, U+001C-U+001F included) at both ends."""
    return f"trim(BOTH {lit(BLANKS)} FROM {x})"


def is_blank(x: str) -> str:
    """True when the value is null or only white space."""
    return f"({x} IS NULL OR {strip(x)} = '')"


def ascii_digits(x: str) -> str:
    return f"translate({x}, {lit(FULLWIDTH_DIGITS)}, {lit(ASCII_DIGITS)})"


def to_number(x: str) -> str:
    """Parse an already stripped string as a double by the shared number grammar.

    ASCII or full-width digits, optional sign, point and exponent; anything else
    (``inf``, ``nan``, ``1_000``, ``1d``, blanks) gives null.
    """
    s = ascii_digits(x)      # costly, and few values need it
    return (f"(CASE WHEN {x} RLIKE {lit(NUMBER_RE)} THEN try_cast({x} AS DOUBLE) "
            f"WHEN {s} RLIKE {lit(NUMBER_RE)} THEN try_cast({s} AS DOUBLE) END)")


def regex_quote(literal: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in literal)


def remove_first(x: str, literal: str) -> str:
    """Remove only the first occurrence of ``literal``."""
    return f"regexp_replace({x}, {lit('(?s)^(.*?)' + regex_quote(literal))}, '$1')"


def contains_any(x: str, needles: list[str]) -> str:
    """True when ``x`` contains any of the literal substrings."""
    return "(" + " OR ".join(f"instr({x}, {lit(n)}) > 0" for n in needles) + ")"


def strip_ws(column: str) -> Column:
    """Column form of :func:`strip` for a column name."""
    return col(strip(ident(column)))


def let(value: str, body) -> str:
    """Evaluate ``value`` once and use it in ``body`` (a function of the bound name)."""
    name = var("let")
    return f"transform(array({value}), {name} -> {body(name)})[0]"
