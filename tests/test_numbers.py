"""Fuzzy number rules checked against plain-Python versions of the same rules.

Each rule is run by Spark over hand-built odd values and over whole columns of
the ranking table, and compared value by value with a direct Python reading.
"""

import math
import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rankclean.functions import numbers
from rankclean.functions.text import strip

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
PLAIN = re.compile(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$")
DECIMAL_RUN = re.compile(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")
TOKEN = re.compile(r"^([0-9.]+)\s*([w万k千]?)", re.IGNORECASE)
FULLWIDTH = str.maketrans("０１２３４５６７８９", "0123456789")


def to_number(s):
    s = s.translate(FULLWIDTH)
    return float(s) if NUMBER.match(s) else None


def strict(raw):
    if raw is None or raw == "":
        return None
    s = raw.strip().translate(str.maketrans("万W", "ww")).replace("%", "")

    def part(p):
        p = p.strip()
        if "w" in p:
            v = to_number(p.replace("w", "").strip())
            return None if v is None else v * 10000.0
        return to_number(p)

    if "~" in s:
        pieces = s.split("~")
        if len(pieces) != 2:
            return None
        lo, hi = part(pieces[0]), part(pieces[1])
        return None if lo is None or hi is None else (lo, hi, (lo + hi) / 2)
    if "w" in s:
        v = part(s)
    else:
        v = to_number(s) if PLAIN.match(s.translate(FULLWIDTH)) else None
    return None if v is None else (v, v, v)


def _unit_body(t):
    m = TOKEN.match(t)
    run, unit = (m.group(1), m.group(2).lower()) if m else ("", "")
    factor = 10000.0 if unit in ("w", "万") else 1000.0 if unit in ("k", "千") else 1.0
    return float(run) * factor if DECIMAL_RUN.match(run) else None


def _percent_body(t):
    return to_number(re.sub("%+$", "", t).strip())


def unit_number(token):
    t = token.strip()
    if t.endswith("%"):
        v = _percent_body(t)
        return None if v is None else v / 100
    return _unit_body(t)


def rate_token(token):
    t = token.strip()
    v = _percent_body(t) if t.endswith("%") else _unit_body(t)
    return None if v is None else v / 100


def token_range(raw, read):
    if raw is None:
        return None
    values = [read(p) for p in re.split("[~-]", raw.strip()) if p.strip() != ""]
    if not values or any(v is None for v in values):
        return None
    return (min(values), max(values), sum(values) / len(values))


def commission(raw):
    if raw is None:
        return None
    v = to_number(raw.replace("%", "", 1).replace("百分比", "", 1).strip())
    return None if v is None else v / 100


def exact(raw):
    if raw is None:
        return None
    return to_number(raw.replace("%", "", 1).replace("，", "", 1).strip())


def coerce(raw):
    return None if raw is None else to_number(raw.strip())


# Made-up cell values in the shapes ranking exports use, odd ones included.
ODD_VALUES = [
    None, "", " ", "　", "0", "12", " 12 ", "-3", "1.5", ".5", "5.", "1e3", "+7", "１２",
    "7.5w~10w", "7.5w~10", "1~2~3", "1~", "~2", "3w", "3W", "3万", "2.5万~3万", "1,299", "abc",
    "20%", "20.00%", " 5% ", "20%%", "%", "10%~15%", "20百分比", "百分比20", "1，000", "-",
    "10w+", "3k", "3K", "2千", "1.2.3", "5-10", "5 - 10", "1-2-3", "w", "inf", "nan", "1_000",
    "\t42\t", "\x1c9\x1f", "1e400x", "0.0%", "3 w", "4 万",
]

CASES = [
    (numbers.range_strict, strict, True),
    (numbers.range_lenient, lambda r: token_range(r, unit_number), True),
    (numbers.rate_range, lambda r: token_range(r, rate_token), True),
    (numbers.unit_number, lambda r: None if r is None else unit_number(r), False),
    (numbers.commission_fraction, commission, False),
    (numbers.exact_amount, exact, False),
    (numbers.coerce_numeric, coerce, False),
]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def _same(got, want, is_range):
    if not is_range:
        return _close(got, want)
    if got is None or want is None:
        return got is None and want is None
    return all(_close(g, w) for g, w in zip((got["min"], got["max"], got["avg"]), want))


def _check(df, column, rule, expected, is_range):
    rows = df.select(F.col(column).alias("raw"), F.expr(rule(f"`{column}`")).alias("out")).collect()
    bad = [(r.raw, r.out, expected(r.raw)) for r in rows if not _same(r.out, expected(r.raw), is_range)]
    assert not bad, bad[:5]


@pytest.mark.parametrize("rule,expected,is_range", CASES)
def test_rules_on_odd_values(spark, rule, expected, is_range):
    schema = StructType([StructField("v", StringType())])
    df = spark.createDataFrame([(v,) for v in ODD_VALUES], schema)
    _check(df, "v", rule, expected, is_range)


def test_documented_examples(spark):
    df = spark.createDataFrame([("7.5w~10w", "20.00%", "3k", "10w+", "abc")], "a string, b string, c string, d string, e string")
    row = df.select(
        F.expr(numbers.range_strict("a")).alias("r"),
        F.expr(numbers.unit_number("b")).alias("b"),
        F.expr(numbers.unit_number("c")).alias("c"),
        F.expr(numbers.unit_number("d")).alias("d"),
        F.expr(numbers.unit_number("e")).alias("e"),
    ).first()
    assert (row.r["min"], row.r["max"], row.r["avg"]) == (75000.0, 100000.0, 87500.0)
    assert (row.b, row.c, row.d, row.e) == (0.2, 3000.0, 100000.0, None)


def test_strip_takes_all_white_space_without_a_pattern(spark):
    texts = [(f"{c} {c}a{c}b{c}{c}",) for c in map(chr, range(0x10000)) if not "\ud800" <= c <= "\udfff"]
    rows = spark.createDataFrame(texts, "v string").select("v", F.expr(strip("v")).alias("stripped")).collect()
    assert [r.v for r in rows if r.stripped != r.v.strip()] == []
    assert "regexp" not in strip("v")       # patterns take several times as long, and every cell is stripped


def test_each_part_of_a_lenient_token_is_read_once():
    assert numbers.unit_number("v").count("regexp_extract") == 2


RANKING_COLUMNS = ["commission_rate", "sales_30d", "sales_week", "revenue", "conversion_rate",
                   "live_revenue", "card_revenue", "influencers_week"]


@pytest.mark.parametrize("rule,expected,is_range", CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rules_on_whole_ranking_columns(spark, data_root, folder, rule, expected, is_range):
    path = os.path.join(data_root, folder, "ranking_rows.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {folder} tables")
    df = spark.read.parquet(path)
    for column in RANKING_COLUMNS:
        _check(df, column, rule, expected, is_range)
