"""Product values in the formats that crawlers deliver them in: units, currency marks, ranges and foreign date forms.

Each rule is one SQL expression over a field's text. Units move the decimal
exponent in the text, so numbers are read exactly instead of being multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankclean.functions.text import ident, let, lit, strip
from rankclean.operators.canonical import FieldRule, cast_sql, rename_fields

#: Decimal places that each unit moves the point by; ``元`` and ``分`` (a rating's points) leave a number as it is.
UNITS = {"元": 0, "分": 0, "w": 4, "W": 4, "万": 4, "k": 3, "K": 3, "千": 3, "%": -2}
NUMBER = rf"¥?([0-9]{{1,3}}(?:,[0-9]{{3}})+|[0-9]+)(\.[0-9]+)?(?:[eE]([+-]?[0-9]{{1,4}}))?([{''.join(UNITS)}]?)\+?"
GROUPS = 4
SCIENTIFIC = r"^[+-]?[0-9]+(\.[0-9]*)?[eE][+-]?[0-9]+$"
DATES = r"^([0-9]{4})(?:/([0-9]{2})/([0-9]{2})|([0-9]{2})([0-9]{2})|年([0-9]{2})月([0-9]{2})日)$"
#: Clock times are those of UTC+08:00.
CLOCK_OFFSET = 8 * 3600


def _number(text: str, pattern: str, first_group: int, data_type: str) -> str:
    """The number whose parts ``pattern`` finds in ``text``, from its group ``first_group`` on."""
    part = lambda k: f"regexp_extract({text}, {lit(pattern)}, {first_group + k})"
    shift = "CASE " + part(3) + " " + " ".join(f"WHEN {lit(unit)} THEN {places}" for unit, places in UNITS.items()) + " ELSE 0 END"
    exponent = f"coalesce(try_cast({part(2)} AS INT), 0) + {shift}"
    plain = f"concat(replace({part(0)}, ',', ''), {part(1)}, 'e', {exponent})"
    if data_type == "double":
        return f"try_cast({plain} AS DOUBLE)"
    return let(f"try_cast({plain} AS DECIMAL(38,18))", lambda d: f"CASE WHEN {d} = floor({d}) THEN try_cast({d} AS BIGINT) END")


def recovered_number(text: str, data_type: str) -> str:
    """A stripped text as a number with marks and units; of two joined by ``-`` or ``~``, the smaller."""
    one, two = f"^{NUMBER}$", f"^{NUMBER}[-~]{NUMBER}$"
    return (f"CASE WHEN {text} RLIKE {lit(one)} THEN {_number(text, one, 1, data_type)} WHEN {text} RLIKE {lit(two)} THEN "
            + let(f"array({_number(text, two, 1, data_type)}, {_number(text, two, 1 + GROUPS, data_type)})",
                  lambda pair: f"CASE WHEN {pair}[0] IS NOT NULL AND {pair}[1] IS NOT NULL THEN array_min({pair}) END") + " END")


def recovered_date(text: str) -> str:
    """``yyyy/MM/dd``, ``yyyyMMdd`` or ``yyyy年MM月dd日``, if there is such a day."""
    part = lambda *groups: "concat(" + ", ".join(f"regexp_extract({text}, {lit(DATES)}, {g})" for g in groups) + ")"
    return f"CASE WHEN {text} RLIKE {lit(DATES)} THEN try_cast(concat_ws('-', {part(1)}, {part(2, 4, 6)}, {part(3, 5, 7)}) AS DATE) END"


def recovered_time(text: str) -> str:
    """``yyyy/MM/dd HH:mm``, ISO 8601 with an offset, or ten digits of Unix seconds, as clock time."""
    clock = lambda seconds: f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {seconds} + {CLOCK_OFFSET})"
    return (f"CASE WHEN {text} RLIKE '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}$' "
            f"THEN try_cast(concat(replace({text}, '/', '-'), ':00') AS TIMESTAMP_NTZ) "
            f"WHEN {text} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}$' "
            f"THEN {clock(f'unix_seconds(try_cast({text} AS TIMESTAMP))')} "
            f"WHEN {text} RLIKE '^[0-9]{{10}}$' THEN {clock(f'CAST({text} AS BIGINT)')} END")


def product_id(text: str, url: str) -> str:
    """The id, or the digits that end the product's address if it is missing or was turned into scientific notation."""
    from_url = f"nullif(regexp_extract({strip(f'substring_index({url}, {lit("?")}, 1)')}, '([0-9]+)$', 1), '')"
    return f"CASE WHEN {text} IS NULL OR {text} = '' OR {text} RLIKE {lit(SCIENTIFIC)} THEN {from_url} ELSE {text} END"


def recover_values(crawls: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """Crawled rows with canonical names and declared types, each value read in any of the known formats.

    A value that the declared type takes as it stands keeps that reading. Text in no known format is null.
    """
    renamed = rename_fields(crawls, rules)
    types = {r.canonical_name: r.data_type for r in rules}

    def value(column: str) -> str:
        read = {"double": lambda t: recovered_number(t, "double"), "bigint": lambda t: recovered_number(t, "bigint"),
                "date": recovered_date, "timestamp_ntz": recovered_time}.get(types.get(column))
        cast = cast_sql(column, types.get(column))
        if column == "product_id" and "product_url" in renamed.columns:
            return product_id(strip(ident(column)), "product_url")
        return f"coalesce({cast}, {let(strip(ident(column)), read)})" if read else cast

    return renamed.select(*(F.expr(value(c)).alias(c) if c in types else F.col(ident(c)) for c in renamed.columns))
