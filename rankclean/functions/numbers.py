"""Fuzzy number parsing of ranking exports, as Spark SQL expressions.

Two rule sets exist side by side:

* strict rules feed the ``<field>_filter`` helper columns of the strict cleaner:
  ``7.5w~10w`` is a range of two numbers with a per-part ``w`` (ten thousand);
* lenient rules feed the lenient cleaner: any number of ``~``/``-`` separated
  tokens, each with an optional ``w``/``万``/``k``/``千``/``%`` unit.

Each builder maps SQL text to SQL text (see :mod:`rankclean.functions.text`);
everything runs inside the JVM, with no Python UDF.
"""

from __future__ import annotations

from rankclean.functions.text import ascii_digits, let, lit, remove_first, strip, to_number, var

RANGE_TYPE = "struct<min:double,max:double,avg:double>"
W = lit("w")
EMPTY = lit("")


def _range(lo: str, hi: str, avg: str) -> str:
    return f"named_struct('min', {lo}, 'max', {hi}, 'avg', {avg})"


# ---------------------------------------------------------------- strict rules

# A single strict value without a unit may only hold digits, '.' and '-'.
_PLAIN_SINGLE_RE = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _strict_part(part: str) -> str:
    """One side of a strict range: a number, times 10,000 when it holds ``w``."""
    def read(p: str) -> str:
        scaled = let(strip(f"replace({p}, {W}, {EMPTY})"), to_number)
        return f"CASE WHEN instr({p}, 'w') > 0 THEN {scaled} * 10000.0 ELSE {to_number(p)} END"

    return let(strip(part), read)


def range_strict(raw: str) -> str:
    """Strict fuzzy range: ``struct(min, max, avg)`` or null.

    Strip; ``万`` and ``W`` become ``w``; every ``%`` is deleted without scaling.
    With ``~`` there must be exactly two parts; each part is scaled by its own
    ``w``; bounds keep their order and ``avg`` is the midpoint. Without ``~`` a
    value with ``w`` is scaled, otherwise it may hold only digits, ``.`` and
    ``-``. Any failure gives null for all three.
    """
    s = var("s")
    p = var("p")
    pair = let(f"transform(split({s}, '~', -1), {p} -> {_strict_part(p)})", lambda b: (
        f"CASE WHEN size({b}) = 2 AND {b}[0] IS NOT NULL AND {b}[1] IS NOT NULL "
        f"THEN {_range(f'{b}[0]', f'{b}[1]', f'({b}[0] + {b}[1]) / 2')} END"))
    single_w = f"{let(strip(f'replace({s}, {W}, {EMPTY})'), to_number)} * 10000.0"
    single_plain = (f"(CASE WHEN {ascii_digits(s)} RLIKE {lit(_PLAIN_SINGLE_RE)} "
                    f"THEN {to_number(s)} END)")
    v, w = var("v"), var("w")
    single = (f"aggregate(array(CASE WHEN instr({s}, 'w') > 0 THEN {single_w} ELSE {single_plain} END), "
              f"CAST(NULL AS {RANGE_TYPE}), ({w}, {v}) -> CASE WHEN {v} IS NOT NULL "
              f"THEN {_range(v, v, v)} END)")
    body = f"CASE WHEN instr({s}, '~') > 0 THEN {pair} ELSE {single} END"
    prepared = f"replace(translate({strip(raw)}, '万W', 'ww'), '%', '')"
    t = var("t")
    return (f"(CASE WHEN {raw} IS NULL OR {raw} = '' THEN CAST(NULL AS {RANGE_TYPE}) ELSE "
            f"aggregate(array({prepared}), CAST(NULL AS {RANGE_TYPE}), ({t}, {s}) -> {body}) END)")


def range_lower_bound(raw: str) -> str:
    """The strict range's minimum: the helper value of a range field."""
    return f"({range_strict(raw)}).min"


def rate_lower_bound(raw: str) -> str:
    """The strict range's minimum as a fraction (conversion rates)."""
    return f"(({range_strict(raw)}).min / 100)"


def commission_fraction(raw: str) -> str:
    """Strict commission: drop the first ``%`` and first ``百分比``, always divide by 100."""
    s = remove_first(remove_first(raw, "%"), "百分比")
    return f"({to_number(strip(s))} / 100)"


def exact_amount(raw: str) -> str:
    """Exact amount: drop the first ``%`` and first full-width comma; no units."""
    s = remove_first(remove_first(raw, "%"), "，")
    return to_number(strip(s))


# --------------------------------------------------------------- lenient rules

_TOKEN_RE = r"(?iU)^([0-9.]+)\s*([w万k千]?)"


def _percent_body(token: str) -> str:
    """The number before the trailing ``%`` run of a token, not yet scaled."""
    return to_number(strip(f"regexp_replace({token}, '%+$', '')"))


def _unit_body(token: str) -> str:
    """Leading digits-and-dots run with an optional unit; the rest is ignored."""
    run, unit = (f"regexp_extract({token}, {lit(_TOKEN_RE)}, {group})" for group in (1, 2))
    factor = let(unit, lambda u: (
        f"CASE WHEN {u} IN ('w', 'W', '万') THEN 10000.0 WHEN {u} IN ('k', 'K', '\u212a', '千') THEN 1000.0 ELSE 1.0 END"))
    return f"(try_cast({run} AS DOUBLE) * {factor})"      # digits and dots that form no number give null


def _stripped(token: str, body) -> str:
    """Apply ``body`` to the stripped token, computing the strip once."""
    t, u = var("t"), var("u")
    return (f"aggregate(array({strip(token)}), CAST(NULL AS DOUBLE), "
            f"({u}, {t}) -> {body(t)})")


def unit_number(token: str) -> str:
    """Lenient token: ``20.00%`` 0.2, ``3k`` 3000, ``10w+`` 100000, ``abc`` null.

    The token is stripped first. A token ending in ``%`` is the number before it
    divided by 100; otherwise the leading run of digits and dots is read with an
    optional unit (w/万 ten thousand, k/千 thousand, any case).
    """
    return _stripped(token, lambda t: (
        f"CASE WHEN endswith({t}, '%') THEN {_percent_body(t)} / 100 ELSE {_unit_body(t)} END"))


def _rate_token(token: str) -> str:
    """A conversion-rate token as a fraction: every token divided by 100 once."""
    return _stripped(token, lambda t: (
        f"(CASE WHEN endswith({t}, '%') THEN {_percent_body(t)} ELSE {_unit_body(t)} END) / 100"))


def _token_range(raw: str, read_token) -> str:
    p, x, n, acc = var("p"), var("x"), var("n"), var("acc")
    parts = f"filter(split({strip(raw)}, '[~-]', -1), {p} -> {strip(p)} != '')"
    x2, y = var("x"), var("y")
    body = (f"CASE WHEN size({n}) > 0 AND NOT exists({n}, {x2} -> {x2} IS NULL) THEN "
            f"{_range(f'array_min({n})', f'array_max({n})', f'aggregate({n}, 0D, ({acc}, {y}) -> {acc} + {y}) / size({n})')} END")
    z = var("z")
    return (f"(CASE WHEN {raw} IS NULL THEN CAST(NULL AS {RANGE_TYPE}) ELSE "
            f"aggregate(array(transform({parts}, {x} -> {read_token(x)})), CAST(NULL AS {RANGE_TYPE}), "
            f"({z}, {n}) -> {body}) END)")


def range_lenient(raw: str) -> str:
    """Lenient range: split at every ``~``/``-``, read each token, min/max/mean.

    Any unreadable token, or none at all, gives null for all three.
    """
    return _token_range(raw, unit_number)


def rate_range(raw: str, legacy_rates: bool = False) -> str:
    """Lenient conversion-rate range as fractions.

    Default: each token divided by 100 exactly once, zero kept. With
    ``legacy_rates`` the lenient range is divided by 100 again and zero becomes
    null, which reproduces the historic double division.
    """
    if not legacy_rates:
        return _token_range(raw, _rate_token)
    r, z = var("r"), var("z")

    def scaled(field: str) -> str:
        return f"CASE WHEN {r}.{field} != 0 THEN {r}.{field} / 100 END"

    return (f"aggregate(array({range_lenient(raw)}), CAST(NULL AS {RANGE_TYPE}), ({z}, {r}) -> "
            f"CASE WHEN {r} IS NOT NULL THEN {_range(scaled('min'), scaled('max'), scaled('avg'))} END)")


def lenient_commission(raw: str) -> str:
    """Lenient commission: one unit-number token (``20.00%`` 0.2, ``20`` 20)."""
    return f"(CASE WHEN {raw} IS NOT NULL THEN {unit_number(raw)} END)"


def coerce_numeric(raw: str) -> str:
    """Plain cast of a stripped value; anything not a number becomes null."""
    return to_number(strip(raw))
