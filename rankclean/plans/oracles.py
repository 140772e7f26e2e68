"""Reference SQL (DuckDB dialect) stating the expected result of simple jobs.

Each constant computes a job's answer straight from the source tables,
independently of the Spark code; tests run both and compare.
"""

from __future__ import annotations

# Stripping as the cleaners do: Unicode white space and U+001C-U+001F at both ends.
_STRIP = r"regexp_replace({x}, '^[\s\p{{Z}}\x{{1c}}-\x{{1f}}]+|[\s\p{{Z}}\x{{1c}}-\x{{1f}}]+$', '', 'g')"
_DIGITS = "translate({x}, '０１２３４５６７８９', '0123456789')"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _num(x: str) -> str:
    t = _DIGITS.format(x=_STRIP.format(x=x))
    return f"CASE WHEN regexp_matches({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END"


FILE_KIND_SQL = """
SELECT file_id, path,
       CASE WHEN lower(path) LIKE '%.xlsx' OR lower(path) LIKE '%.xls' THEN 'excel' ELSE 'text' END AS kind
FROM export_files
"""

FILE_INVENTORY_SQL = """
SELECT file_id, path, length
FROM export_files
WHERE regexp_extract(path, '[^/]*$') LIKE '%.csv'
"""

COMMISSION_FRACTION_SQL = f"""
SELECT record_id, commission_rate AS raw,
       ({_num("regexp_replace(regexp_replace(commission_rate, '%', ''), '百分比', '')")}) / 100 AS commission
FROM ranking_rows
"""

EXACT_AMOUNTS_SQL = f"""
SELECT record_id,
       {_num("regexp_replace(regexp_replace(live_revenue, '%', ''), '，', '')")} AS live_revenue_filter,
       {_num("regexp_replace(regexp_replace(card_revenue, '%', ''), '，', '')")} AS card_revenue_filter
FROM ranking_rows
"""

COERCE_NUMERIC_SQL = f"""
SELECT record_id, {_num("live_revenue")} AS live_revenue, {_num("card_revenue")} AS card_revenue
FROM ranking_rows
"""

DROP_HELPERS_SQL = """
SELECT record_id, rank_label, product, product_link, category_path, shop, brand, commission_rate,
       sales_30d, sales_week, sales_1y, revenue, revenue_30d, revenue_1y, sales_yesterday, sales_90d,
       sales_same_period, influencers_week, influencers_linked, live_revenue, card_revenue,
       conversion_rate, conversion_rate_30d
FROM ranking_rows
"""

ORACLES = {
    "file_kind": FILE_KIND_SQL,
    "file_inventory": FILE_INVENTORY_SQL,
    "commission_fraction": COMMISSION_FRACTION_SQL,
    "exact_amounts": EXACT_AMOUNTS_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "drop_helpers": DROP_HELPERS_SQL,
}
