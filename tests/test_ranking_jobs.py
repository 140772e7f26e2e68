"""What each job over ranking rows returns, on three made-up rows with answers worked out by hand."""

import pytest

from rankclean import config
from rankclean.plans import ranking

FIELDS = list(config.RANKING_HEADERS)
# Made-up rows: usual values, hardly any, and values on which the strict and the lenient rules differ.
ROWS = [
    ("/in/a.csv", 1, dict(product="杯子", shop="甲", commission_rate="20%", sales_30d="7.5w~10w", sales_week="5000", revenue="1~2万",
                          influencers_week="3", live_revenue="1，234.5", card_revenue="500", conversion_rate="10%~15%", conversion_rate_30d="8%-9%")),
    ("/in/a.csv", 2, dict(product="盘子", sales_week="")),
    ("/in/b.csv", 3, dict(product="碗", commission_rate="12%~15%", sales_30d="10~5", sales_week="3k", sales_1y="1~2~6", conversion_rate="0.5")),
]
RANGES = ["sales_30d", "sales_week", "sales_1y", "revenue", "revenue_30d", "revenue_1y", "sales_yesterday", "sales_90d",
          "sales_same_period", "influencers_week", "influencers_linked"]
RATES = ["conversion_rate", "conversion_rate_30d"]

LOWER_BOUNDS = {(1, "sales_30d"): 75000.0, (1, "sales_week"): 5000.0, (1, "revenue"): 1.0, (1, "influencers_week"): 3.0, (3, "sales_30d"): 10.0}
LENIENT = {
    (1, "sales_30d"): (75000.0, 100000.0, 87500.0), (1, "sales_week"): (5000.0,) * 3, (1, "revenue"): (1.0, 20000.0, 10000.5),
    (3, "sales_30d"): (5.0, 10.0, 7.5), (3, "sales_week"): (3000.0,) * 3, (3, "sales_1y"): (1.0, 6.0, 3.0)}
LENIENT_RATES = {(1, "conversion_rate"): (0.1, 0.15, 0.125), (1, "conversion_rate_30d"): (0.08, 0.09, 0.085), (3, "conversion_rate"): (0.005,) * 3}
#: The two amounts as the range columns of the lenient cleaner read them, which stop at a full-width comma.
LENIENT_AMOUNTS = {(1, "live_revenue"): (1.0,) * 3, (1, "card_revenue"): (500.0,) * 3}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("ranking"))
    rows = [(path, key, *(values.get(f) for f in FIELDS)) for path, key, values in ROWS]
    spark.createDataFrame(rows, ", ".join(["source_file string", "record_id long", *(f"{f} string" for f in FIELDS)])) \
        .write.parquet(f"{base}/ranking_rows.parquet")
    return base


def by_key(df):
    """The rows as dicts by record_id, doubles rounded."""
    return {r.record_id: {c: round(v, 9) if isinstance(v, float) else v for c, v in r.asDict().items()} for r in df.collect()}


def test_lower_bounds_and_rates(spark, folder):
    bounds = by_key(ranking.range_lower_bound_rows(spark, folder))
    assert bounds == {key: {"record_id": key, **{f"{f}_filter": LOWER_BOUNDS.get((key, f)) for f in RANGES}} for key in (1, 2, 3)}
    rates = by_key(ranking.rate_lower_bound_rows(spark, folder))
    assert [tuple(rates[key].values()) for key in (1, 2, 3)] == [(1, 0.1, None), (2, None, None), (3, 0.005, None)]


def test_strict_cleaning_keeps_raw_values_and_adds_helpers(spark, folder):
    cleaned = ranking.clean_strict_rows(spark, folder)
    assert cleaned.columns == ["record_id", *FIELDS, *(f"{f}_filter" for f in ["commission_rate", *RANGES, "live_revenue", "card_revenue", *RATES])]
    rows = by_key(cleaned)
    assert all(rows[key][f] == values.get(f) for _, key, values in ROWS for f in FIELDS)
    assert {f: v for f, v in rows[1].items() if f.endswith("_filter") and v is not None} == {
        "commission_rate_filter": 0.2, "sales_30d_filter": 75000.0, "sales_week_filter": 5000.0, "revenue_filter": 1.0,
        "influencers_week_filter": 3.0, "live_revenue_filter": 1234.5, "card_revenue_filter": 500.0, "conversion_rate_filter": 0.1}
    assert not [f for f, v in rows[2].items() if f.endswith("_filter") and v is not None]


def lenient_columns(key):
    """The expanded columns of one row."""
    found = LENIENT | LENIENT_RATES | LENIENT_AMOUNTS
    fields = [f for f in FIELDS if f.startswith(("sales", "revenue", "live", "card", "conversion"))]
    return {f"{f}_{part}": value for f in fields for part, value in zip(("min", "max", "avg"), found.get((key, f), (None,) * 3))}


def test_expanded_ranges(spark, folder):
    assert by_key(ranking.expand_range_rows(spark, folder)) == {key: {"record_id": key, **lenient_columns(key)} for key in (1, 2, 3)}


def test_lenient_cleaning(spark, folder):
    texts = ["product", "product_link", "category_path", "shop", "brand", "rank_label"]
    expected = {key: {"record_id": key, **{f: values.get(f) for f in texts}, "commission_rate": 0.2 if key == 1 else None,
                      **lenient_columns(key), "live_revenue": None, "card_revenue": 500.0 if key == 1 else None} for _, key, values in ROWS}
    cleaned = ranking.clean_lenient_rows(spark, folder)
    assert by_key(cleaned) == expected and cleaned.columns == list(expected[1])
    union = ranking.union_cleaned_rows(spark, folder)
    assert union.columns == cleaned.columns[1:] and sorted(r.product for r in union.collect()) == sorted(["杯子", "盘子", "碗"])


def test_reports(spark, folder):
    # Filled cells of the strictly cleaned table, the record number and the helpers included.
    filled = {"record_id": 3, "product": 3, "shop": 1, "commission_rate": 2, "sales_30d": 2, "sales_week": 3, "sales_1y": 1, "revenue": 1,
              "influencers_week": 1, "live_revenue": 1, "card_revenue": 1, "conversion_rate": 2, "conversion_rate_30d": 1,
              "commission_rate_filter": 1, "sales_30d_filter": 2, "sales_week_filter": 1, "revenue_filter": 1, "influencers_week_filter": 1,
              "live_revenue_filter": 1, "card_revenue_filter": 1, "conversion_rate_filter": 2}
    report = ranking.quality_report_rows(spark, folder).collect()
    assert len(report) == 39 and {(r.total_rows, r.total_columns) for r in report} == {(3, 39)}
    assert {r.column_name: 3 - r.null_count for r in report if r.null_count < 3} == filled
    assert {r.data_type for r in report if r.column_name.endswith("_filter")} == {"double"}
    nulls = {r.column_name: (r.null_count, r.null_share) for r in ranking.null_distribution_rows(spark, folder).collect()}
    assert nulls == {r.column_name: (r.null_count, r.null_count / 3) for r in report if r.null_count}
    assert {tuple(r) for r in ranking.type_distribution_rows(spark, folder).collect()} == {("bigint", 1), ("string", 22), ("double", 16)}


def test_summary(spark, folder):
    cells = [v for row in by_key(ranking.clean_lenient_rows(spark, folder)).values() for v in row.values()]
    (summary,) = ranking.quality_summary_rows(spark, folder).collect()
    # 13 expanded fields; the record number, the commission and two amounts are numbers besides.
    assert tuple(summary) == (3, 49, cells.count(None), 13 * 3 + 4, 13)


def test_rows_where_the_rules_differ(spark, folder):
    differ = {(r.record_id, r.field): (r.strict_min, r.lenient_min) for r in ranking.strict_lenient_diff_rows(spark, folder).collect()}
    assert differ == {(3, "sales_30d"): (10.0, 5.0), (3, "sales_week"): (None, 3000.0), (3, "sales_1y"): (None, 1.0)}
    sold = ranking.helper_filter_rows(spark, folder, min_weekly=5000, min_commission=0.2).collect()
    assert [tuple(r) for r in sold] == [(1, "杯子", "甲", 5000.0, 0.2)]
