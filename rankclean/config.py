"""Fixed vocabularies and field lists of e-commerce ranking exports.

Every list here is a value the cleaning rules depend on; the order of each list
matters wherever it is documented (priorities, output column order).
"""

from __future__ import annotations

# Header keywords: a row whose distinct cells hit enough of these is a table header.
HEADER_KEYWORDS = [
    "商品", "销量", "销售额", "佣金", "转化率", "链接", "分类",
    "商品标题", "商品链接", "商品价格", "店铺", "品牌", "类目",
    "佣金比例", "直播销售额", "商品卡销售额", "近30天销量",
    "周销量", "近1年销量", "30天转化率", "上架时间", "达人昵称",
]

# Core header cells: two of them in a row of three or more cells make a header.
CORE_HEADER_CELLS = ["排名", "商品", "佣金比例"]

# Header-detection thresholds.
MIN_FILL_RATIO = 0.4          # distinct non-blank cells / sheet width must exceed this
RELAXED_MIN_CELLS = 3         # relaxed test: one keyword and this many distinct cells
WHOLE_SHEET_MIN_CELLS = 3     # whole-sheet fallback header: this many non-blank cells
TITLE_LOOKBACK_ROWS = 3       # rows above a header searched for a table title

# Substrings that make a line above a header a table title.
TITLE_MARKERS = ["榜", "库", "SKU", "抖音", "直播"]

# Substrings that make a line a section title in the comma-separated fallback.
FALLBACK_TITLE_MARKERS = ["商品", "销量", "榜", "库", "SKU"]
FALLBACK_MAX_TITLE_COMMAS = 3
FALLBACK_NAME_LENGTH = 20

# Known report names, in main-table priority order.
KNOWN_TABLE_NAMES = ["抖音销量榜", "SKU商品库", "直播销量榜", "商品卡销量榜"]
# Name substrings that make a table a main-table candidate after the known names.
MAIN_TABLE_MARKERS = ["销量", "商品", "榜", "库"]

# Canonical report names searched in a title, in this order.
CANONICAL_TABLE_NAMES = ["SKU商品库", "抖音销量榜", "直播销量榜", "商品卡销量榜"]
CANONICAL_PREFIXES = ["抖音", "直播", "商品卡"]
CANONICAL_NAME_LENGTH = 20
UNKNOWN_TABLE_NAME = "未知表格"

# Delimiter candidates in tie-break order, and how many leading lines vote.
DELIMITERS = ["\t", ",", ";", "|"]
DELIMITER_SAMPLE_LINES = 10

# The column whose value identifies a product.
LINK_FIELD = "商品链接"

# Strict cleaner fields, by export header, in helper-column order.
COMMISSION_FIELD = "佣金比例"
RANGE_FIELDS = [
    "近30天销量", "周销量", "近1年销量", "销售额", "近30天销售额", "近1年销售额",
    "昨日销量", "近90天销量", "同期销量", "周带货达人", "关联达人",
]
AMOUNT_FIELDS = ["直播销售额", "商品卡销售额"]
RATE_FIELDS = ["转化率", "30天转化率"]
HELPER_SUFFIX = "_filter"

# Lenient cleaner: descriptive columns kept in this order, and the header pattern
# that selects the columns expanded into min/max/avg.
LENIENT_TEXT_FIELDS = ["商品", "商品链接", "商品分类", "小店", "品牌", "排名"]
LENIENT_RANGE_PATTERN = "销量|销售额|转化率"
LENIENT_RATE_MARKER = "转化率"

# Header-first ranking rows: column name -> the export header it carries.
RANKING_HEADERS = {
    "rank_label": "排名",
    "product": "商品",
    "product_link": "商品链接",
    "category_path": "商品分类",
    "shop": "小店",
    "brand": "品牌",
    "commission_rate": "佣金比例",
    "sales_30d": "近30天销量",
    "sales_week": "周销量",
    "sales_1y": "近1年销量",
    "revenue": "销售额",
    "revenue_30d": "近30天销售额",
    "revenue_1y": "近1年销售额",
    "sales_yesterday": "昨日销量",
    "sales_90d": "近90天销量",
    "sales_same_period": "同期销量",
    "influencers_week": "周带货达人",
    "influencers_linked": "关联达人",
    "live_revenue": "直播销售额",
    "card_revenue": "商品卡销售额",
    "conversion_rate": "转化率",
    "conversion_rate_30d": "30天转化率",
}

# Column that names the source export of a header-first ranking row.
SOURCE_COLUMN = "source_file"
# Column added by the multi-file union of cleaned tables.
UNION_SOURCE_COLUMN = "文件来源"

# File kinds by suffix.
WORKBOOK_SUFFIXES = [".xlsx", ".xls"]
LEGACY_WORKBOOK_SUFFIX = ".xls"

# Charsets tried, in order, on the whole content of an uploaded file, unless the caller names others.
UPLOAD_CHARSETS = ["utf-8", "gb18030", "utf-16"]
LOSSY_CHARSET = "utf-8-lossy"

# Manifest error codes.
ERROR_UNSUPPORTED = "unsupported_format"
ERROR_UNREADABLE = "unreadable"
ERROR_NO_TABLE = "no_table"

# Types counted as numeric in summaries.
NUMERIC_TYPES = ["double", "float", "bigint", "int"]
