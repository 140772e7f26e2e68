"""rankclean: distributed cleaning of e-commerce ranking exports on Apache Spark.

Export files (CSV/TXT in any of several charsets and delimiters, or XLSX
workbooks) hold stacked tables. The package recovers those tables, parses fuzzy
numbers such as ``7.5w~10w`` and ``20%``, renames fields, reports on quality
and writes Parquet, CSV or JSON — across all files in one Spark job.
"""

__version__ = "0.1.0"
