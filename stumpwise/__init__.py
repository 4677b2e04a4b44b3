"""Cricket analytics on Spark.

Loads exported innings records, match results, team tables and crawled web
pages; computes yearly batting and bowling trends, per-player ridge forecasts,
match-winner models and page extractions as DataFrame jobs. Every job takes the
caller's ``SparkSession`` and paths; the library changes no session setting.
"""

__version__ = "0.1.0"
