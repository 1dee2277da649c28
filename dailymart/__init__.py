"""dailymart: an incremental sales warehouse built on Spark DataFrames.

Daily increments of orders, customer activity, market research and prices are
deduplicated, conformed and gated, staged into day-partitioned Parquet tables,
and folded into a star schema (calendar, city, item and customer dimensions and a
refund-aware sales fact). Reports such as weekly customer retention are plain
DataFrame functions over the staged lines.

Layout:
  sources/    reading and writing tables, CSV increments and JDBC targets
  functions/  column expressions shared by every operator
  operators/  DataFrame -> DataFrame building blocks (dedup, gates, dimensions ...)
  plans/      jobs that wire operators to tables, and the warehouse load plans
  streaming/  Structured Streaming variants of the loads and reports
"""

__version__ = "0.1.0"
