"""salesmart: retail sales analytics on Apache Spark.

The library turns a sales star schema (a sale-line fact, product, customer,
seller, store and calendar dimensions, a holiday list and stock snapshots)
into the marts, KPIs, customer and product analyses, business measures,
forecasts, clusters and anomaly scores a retail BI team reports on.

Every analysis is a function from DataFrames to a lazy DataFrame, so
Catalyst plans the whole query and the caller decides the action.
``salesmart.catalog`` wraps each analysis as ``(spark, base_dir)`` for
running over a folder of Parquet tables.
"""

__version__ = "0.1.0"
