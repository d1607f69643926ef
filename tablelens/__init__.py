"""tablelens: explore, profile and check tables at scale with Spark.

Load CSV, workbook and Parquet data; filter, sort, derive, aggregate,
correlate, find outliers, report data quality and compute chart data,
all as lazy Spark DataFrame operations.
"""

__version__ = "0.1.0"
