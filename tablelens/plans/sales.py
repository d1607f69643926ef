"""Jobs over the sales table (`purchases`), the largest table users analyse.

Sales rows carry dirty exports: dates as text in several layouts, amounts
with NaN and NULL, region spellings that differ in case and spacing, and
a customer holding a tenth of all rows. Each job states how it treats
them. Beside each job, a DuckDB query over the same tables states what it
returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.dates import parse_text_date, trim_all
from tablelens.functions.missing import not_missing, present_double
from tablelens.operators import charts, derive, outliers, quality, rows
from tablelens.operators.quantiles import approx_quantiles, exact_quantiles
from tablelens.sources.sinks import export_csv, load_export, write_table
from tablelens.sources.tables import read_table
from tablelens.workspace import fresh_folder

SALES = "purchases"


def sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table as stored."""
    return read_table(spark, folder, SALES)


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales outside the West region with an amount of at least 100."""
    df = sales(spark, folder)
    return rows.filter_rows(df, [rows.Comparison("region", "!=", "West"), rows.Comparison("amount", ">=", 100)])


FILTER_ROWS_SQL = """
SELECT * FROM purchases
WHERE (region IS NULL OR region <> 'West') AND amount >= 100 AND NOT isnan(amount)
"""


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Sales with an order date, amount, quantity and region all present."""
    return rows.complete_cases(sales(spark, folder), ["order_date", "amount", "quantity", "region"])


COMPLETE_CASES_SQL = """
SELECT * FROM purchases
WHERE order_date IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND quantity IS NOT NULL AND region IS NOT NULL
"""


def coerced_filter_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Sales with quantity (read as a number) of at least 3, largest quantity and amount first."""
    df = rows.coerce_and_filter(sales(spark, folder), "quantity", ">=", 3)
    keys = rows.sort_rows(df, ["quantity", "amount"], "desc", tie_breakers=["order_id"])
    return rows.number_rows(df, keys, "sort_position")


COERCED_FILTER_SORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY q DESC, (CASE WHEN isnan(amount) THEN NULL ELSE amount END) DESC NULLS LAST, order_id) AS BIGINT) AS sort_position,
       order_id, order_date, customer_id, product_id, amount, q AS quantity, region, loaded_at
FROM (SELECT *, CAST(quantity AS DOUBLE) AS q FROM purchases WHERE quantity IS NOT NULL AND quantity >= 3)
"""


def sort_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """All sales by region and amount, both descending, missing last; the sorted table is written."""
    df = sales(spark, folder)
    keys = rows.sort_rows(df, ["region", "amount"], "desc", tie_breakers=["order_id", "loaded_at"])
    numbered = rows.number_rows(df, keys, "sort_position")
    target = output or fresh_folder(spark, "sorted-sales")
    write_table(numbered, target)
    return spark.read.parquet(target)


SORT_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY region DESC NULLS LAST, (CASE WHEN isnan(amount) THEN NULL ELSE amount END) DESC NULLS LAST, order_id, loaded_at) AS BIGINT) AS sort_position, *
FROM purchases
"""


def top_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest sales by amount."""
    df = sales(spark, folder)
    return rows.top_rows(df, rows.sort_rows(df, ["amount"], "desc", tie_breakers=["order_id"]), 5, "sort_position")


TOP_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY (CASE WHEN isnan(amount) THEN NULL ELSE amount END) DESC NULLS LAST, order_id) AS INTEGER) AS sort_position, *
FROM purchases
ORDER BY sort_position LIMIT 5
"""


def derive_flags(spark: SparkSession, folder: str) -> DataFrame:
    """True/false flags from comparisons, a set test and their combinations (unknown stays unknown)."""
    df = sales(spark, folder)
    amount = present_double(df, "amount")
    big = amount > 1000
    core = F.col("region").isin("West", "East")
    mid = F.col("quantity").between(2, 5)
    return df.select(
        "order_id",
        "amount",
        "quantity",
        "region",
        big.alias("big_order"),
        core.alias("core_region"),
        mid.alias("mid_quantity"),
        (big & core).alias("big_core"),
        (~core).alias("not_core"),
        (big | mid).alias("big_or_mid"),
    )


DERIVE_FLAGS_SQL = """
SELECT order_id, amount, quantity, region, big AS big_order, core AS core_region, mid AS mid_quantity,
       big AND core AS big_core, NOT core AS not_core, big OR mid AS big_or_mid
FROM (
    SELECT *, (CASE WHEN isnan(amount) THEN NULL ELSE amount END) > 1000 AS big, region IN ('West', 'East') AS core,
           quantity BETWEEN 2 AND 5 AS mid
    FROM purchases
)
"""


def derive_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Unit price, floored hundreds, remainder and logarithm of each sale's amount."""
    df = sales(spark, folder)
    amount = present_double(df, "amount")
    hundreds = derive.floor_divide(amount, F.lit(100.0))
    return df.select(
        "order_id",
        "amount",
        "quantity",
        F.when(amount.isNotNull(), derive.safe_divide(amount, F.col("quantity").cast("double"))).alias("unit_price"),
        hundreds.cast("bigint").alias("amount_floor100"),
        (amount - F.lit(100.0) * hundreds).alias("amount_mod100"),
        derive.natural_log(amount).alias("log_amount"),
    )


DERIVE_ARITHMETIC_SQL = """
SELECT order_id, amount, quantity,
       CASE WHEN quantity IS NULL OR quantity = 0 THEN NULL ELSE a / quantity END AS unit_price,
       CAST(floor(a / 100) AS BIGINT) AS amount_floor100,
       a - 100 * floor(a / 100) AS amount_mod100,
       CASE WHEN a > 0 THEN ln(a) END AS log_amount
FROM (SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM purchases)
"""

# Derivations in order: each sees the columns the earlier ones made or replaced.
SAVED_DERIVATIONS = [
    "amount * quantity AS net",
    "amount / 1000 AS amount",
    "try_divide(amount, net) AS ratio",
]


def derive_and_save_csv(spark: SparkSession, folder: str, output: str | None = None, replace: bool = False) -> DataFrame:
    """Add net and ratio, rescale amount, write the result as CSV and read it back; an earlier one is replaced only if told to."""
    derived = derive.derive(sales(spark, folder), SAVED_DERIVATIONS)
    target = output or fresh_folder(spark, "derived-sales-csv")
    export_csv(derived, target, replace)
    return load_export(spark, target, missing_tokens=False)


DERIVE_AND_SAVE_CSV_SQL = """
SELECT order_id, order_date, customer_id, product_id, amount / 1000 AS amount, quantity, region, loaded_at,
       amount * quantity AS net,
       CASE WHEN amount * quantity = 0 THEN NULL ELSE (amount / 1000) / (amount * quantity) END AS ratio
FROM purchases
"""


def monthly_amount_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase counts and amounts per calendar month and cleaned region."""
    df = sales(spark, folder)
    month = F.trunc(parse_text_date(F.col("order_date")), "month")
    region = F.lower(trim_all(F.col("region")))
    amount = present_double(df, "amount")
    keyed = df.select(month.alias("month"), region.alias("region"), amount.alias("amount"))
    keyed = keyed.where(F.col("month").isNotNull() & F.col("region").isNotNull())
    return keyed.groupBy("month", "region").agg(
        F.count("*").alias("purchases"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum"),
        F.avg("amount").alias("amount_mean"),
    )


MONTHLY_AMOUNT_BY_REGION_SQL = """
WITH d AS (
    SELECT CAST(coalesce(
               CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d') END,
               CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END,
               CASE WHEN regexp_full_match(order_date, '[0-9]{8}') THEN try_strptime(order_date, '%Y%m%d') END) AS DATE) AS day,
           lower(regexp_replace(region, '^\\s+|\\s+$', '', 'g')) AS region,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM purchases
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, region, CAST(count(*) AS BIGINT) AS purchases,
       coalesce(sum(amount), 0) AS amount_sum, avg(amount) AS amount_mean
FROM d WHERE day IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2
"""


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the largest total purchase amount."""
    df = sales(spark, folder)
    totals = df.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.coalesce(F.sum(present_double(df, "amount")), F.lit(0.0)).alias("total_amount"),
        F.count("*").alias("purchases"),
    )
    ranked = rows.top_rows(totals, [F.col("total_amount").desc(), F.col("customer_id").asc()], 10, "rank")
    return ranked.select("rank", "customer_id", "total_amount", "purchases")


TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id) AS INTEGER) AS rank, customer_id, total_amount, purchases
FROM (
    SELECT customer_id, coalesce(sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END), 0) AS total_amount,
           CAST(count(*) AS BIGINT) AS purchases
    FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
)
ORDER BY rank LIMIT 10
"""


def bar_group_means(spark: SparkSession, folder: str) -> DataFrame:
    """Bar chart data: mean amount per region as stored."""
    return charts.category_means(sales(spark, folder), "amount", "region", "mean_amount")


BAR_GROUP_MEANS_SQL = """
SELECT region, avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS mean_amount
FROM purchases WHERE region IS NOT NULL GROUP BY region
"""


def pie_group_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Pie chart data: amount per region and its share of the total."""
    return charts.group_shares(sales(spark, folder), "amount", "region", "total_amount")


PIE_GROUP_SHARES_SQL = """
WITH t AS (
    SELECT region, coalesce(sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END), 0) AS total_amount
    FROM purchases WHERE region IS NOT NULL GROUP BY region
)
SELECT region, total_amount, 100.0 * total_amount / (SELECT sum(total_amount) FROM t) AS share_pct FROM t
"""


def histogram_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bins of amount."""
    return charts.histogram(sales(spark, folder), "amount", 10)


HISTOGRAM_BINS_SQL = """
WITH v AS (SELECT amount AS v FROM purchases WHERE amount IS NOT NULL AND NOT isnan(amount)),
s AS (
    SELECT CASE WHEN max(v) = min(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN max(v) = min(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v HAVING count(*) > 0
),
b AS (SELECT CAST(i + 1 AS INTEGER) AS bin, lo + i * ((hi - lo) / 10) AS lower, lo + (i + 1) * ((hi - lo) / 10) AS upper FROM s, range(10) r(i))
SELECT bin, lower, upper,
       CAST((SELECT count(*) FROM v WHERE v.v >= b.lower AND (v.v < b.upper OR (b.bin = 10 AND v.v >= b.upper))) AS BIGINT) AS count
FROM b
"""


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box plot statistics of amount."""
    return charts.box_stats(sales(spark, folder), "amount")


BOX_STATS_SQL = """
WITH v AS (SELECT amount AS v FROM purchases WHERE amount IS NOT NULL AND NOT isnan(amount)),
q AS (SELECT count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v HAVING count(*) > 0)
SELECT CAST(n AS BIGINT) AS n, q1, median, q3,
       (SELECT min(v) FROM v WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max(v) FROM v WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST((SELECT count(*) FROM v WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM q
"""


def box_stats_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Box plot statistics of amount per region."""
    return charts.box_stats(sales(spark, folder), "amount", "region")


BOX_STATS_BY_GROUP_SQL = """
WITH v AS (SELECT region, amount AS v FROM purchases WHERE region IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)),
q AS (
    SELECT region, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM v GROUP BY region
)
SELECT q.region, CAST(n AS BIGINT) AS n, q1, median, q3,
       min(CASE WHEN v.v >= q1 - 1.5 * (q3 - q1) THEN v.v END) AS lower_whisker,
       max(CASE WHEN v.v <= q3 + 1.5 * (q3 - q1) THEN v.v END) AS upper_whisker,
       CAST(count(CASE WHEN v.v < q1 - 1.5 * (q3 - q1) OR v.v > q3 + 1.5 * (q3 - q1) THEN 1 END) AS BIGINT) AS outliers
FROM q JOIN v ON q.region = v.region
GROUP BY q.region, n, q1, median, q3
"""


def line_series(spark: SparkSession, folder: str) -> DataFrame:
    """Line chart points: amount against the order date read from text, in date order."""
    return charts.line_points(sales(spark, folder), "order_date", "amount", tie_breaker="order_id")


LINE_SERIES_SQL = """
WITH d AS (
    SELECT order_id, CAST(coalesce(
               CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d') END,
               CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END,
               CASE WHEN regexp_full_match(order_date, '[0-9]{8}') THEN try_strptime(order_date, '%Y%m%d') END) AS DATE) AS x,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS y
    FROM purchases
)
SELECT CAST(row_number() OVER (ORDER BY x, order_id) AS BIGINT) AS point, order_id, x, y FROM d WHERE x IS NOT NULL AND y IS NOT NULL
"""


def outliers_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose amount lies outside the interquartile fences (threshold 1.5)."""
    return outliers.iqr_outliers(sales(spark, folder), "amount", 1.5)


OUTLIERS_IQR_SQL = """
WITH q AS (
    SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
    FROM purchases WHERE amount IS NOT NULL AND NOT isnan(amount)
)
SELECT p.* FROM purchases p, q
WHERE NOT isnan(p.amount) AND (p.amount < q1 - 1.5 * (q3 - q1) OR p.amount > q3 + 1.5 * (q3 - q1))
"""


def outliers_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Sales outside the interquartile fences of their own region."""
    df = sales(spark, folder)
    found = outliers.iqr_outliers(df, "amount", 1.5, group="region", keep_stats=("lower_bound", "upper_bound"))
    return found.withColumnRenamed("lower_bound", "lower_fence").withColumnRenamed("upper_bound", "upper_fence")


OUTLIERS_BY_GROUP_SQL = """
WITH q AS (
    SELECT region, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
    FROM purchases WHERE region IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) GROUP BY region
)
SELECT p.*, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM purchases p JOIN q ON p.region = q.region
WHERE NOT isnan(p.amount) AND (p.amount < q1 - 1.5 * (q3 - q1) OR p.amount > q3 + 1.5 * (q3 - q1))
"""


def outlier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fences, statistics and outlier counts of amount by both methods."""
    return outliers.outlier_summary(sales(spark, folder), "amount", 1.5, 3.0)


OUTLIER_SUMMARY_SQL = """
WITH v AS (SELECT amount AS v FROM purchases WHERE amount IS NOT NULL AND NOT isnan(amount)),
s AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, avg(v) AS m, stddev_samp(v) AS sd FROM v)
SELECT 'iqr' AS method, 1.5 AS threshold, q1, q3, q3 - q1 AS iqr, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std,
       q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
       CAST((SELECT count(*) FROM v WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outlier_count
FROM s
UNION ALL
SELECT 'zscore', 3.0, NULL, NULL, NULL, m, sd, m - 3 * sd, m + 3 * sd,
       CAST((SELECT count(*) FROM v WHERE sd > 0 AND abs((v - m) / sd) > 3) AS BIGINT)
FROM s
"""


def approx_quartiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Quartile estimates of amount with rank error at most n / accuracy (0.0001 n by default)."""
    df = sales(spark, folder)
    values = df.where(not_missing(df, "amount")).select(present_double(df, "amount").alias("v"))
    probs = [0.25, 0.5, 0.75]
    q = approx_quantiles(values, "v", probs, accuracy=accuracy)
    return q.select(F.inline(F.array(*[F.struct(F.lit(p).alias("p"), F.col(f"q{i}").alias("value")) for i, p in enumerate(probs)])))


def approx_outliers_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Interquartile outliers of amount from estimated quartiles, with the quartiles used."""
    return outliers.iqr_outliers(sales(spark, folder), "amount", 1.5, exact=False, keep_stats=("q1", "q3"))


EXACT_FRACTIONS = [0.01, 0.25, 0.5, 0.75, 0.99]


def exact_quantiles_iterative(spark: SparkSession, folder: str) -> DataFrame:
    """Exact percentiles of amount found by bracketing and counting, never by holding all values."""
    df = sales(spark, folder)
    values = df.where(not_missing(df, "amount")).select(present_double(df, "amount").alias("v"))
    q = exact_quantiles(values, "v", EXACT_FRACTIONS, always_bracket=True)
    return q.select(F.inline(F.array(*[F.struct(F.lit(p).alias("p"), F.col(f"q{i}").alias("value")) for i, p in enumerate(EXACT_FRACTIONS)])))


EXACT_QUANTILES_ITERATIVE_SQL = """
WITH v AS (SELECT amount AS v FROM purchases WHERE amount IS NOT NULL AND NOT isnan(amount))
SELECT 0.01 AS p, quantile_cont(v, 0.01) AS value FROM v
UNION ALL SELECT 0.25, quantile_cont(v, 0.25) FROM v
UNION ALL SELECT 0.5, quantile_cont(v, 0.5) FROM v
UNION ALL SELECT 0.75, quantile_cont(v, 0.75) FROM v
UNION ALL SELECT 0.99, quantile_cont(v, 0.99) FROM v
"""


def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Missing count and percentage of every sales column."""
    return quality.missing_values(sales(spark, folder))


MISSING_VALUES_SQL = """
WITH t AS (SELECT count(*) AS n,
    count(*) FILTER (WHERE order_id IS NULL) AS m1, count(*) FILTER (WHERE order_date IS NULL) AS m2,
    count(*) FILTER (WHERE customer_id IS NULL) AS m3, count(*) FILTER (WHERE product_id IS NULL) AS m4,
    count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS m5, count(*) FILTER (WHERE quantity IS NULL) AS m6,
    count(*) FILTER (WHERE region IS NULL) AS m7, count(*) FILTER (WHERE loaded_at IS NULL) AS m8
    FROM purchases)
SELECT column_name, CAST(m AS BIGINT) AS missing_count, CASE WHEN n = 0 THEN NULL ELSE 100.0 * m / n END AS missing_pct
FROM (
    SELECT 'order_id' AS column_name, m1 AS m, n FROM t UNION ALL SELECT 'order_date', m2, n FROM t
    UNION ALL SELECT 'customer_id', m3, n FROM t UNION ALL SELECT 'product_id', m4, n FROM t
    UNION ALL SELECT 'amount', m5, n FROM t UNION ALL SELECT 'quantity', m6, n FROM t
    UNION ALL SELECT 'region', m7, n FROM t UNION ALL SELECT 'loaded_at', m8, n FROM t
)
"""


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of the sales table."""
    return quality.duplicate_rows(sales(spark, folder))


DUPLICATE_ROWS_SQL = """
SELECT CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows
FROM (
    SELECT count(*) AS c FROM purchases
    GROUP BY order_id, order_date, customer_id, product_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END, quantity, region, loaded_at
)
"""


def cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct present values of every sales column."""
    return quality.cardinality(sales(spark, folder))


CARDINALITY_SQL = """
SELECT 'order_id' AS column_name, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_count FROM purchases
UNION ALL SELECT 'order_date', count(DISTINCT order_date) FROM purchases
UNION ALL SELECT 'customer_id', count(DISTINCT customer_id) FROM purchases
UNION ALL SELECT 'product_id', count(DISTINCT product_id) FROM purchases
UNION ALL SELECT 'amount', count(DISTINCT CASE WHEN isnan(amount) THEN NULL ELSE amount END) FROM purchases
UNION ALL SELECT 'quantity', count(DISTINCT quantity) FROM purchases
UNION ALL SELECT 'region', count(DISTINCT region) FROM purchases
UNION ALL SELECT 'loaded_at', count(DISTINCT loaded_at) FROM purchases
"""


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct-count estimates of every sales column.

    HyperLogLog with 2% relative standard error, so the 10% bound holds at
    five standard errors, in fixed memory per column however large the table.
    """
    return quality.approx_cardinality(sales(spark, folder), 0.02)


def quality_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, constant and low-cardinality issues of the sales columns."""
    return quality.quality_issues(sales(spark, folder))


def quality_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table-level quality report of the sales table."""
    return quality.quality_report_table(sales(spark, folder))


def quality_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The per-column quality report of the sales table."""
    return quality.quality_report_columns(sales(spark, folder))


def data_size(spark: SparkSession, folder: str) -> DataFrame:
    """Logical size of the present values of each sales column."""
    return quality.data_size(sales(spark, folder))


DATA_SIZE_SQL = """
SELECT 'order_id' AS column_name, 'bigint' AS data_type, CAST(8 * count(order_id) AS BIGINT) AS bytes FROM purchases
UNION ALL SELECT 'order_date', 'string', coalesce(sum(octet_length(encode(order_date))), 0) FROM purchases
UNION ALL SELECT 'customer_id', 'string', coalesce(sum(octet_length(encode(customer_id))), 0) FROM purchases
UNION ALL SELECT 'product_id', 'string', coalesce(sum(octet_length(encode(product_id))), 0) FROM purchases
UNION ALL SELECT 'amount', 'double', 8 * count(CASE WHEN isnan(amount) THEN NULL ELSE amount END) FROM purchases
UNION ALL SELECT 'quantity', 'bigint', 8 * count(quantity) FROM purchases
UNION ALL SELECT 'region', 'string', coalesce(sum(octet_length(encode(region))), 0) FROM purchases
UNION ALL SELECT 'loaded_at', 'timestamp_ntz', 8 * count(loaded_at) FROM purchases
"""


def show_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The sales columns with position and type."""
    return quality.column_listing(sales(spark, folder))


SHOW_COLUMNS_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'purchases'
"""


# Per-column facts of the sales table shared by the three quality-report queries below.
SALES_COLUMN_FACTS = """
WITH n AS (SELECT count(*) AS rows FROM purchases),
cols AS (
    SELECT 1 AS position, 'order_id' AS column_name, 'bigint' AS data_type, true AS numeric,
           count(*) FILTER (WHERE order_id IS NULL) AS missing, count(DISTINCT order_id) AS d FROM purchases
    UNION ALL SELECT 2, 'order_date', 'string', false, count(*) FILTER (WHERE order_date IS NULL), count(DISTINCT order_date) FROM purchases
    UNION ALL SELECT 3, 'customer_id', 'string', false, count(*) FILTER (WHERE customer_id IS NULL), count(DISTINCT customer_id) FROM purchases
    UNION ALL SELECT 4, 'product_id', 'string', false, count(*) FILTER (WHERE product_id IS NULL), count(DISTINCT product_id) FROM purchases
    UNION ALL SELECT 5, 'amount', 'double', true, count(*) FILTER (WHERE amount IS NULL OR isnan(amount)),
           count(DISTINCT CASE WHEN isnan(amount) THEN NULL ELSE amount END) FROM purchases
    UNION ALL SELECT 6, 'quantity', 'bigint', true, count(*) FILTER (WHERE quantity IS NULL), count(DISTINCT quantity) FROM purchases
    UNION ALL SELECT 7, 'region', 'string', false, count(*) FILTER (WHERE region IS NULL), count(DISTINCT region) FROM purchases
    UNION ALL SELECT 8, 'loaded_at', 'timestamp_ntz', false, count(*) FILTER (WHERE loaded_at IS NULL), count(DISTINCT loaded_at) FROM purchases
),
issues AS (
    SELECT column_name, data_type, 'missing' AS issue FROM cols WHERE missing > 0
    UNION ALL SELECT column_name, data_type, 'constant' FROM cols WHERE numeric AND d = 1
    UNION ALL SELECT column_name, data_type, 'low_cardinality' FROM cols, n WHERE numeric AND d <> 1 AND d < 5 AND d < rows / 2.0
)
"""

QUALITY_ISSUES_SQL = SALES_COLUMN_FACTS + "SELECT column_name, data_type, issue FROM issues"

QUALITY_REPORT_TABLE_SQL = SALES_COLUMN_FACTS + """,
dup AS (
    SELECT count(*) AS c FROM purchases
    GROUP BY order_id, order_date, customer_id, product_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END, quantity, region, loaded_at
)
SELECT CAST((SELECT rows FROM n) AS BIGINT) AS rows, CAST(8 AS INTEGER) AS columns,
       CAST((SELECT sum(c) - count(*) FROM dup) AS BIGINT) AS duplicate_rows,
       CAST((SELECT sum(missing) FROM cols) AS BIGINT) AS missing_cells,
       CAST((SELECT count(DISTINCT column_name) FROM issues) AS INTEGER) AS columns_with_issues,
       100.0 - 50.0 * (SELECT count(DISTINCT column_name) FROM issues) / 8 AS quality_score
"""

QUALITY_REPORT_COLUMNS_SQL = SALES_COLUMN_FACTS + """,
long AS (
    SELECT 'order_id' AS column_name, order_id::DOUBLE AS v FROM purchases
    UNION ALL SELECT 'amount', CASE WHEN isnan(amount) THEN NULL ELSE amount END FROM purchases
    UNION ALL SELECT 'quantity', quantity::DOUBLE FROM purchases
),
prof AS (
    SELECT column_name, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_samp(v) AS std, min(v) AS min, max(v) AS max,
           CASE WHEN count(v) < 3 THEN NULL WHEN stddev_pop(v) = 0 THEN 0.0 ELSE skewness(v) END AS skewness,
           CASE WHEN count(v) < 4 THEN NULL WHEN stddev_pop(v) = 0 THEN 0.0 ELSE kurtosis(v) END AS kurtosis
    FROM long GROUP BY column_name
)
SELECT c.column_name, c.data_type, CAST(c.missing AS BIGINT) AS missing_count,
       CASE WHEN n.rows = 0 THEN NULL ELSE 100.0 * c.missing / n.rows END AS missing_pct,
       CAST(c.d AS BIGINT) AS distinct_count,
       coalesce((SELECT list_sort(list(i.issue)) FROM issues i WHERE i.column_name = c.column_name), []::VARCHAR[]) AS issues,
       p.mean, p.median, p.std, p.min, p.max, p.skewness, p.kurtosis
FROM cols c CROSS JOIN n LEFT JOIN prof p ON p.column_name = c.column_name
"""
