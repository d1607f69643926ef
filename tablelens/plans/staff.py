"""Jobs over the staff table (`employees`): the questions users ask of a people table.

Every job takes the Spark session and the folder holding the tables and
returns a lazy DataFrame. Beside each job, a DuckDB query over the same
tables states what it returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.dates import parse_text_date, trim_all
from tablelens.functions.missing import present_double
from tablelens.operators import aggregate as agg
from tablelens.operators import charts, outliers, quality
from tablelens.sources import sinks
from tablelens.sources.tables import read_table, read_table_head, stored_order
from tablelens.workspace import fresh_folder

STAFF = "employees"


AGE_BANDS = (20, 30, 40, 50, 65)


def staff(spark: SparkSession, folder: str) -> DataFrame:
    """The staff table as stored."""
    return read_table(spark, folder, STAFF)


def smoke_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The service's two standing checks: mean and max salary; employees per department."""
    emp = staff(spark, folder)
    stats = agg.aggregate(emp, "salary", ["mean", "max"])
    null_dept = F.lit(None).cast("string")
    salary = stats.select(
        F.inline(
            F.array(
                F.struct(F.lit("mean_salary").alias("metric"), null_dept.alias("department"), F.col("mean").cast("double").alias("value")),
                F.struct(F.lit("max_salary").alias("metric"), null_dept.alias("department"), F.col("max").cast("double").alias("value")),
            )
        )
    )
    per_department = agg.count_rows(emp, "department").select(
        F.lit("employees").alias("metric"), F.col("department"), F.col("rows").cast("double").alias("value")
    )
    return salary.unionByName(per_department)


SMOKE_SUITE_SQL = """
SELECT 'mean_salary' AS metric, CAST(NULL AS VARCHAR) AS department, avg((CASE WHEN isnan(salary) THEN NULL ELSE salary END)) AS value FROM employees
UNION ALL
SELECT 'max_salary', NULL, max((CASE WHEN isnan(salary) THEN NULL ELSE salary END)) FROM employees
UNION ALL
SELECT 'employees', department, CAST(count(*) AS DOUBLE) FROM employees WHERE department IS NOT NULL GROUP BY department
"""


def aggregate_column(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum, mean, min, max, deviation, median and distinct count of salary."""
    return agg.aggregate(staff(spark, folder), "salary")


AGGREGATE_COLUMN_SQL = """
SELECT CAST(count(v) AS BIGINT) AS count, CAST(coalesce(sum(v), 0) AS DOUBLE) AS sum, avg(v) AS mean, min(v) AS min,
       max(v) AS max, stddev_samp(v) AS std, quantile_cont(v, 0.5) AS median, CAST(count(DISTINCT v) AS BIGINT) AS nunique
FROM (SELECT (CASE WHEN isnan(salary) THEN NULL ELSE salary END) AS v FROM employees)
"""


def aggregate_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """The same salary statistics per department."""
    return agg.aggregate(staff(spark, folder), "salary", group_by="department")


AGGREGATE_BY_GROUP_SQL = """
SELECT department, CAST(count(v) AS BIGINT) AS count, CAST(coalesce(sum(v), 0) AS DOUBLE) AS sum, avg(v) AS mean,
       min(v) AS min, max(v) AS max, stddev_samp(v) AS std, quantile_cont(v, 0.5) AS median,
       CAST(count(DISTINCT v) AS BIGINT) AS nunique
FROM (SELECT department, (CASE WHEN isnan(salary) THEN NULL ELSE salary END) AS v FROM employees WHERE department IS NOT NULL)
GROUP BY department
"""


def count_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per department."""
    return agg.count_rows(staff(spark, folder), "department")


COUNT_BY_GROUP_SQL = """
SELECT department, CAST(count(*) AS BIGINT) AS rows FROM employees WHERE department IS NOT NULL GROUP BY department
"""


def summary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, max, min, sum and count of every numeric column."""
    return agg.summary_statistics(staff(spark, folder))


SUMMARY_STATISTICS_SQL = """
SELECT 'emp_id' AS column_name, avg(emp_id::DOUBLE) AS mean, max(emp_id)::DOUBLE AS max, min(emp_id)::DOUBLE AS min,
       coalesce(sum(emp_id::DOUBLE), 0) AS sum, CAST(count(emp_id) AS BIGINT) AS count FROM employees
UNION ALL
SELECT 'age', avg(age::DOUBLE), max(age)::DOUBLE, min(age)::DOUBLE, coalesce(sum(age::DOUBLE), 0), count(age) FROM employees
UNION ALL
SELECT 'salary', avg(v), max(v), min(v), coalesce(sum(v), 0), count(v)
FROM (SELECT (CASE WHEN isnan(salary) THEN NULL ELSE salary END) AS v FROM employees)
UNION ALL
SELECT 'manager_id', avg(manager_id::DOUBLE), max(manager_id)::DOUBLE, min(manager_id)::DOUBLE,
       coalesce(sum(manager_id::DOUBLE), 0), count(manager_id) FROM employees
"""


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of age, salary and active over complete rows."""
    return agg.correlation_matrix(staff(spark, folder), ["age", "salary", "active"])


CORRELATION_MATRIX_SQL = """
WITH c AS (
    SELECT age::DOUBLE AS a, (CASE WHEN isnan(salary) THEN NULL ELSE salary END) AS s, active::INT::DOUBLE AS t FROM employees
), r AS (SELECT * FROM c WHERE a IS NOT NULL AND s IS NOT NULL AND t IS NOT NULL),
m AS (
    SELECT stddev_samp(a) AS sa, stddev_samp(s) AS ss, stddev_samp(t) AS st,
           covar_samp(a, s) AS as_, covar_samp(a, t) AS a_t, covar_samp(s, t) AS stc FROM r
)
SELECT col_a, col_b, CAST(corr AS DOUBLE) AS corr FROM (
    SELECT 'age' AS col_a, 'age' AS col_b, CASE WHEN sa > 0 THEN 1.0 END AS corr FROM m
    UNION ALL SELECT 'salary', 'salary', CASE WHEN ss > 0 THEN 1.0 END FROM m
    UNION ALL SELECT 'active', 'active', CASE WHEN st > 0 THEN 1.0 END FROM m
    UNION ALL SELECT 'age', 'salary', CASE WHEN sa > 0 AND ss > 0 THEN as_ / (sa * ss) END FROM m
    UNION ALL SELECT 'salary', 'age', CASE WHEN sa > 0 AND ss > 0 THEN as_ / (ss * sa) END FROM m
    UNION ALL SELECT 'age', 'active', CASE WHEN sa > 0 AND st > 0 THEN a_t / (sa * st) END FROM m
    UNION ALL SELECT 'active', 'age', CASE WHEN sa > 0 AND st > 0 THEN a_t / (st * sa) END FROM m
    UNION ALL SELECT 'salary', 'active', CASE WHEN ss > 0 AND st > 0 THEN stc / (ss * st) END FROM m
    UNION ALL SELECT 'active', 'salary', CASE WHEN ss > 0 AND st > 0 THEN stc / (st * ss) END FROM m
)
"""


def numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric (non-boolean) columns with position and type."""
    return quality.column_listing(staff(spark, folder), numeric_only=True)


NUMERIC_COLUMNS_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name = 'employees' AND data_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'FLOAT', 'SMALLINT', 'TINYINT', 'HUGEINT')
   OR (table_name = 'employees' AND data_type LIKE 'DECIMAL%')
"""


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five stored rows, columns salary, name and emp_id in that order."""
    emp = read_table_head(spark, folder, STAFF, 5)
    return quality.first_rows(emp, stored_order(emp), 5, ["Salary ", "NAME", "emp_id"])


def example_values(spark: SparkSession, folder: str) -> DataFrame:
    """The first five stored values of every column, as text."""
    emp = read_table_head(spark, folder, STAFF, 5)
    return quality.example_values(emp, stored_order(emp), 5)


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, median, deviation, range, skewness and kurtosis of every numeric column."""
    return quality.numeric_profile(staff(spark, folder))


NUMERIC_PROFILE_SQL = """
WITH long AS (
    SELECT 'emp_id' AS column_name, emp_id::DOUBLE AS v FROM employees
    UNION ALL SELECT 'age', age::DOUBLE FROM employees
    UNION ALL SELECT 'salary', (CASE WHEN isnan(salary) THEN NULL ELSE salary END) FROM employees
    UNION ALL SELECT 'manager_id', manager_id::DOUBLE FROM employees
)
SELECT column_name, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_samp(v) AS std, min(v) AS min, max(v) AS max,
       CASE WHEN count(v) < 3 THEN NULL WHEN stddev_pop(v) = 0 THEN 0.0 ELSE skewness(v) END AS skewness,
       CASE WHEN count(v) < 4 THEN NULL WHEN stddev_pop(v) = 0 THEN 0.0 ELSE kurtosis(v) END AS kurtosis
FROM long GROUP BY column_name
"""


def outliers_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose salary lies more than three standard deviations from the mean."""
    return outliers.zscore_outliers(staff(spark, folder), "salary", 3.0, score="z")


OUTLIERS_ZSCORE_SQL = """
WITH s AS (SELECT avg(v) AS m, stddev_samp(v) AS sd FROM (SELECT (CASE WHEN isnan(salary) THEN NULL ELSE salary END) AS v FROM employees))
SELECT e.*, ((CASE WHEN isnan(e.salary) THEN NULL ELSE e.salary END) - s.m) / s.sd AS z
FROM employees e, s
WHERE s.sd > 0 AND abs(((CASE WHEN isnan(e.salary) THEN NULL ELSE e.salary END) - s.m) / s.sd) > 3
"""


def outliers_zscore_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose salary lies more than three standard deviations from the mean of their department."""
    return outliers.zscore_outliers(staff(spark, folder), "salary", 3.0, group="department")


OUTLIERS_ZSCORE_BY_GROUP_SQL = """
WITH v AS (SELECT *, CASE WHEN NOT isnan(salary) THEN salary END AS v FROM employees),
s AS (SELECT department, avg(v) AS m, stddev_samp(v) AS sd FROM v GROUP BY department)
SELECT v.* EXCLUDE (v), (v.v - s.m) / s.sd AS z
FROM v JOIN s USING (department)
WHERE s.sd > 0 AND abs((v.v - s.m) / s.sd) > 3
"""


def center_on_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee with salary minus the table-wide mean salary."""
    return agg.center_on_mean(staff(spark, folder), "salary", "salary_centered")


CENTER_ON_MEAN_SQL = """
SELECT e.*, (CASE WHEN isnan(e.salary) THEN NULL ELSE e.salary END) - (SELECT avg((CASE WHEN isnan(salary) THEN NULL ELSE salary END)) FROM employees) AS salary_centered
FROM employees e
"""


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each department value occurs, ranked."""
    return charts.value_counts(staff(spark, folder), "department")


VALUE_COUNTS_SQL = """
SELECT value, count, CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank
FROM (SELECT department AS value, CAST(count(*) AS BIGINT) AS count FROM employees WHERE department IS NOT NULL GROUP BY department)
"""


def pie_value_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Pie slices of department values: count and share of non-null values."""
    return charts.value_shares(staff(spark, folder), "department")


PIE_VALUE_SHARES_SQL = """
SELECT department AS value, CAST(count(*) AS BIGINT) AS count,
       100.0 * count(*) / (SELECT count(department) FROM employees) AS share_pct
FROM employees WHERE department IS NOT NULL GROUP BY department
"""


def histogram_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of age with the bin count chosen from the data."""
    return charts.auto_histogram(staff(spark, folder), "age")


HISTOGRAM_AUTO_SQL = """
WITH v AS (SELECT age::DOUBLE AS v FROM employees WHERE age IS NOT NULL),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v),
w AS (
    SELECT *, (hi - lo) / (log2(n) + 1) AS sturges, 2 * (q3 - q1) / pow(n, 1.0 / 3) AS fd FROM s
),
k AS (
    SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS lo2, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS hi2,
           CASE WHEN hi = lo THEN 1 ELSE greatest(1, CAST(ceil((hi - lo) / CASE WHEN fd = 0 THEN sturges ELSE least(sturges, fd) END) AS BIGINT)) END AS k
    FROM w
),
b AS (
    SELECT CAST(i + 1 AS INTEGER) AS bin, lo2 + i * ((hi2 - lo2) / k) AS lower, lo2 + (i + 1) * ((hi2 - lo2) / k) AS upper, k, hi2
    FROM k, range(k.k) r(i)
)
SELECT bin, lower, upper,
       CAST((SELECT count(*) FROM v WHERE v.v >= b.lower AND (v.v < b.upper OR (b.bin = b.k AND v.v >= b.upper))) AS BIGINT) AS count
FROM b
"""


def histogram_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Employees per age band."""
    return charts.histogram(staff(spark, folder), "age", AGE_BANDS)


HISTOGRAM_EDGES_SQL = """
WITH bands(bin, lower, upper) AS (VALUES (1, 20.0::DOUBLE, 30.0::DOUBLE), (2, 30, 40), (3, 40, 50), (4, 50, 65))
SELECT bin, lower, upper, count(age) AS count
FROM bands LEFT JOIN employees ON age >= lower AND (age < upper OR (bin = 4 AND age = upper))
GROUP BY ALL
"""


def scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    """(age, salary) points of employees with both values present."""
    return charts.scatter_points(staff(spark, folder), "age", "salary", keep=("emp_id",))


SCATTER_POINTS_SQL = """
SELECT emp_id, age::DOUBLE AS x, (CASE WHEN isnan(salary) THEN NULL ELSE salary END) AS y FROM employees
WHERE age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)
"""


def group_mean_or_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: mean salary (numeric) and count of names (text)."""
    return charts.type_directed_aggregate(staff(spark, folder), "department", ["salary", "name"])


GROUP_MEAN_OR_COUNT_SQL = """
SELECT department, avg((CASE WHEN isnan(salary) THEN NULL ELSE salary END)) AS avg_salary, CAST(count(name) AS BIGINT) AS count_name
FROM employees WHERE department IS NOT NULL GROUP BY department
"""


def department_salary_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Salary profile per department, names cleaned of case and spacing differences."""
    emp = staff(spark, folder)
    cleaned = emp.select(F.upper(trim_all(F.col("department"))).alias("department"), present_double(emp, "salary").alias("salary"))
    cleaned = cleaned.where(F.col("department").isNotNull())
    stats = agg.aggregate(cleaned, "salary", ["count", "mean", "median", "std", "min", "max"], group_by="department")
    rows = agg.count_rows(cleaned, "department").withColumnRenamed("rows", "employees")
    joined = rows.join(stats, "department", "left")
    return joined.select(
        "department", "employees", F.col("count").alias("salaries"), "mean", "median", "std", "min", "max"
    )


DEPARTMENT_SALARY_PROFILE_SQL = """
SELECT upper(regexp_replace(department, '^\\s+|\\s+$', '', 'g')) AS department, CAST(count(*) AS BIGINT) AS employees,
       CAST(count(v) AS BIGINT) AS salaries, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_samp(v) AS std,
       min(v) AS min, max(v) AS max
FROM (SELECT department, (CASE WHEN isnan(salary) THEN NULL ELSE salary END) AS v FROM employees WHERE department IS NOT NULL)
GROUP BY 1
"""


def derive_text_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned department, year joined and name length of every employee."""
    emp = staff(spark, folder)
    return emp.select(
        "emp_id",
        "department",
        F.upper(trim_all(F.col("department"))).alias("dept_clean"),
        "join_date",
        F.year(parse_text_date(F.col("join_date"), ("iso", "day_first"))).cast("int").alias("join_year"),
        "name",
        F.char_length("name").cast("int").alias("name_length"),
    )


DERIVE_TEXT_DATES_SQL = """
SELECT emp_id, department, upper(regexp_replace(department, '^\\s+|\\s+$', '', 'g')) AS dept_clean, join_date,
       CAST(year(coalesce(
           CASE WHEN regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(join_date, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(join_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(join_date, '%d/%m/%Y') END
       )) AS INTEGER) AS join_year,
       name, CAST(length(name) AS INTEGER) AS name_length
FROM employees
"""


def chart_by_kind(spark: SparkSession, folder: str, plot_type: str = "Box Plot") -> DataFrame:
    """Chart data for any accepted chart spelling; by default a box plot of salary per department."""
    return charts.chart_data(staff(spark, folder), plot_type, y_col="salary", group_by="department")


def reload_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the staff table, replace the export by the rows with a salary, and load it again."""
    table, path = staff(spark, folder), fresh_folder(spark, "staff-export")
    sinks.export_csv(table, path)
    sinks.export_csv(table.where(F.col("salary").isNotNull() & ~F.isnan("salary")), path, replace=True)
    return sinks.load_export(spark, path)
