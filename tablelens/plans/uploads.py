"""Jobs over the upload folder: its listing, the uploaded CSV lines and workbook cells.

Users upload CSV and workbook files and then ask about them by name.
These jobs decide which files can be loaded, resolve the names requests
use, and load the files' contents as a loader without options would,
for every file at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import upload_questions
from tablelens.operators.joins import join_small
from tablelens.sources import catalog, uploads, workbooks
from tablelens.sources.sinks import write_table
from tablelens.sources.tables import read_table
from tablelens.workspace import fresh_folder

LISTING = "data_files"
LINES = "upload_lines"
CELLS = "workbook_cells"
REQUESTS = "request_log"


def listing(spark: SparkSession, folder: str) -> DataFrame:
    """The upload folder listing as stored."""
    return read_table(spark, folder, LISTING)


def _parsed(spark: SparkSession, folder: str) -> uploads.ParsedUploads:
    return uploads.parse_uploads(read_table(spark, folder, LINES, uploads.LINE_SCHEMA))


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """CSV and workbook files directly inside the upload folder."""
    return catalog.list_data_files(listing(spark, folder))


LIST_DATA_FILES_SQL = """
SELECT file_name, size_bytes, modified_at FROM data_files
WHERE path = 'data/' || file_name AND (file_name LIKE '%.csv' OR file_name LIKE '%.xlsx' OR file_name LIKE '%.xls')
"""


def classify_files_for_loading(spark: SparkSession, folder: str) -> DataFrame:
    """For every listed file: which reader loads it, or why it cannot be loaded."""
    return catalog.classify_files(listing(spark, folder))


CLASSIFY_FILES_FOR_LOADING_SQL = """
SELECT file_id, file_name, CASE WHEN status IN ('empty', 'ok') THEN reader END AS reader, status
FROM (
    SELECT *, CASE WHEN path <> 'data/' || file_name THEN 'not_found' WHEN reader IS NULL THEN 'unsupported'
                   WHEN size_bytes = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM (
        SELECT *, CASE WHEN file_name LIKE '%.csv' THEN 'csv' WHEN file_name LIKE '%.xlsx' OR file_name LIKE '%.xls' THEN 'workbook' END AS reader
        FROM data_files
    )
)
"""


def validate_requested_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each request naming a file: the name it resolves to and whether that file exists."""
    return catalog.validate_requests(read_table(spark, folder, REQUESTS), listing(spark, folder))


VALIDATE_REQUESTED_FILES_SQL = """
WITH r AS (
    SELECT DISTINCT request_id, file_name,
           regexp_extract(regexp_replace(file_name, '^\\s+|\\s+$', '', 'g'), '([^/]*)$', 1) AS resolved_name
    FROM request_log WHERE file_name IS NOT NULL
)
SELECT request_id, file_name, resolved_name, EXISTS (SELECT 1 FROM data_files d WHERE d.path = 'data/' || r.resolved_name) AS found
FROM r
"""


def file_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per resolved file name, and whether the folder holds that file."""
    return catalog.request_counts_by_file(read_table(spark, folder, REQUESTS), listing(spark, folder))


FILE_REQUEST_COUNTS_SQL = """
WITH r AS (
    SELECT DISTINCT request_id, regexp_extract(regexp_replace(file_name, '^\\s+|\\s+$', '', 'g'), '([^/]*)$', 1) AS resolved_name
    FROM request_log WHERE file_name IS NOT NULL
)
SELECT resolved_name, CAST(count(*) AS BIGINT) AS requests,
       EXISTS (SELECT 1 FROM data_files d WHERE d.path = 'data/' || r.resolved_name) AS found
FROM r GROUP BY resolved_name
"""


def load_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded CSV file parsed into (file, line, position, column name, value) cells."""
    return _parsed(spark, folder).records()


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded CSV records set aside because they have more fields than their header."""
    return _parsed(spark, folder).quarantine()


def infer_csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Each uploaded CSV column's type decided from all its values, with its missing count."""
    return upload_questions.column_types(_parsed(spark, folder))


def normalise_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed, lower-cased header names of every uploaded CSV file, with collisions flagged."""
    return uploads.header_names(_parsed(spark, folder))


def files_with_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Files rejected because two header names normalise to the same name."""
    names = uploads.header_names(_parsed(spark, folder))
    return names.where("collides").groupBy("file_id").agg(F.sort_array(F.collect_set("normalised_name")).alias("colliding_names"))


def column_name_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """The names that each uploaded file's columns get when it is loaded with normalised names."""
    return uploads.name_mapping(_parsed(spark, folder))[0]


def column_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Files that have no such mapping, as two of their columns would get the same name."""
    return uploads.name_mapping(_parsed(spark, folder))[1]


def strict_numeric_cast(spark: SparkSession, folder: str) -> DataFrame:
    """The third column of every uploaded CSV file as numbers, for files where every value is numeric."""
    converted, _ = uploads.numeric_check(_parsed(spark, folder).records(), 3)
    return converted


def strict_numeric_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose third column holds a non-numeric value, with the column and one such value."""
    _, failures = uploads.numeric_check(_parsed(spark, folder).records(), 3)
    return failures


def lenient_numeric_cast(spark: SparkSession, folder: str) -> DataFrame:
    """The third column of every uploaded CSV file as numbers, non-numbers becoming NULL."""
    return uploads.lenient_numbers(_parsed(spark, folder).records(), 3)


def _with_file_name(spark: SparkSession, folder: str, per_file: DataFrame) -> DataFrame:
    names = listing(spark, folder).select("file_id", "file_name")
    return join_small(per_file, names, "file_id", how="left")


def profile_uploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded CSV file: header width, records kept, set aside and blank, missing cells, repeats."""
    profile = _with_file_name(spark, folder, uploads.file_profile(_parsed(spark, folder)))
    return profile.select(
        "file_id", "file_name", "header_fields", "records", "quarantined", "blank_lines", "missing_cells", "duplicate_records"
    )


def file_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The data quality score of every uploaded CSV file after loading it with inferred types."""
    scores = _with_file_name(spark, folder, uploads.file_quality(_parsed(spark, folder)))
    return scores.select("file_id", "file_name", "columns", "columns_with_issues", "quality_score")


def load_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The first sheet of every uploaded workbook as typed cells under their header names."""
    return workbooks.typed_cells(read_table(spark, folder, CELLS))


LOAD_WORKBOOKS_SQL = """
WITH s AS (SELECT * FROM workbook_cells WHERE sheet_index = 0),
h AS (SELECT file_id, col_index, value AS header FROM s WHERE row_index = 0)
SELECT b.file_id, CAST(b.row_index AS INTEGER) AS row_index, CAST(b.col_index AS INTEGER) AS col_index,
       coalesce(h.header, '_c' || CAST(b.col_index AS VARCHAR)) AS column_name,
       CASE WHEN cell_type IN ('s', 'inlineStr') THEN value END AS value_text,
       CASE WHEN cell_type = 'n' AND style IS DISTINCT FROM 'date' THEN CAST(value AS DOUBLE) END AS value_number,
       CASE WHEN cell_type = 'b' THEN value = '1' END AS value_bool,
       CASE WHEN cell_type = 'n' AND style = 'date'
            THEN TIMESTAMP '1899-12-30 00:00:00' + to_microseconds(CAST(round(CAST(value AS DECIMAL(38, 12)) * 86400000000) AS BIGINT)) END AS value_time
FROM s b LEFT JOIN h ON b.file_id = h.file_id AND b.col_index = h.col_index
WHERE b.row_index > 0
"""


WORKBOOKS = "workbook_files"


def xlsx_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell with a value of every raw workbook: position, type, date style and value."""
    return workbooks.workbook_cells(read_table(spark, folder, WORKBOOKS))[0]


def unreadable_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw workbooks that cannot be decoded, with their path and the reason."""
    return workbooks.workbook_cells(read_table(spark, folder, WORKBOOKS))[1]


def profile_upload_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values, summary statistics and outliers of every column of every uploaded CSV file."""
    return upload_questions.profile_columns(_parsed(spark, folder))


# Sales of more than nine pieces at a price of up to 50.
BULK_SALES = [("qty", ">", 9), ("price", "<=", 50)]


def filter_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all uploaded CSV files with a quantity above 9 and a price of up to 50."""
    return upload_questions.filter_uploads(_parsed(spark, folder), BULK_SALES)[0]


def uploads_not_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Files in which quantity and price cannot be compared, with the column and the reason."""
    return upload_questions.filter_uploads(_parsed(spark, folder), BULK_SALES)[1]


def combine_uploads(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """All uploaded CSV files of the common layout as one typed table, written to `output` or a new shared folder."""
    target = output or fresh_folder(spark, "combined-uploads")
    write_table(upload_questions.combine_uploads(_parsed(spark, folder))[0], target)
    return spark.read.parquet(target)


def combined_upload_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that became null when the uploaded files were combined, with its place and text."""
    return upload_questions.combine_uploads(_parsed(spark, folder))[1]


def uploads_left_out(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded files that were not combined, with their columns."""
    return upload_questions.combine_uploads(_parsed(spark, folder))[2]
