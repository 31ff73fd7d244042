"""Column names and types of the salary-survey data."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eleven survey columns of a CSV export, in their usual header order, with types.
SURVEY_FIELDS = (
    ("work_year", IntegerType()),
    ("experience_level", StringType()),
    ("employment_type", StringType()),
    ("job_title", StringType()),
    ("salary", LongType()),
    ("salary_currency", StringType()),
    ("salary_in_usd", LongType()),
    ("employee_residence", StringType()),
    ("remote_ratio", IntegerType()),
    ("company_location", StringType()),
    ("company_size", StringType()),
)
SURVEY_COLUMNS = tuple(name for name, _ in SURVEY_FIELDS)
SURVEY_SCHEMA = StructType([StructField(n, t, True) for n, t in SURVEY_FIELDS])

# Warehouse rows: the survey columns plus the answer id and the two instants.
REPORT_SCHEMA = StructType(
    [
        StructField("report_id", LongType(), True),
        StructField("submitted_at", TimestampType(), True),
        StructField("received_at", TimestampType(), True),
    ]
    + [StructField(n, t, True) for n, t in SURVEY_FIELDS]
)
REPORT_COLUMNS = tuple(f.name for f in REPORT_SCHEMA.fields)

# The six columns the analyses read, in their fixed order.
ANALYSIS_COLUMNS = ("work_year", "experience_level", "job_title", "salary_in_usd", "remote_ratio", "company_size")

ARCHIVE_SCHEMA = StructType(
    [
        StructField("archive_id", LongType(), True),
        StructField("source_url", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("http_status", IntegerType(), True),
        StructField("content", BinaryType(), True),
    ]
)
