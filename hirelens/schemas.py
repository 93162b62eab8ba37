"""Declared schemas of the source tables and of the cleaning job's outputs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
METRIC = DecimalType(18, 2)

VACANCIES = StructType(
    [
        StructField("vacancy_id", StringType()),
        StructField("client_name", StringType()),
        StructField("role_title", StringType()),
        StructField("department", StringType()),
        StructField("recruiter_id", StringType()),
        StructField("opened_date", DateType()),
        StructField("filled_date", DateType()),
        StructField("status", StringType()),
        StructField("source_channel", StringType()),
        StructField("monthly_fee_usd", MONEY),
        StructField("candidate_country", StringType()),
    ]
)

RECRUITERS = StructType(
    [
        StructField("recruiter_id", StringType()),
        StructField("recruiter_name", StringType()),
        StructField("team", StringType()),
        StructField("country", StringType()),
        StructField("hire_date", DateType()),
    ]
)

MARKETING_LEADS = StructType(
    [
        StructField("date", DateType()),
        StructField("channel", StringType()),
        StructField("ad_spend_usd", MONEY),
        StructField("leads", LongType()),
        StructField("qualified_leads", LongType()),
        StructField("client_meetings", LongType()),
        StructField("deals_closed", LongType()),
        StructField("reported_at", TimestampType()),
    ]
)

VACANCY_STATUS_CHANGES = StructType(
    [
        StructField("change_id", LongType()),
        StructField("vacancy_id", StringType()),
        StructField("changed_on", DateType()),
        StructField("status", StringType()),
    ]
)

# The export columns arrive as text; the file name, line number and delivery time locate them.
RAW_TEXT_COLUMNS = [f.name for f in VACANCIES.fields]
VACANCIES_RAW = StructType(
    [StructField(name, StringType()) for name in RAW_TEXT_COLUMNS]
    + [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("extracted_at", TimestampType()),
    ]
)

PARITY_BASELINE = StructType(
    [
        StructField("check_name", StringType()),
        StructField("dim_value", StringType()),
        StructField("metric_name", StringType()),
        StructField("expected_value", METRIC),
    ]
)

# Column order of the cleaning job's row outputs.
CLEAN_COLUMNS = [
    "vacancy_id",
    "client_name",
    "role_title",
    "department",
    "recruiter_id",
    "opened_date",
    "filled_date",
    "status",
    "source_channel",
    "monthly_fee_usd",
    "candidate_country",
    "source_file",
    "line_no",
    "extracted_at",
]

QUALITY_REPORT = StructType(
    [
        StructField("executed_at", TimestampType()),
        StructField("source_file", StringType()),
        StructField("rows_in", LongType()),
        StructField("duplicates_removed", LongType()),
        StructField("rows_valid", LongType()),
        StructField("rows_invalid", LongType()),
        StructField("reconciliation_check", StringType()),
        StructField("issues_breakdown", MapType(StringType(), LongType())),
        StructField("total_monthly_revenue_usd", LongType()),
    ]
)

ISSUES = ArrayType(StringType())
FLAG = BooleanType()

SOURCE_SCHEMAS = {
    "vacancies": VACANCIES,
    "vacancy_status_changes": VACANCY_STATUS_CHANGES,
    "recruiters": RECRUITERS,
    "marketing_leads": MARKETING_LEADS,
    "vacancies_raw": VACANCIES_RAW,
    "parity_baseline": PARITY_BASELINE,
}

# The cleaning job's clean rows: trimmed text, the parsed fee and where each row came from.
CLEAN_ROWS = StructType(
    [
        StructField(name, MONEY if name == "monthly_fee_usd" else VACANCIES_RAW[name].dataType)
        for name in CLEAN_COLUMNS
    ]
)
