"""Validate and parse the lines of tenants' CSV bill exports.

The files have no quoting, and values are never trimmed or inferred: malformed lines are rejected.
All operators here also support streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    regexp_extract,
    size,
    split,
    when,
)

from tillcast.functions.tenant_ids import SAFE_ID_PATTERN
from tillcast.functions.text import is_full_match
from tillcast.functions.timeparts import (
    DATE_PATTERN,
    parse_date_prefix,
    open_date,
    open_time,
)

HEADER = "bill_id,business_day,bill_created_by,bill_total,bill_open_date_time,date_key"
FILE_NAME_PATTERN = rf"({SAFE_ID_PATTERN})_bills\.csv"

# Regex for each CSV field. Any field may be empty; an invalid open time doesn't reject the line.
FIELD_PATTERNS = {
    "bill_id": "[0-9]{1,18}",
    "business_day": DATE_PATTERN,
    "employee_id": "[0-9]{1,18}",
    "bill_total": r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
    "open_time": "[^,]+",
    "date_key": "[0-9]{1,9}",
}


def extract_tenant_id() -> Column:
    """Extract the tenant id from the file name, or an empty string if the name doesn't match."""
    return regexp_extract("file_name", rf"\A{FILE_NAME_PATTERN}\z", 1)


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed bill records."""
    return lines.filter(_is_valid_line()).select(
        "line_id",
        extract_tenant_id().alias("client_id"),
        _cast_field("bill_id", "bigint"),
        _cast_field("business_day", "date"),
        _cast_field("employee_id", "bigint"),
        _cast_field("bill_total", "decimal(18,2)"),
        open_time(_extract_field("open_time")).alias("opened_at"),
        _cast_field("date_key", "int"),
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines with the first matching rejection `reason`, excluding headers."""
    invalid_lines = lines.filter(~_is_valid_line()).select(
        "line_id", "file_name", "raw_line"
    )
    return invalid_lines.withColumn("reason", _rejection_reason()).filter(
        col("reason") != "header"
    )


def count_outcomes(lines: DataFrame) -> DataFrame:
    """Return the line count and first line id per file and validation outcome."""
    outcome = (
        when(~_is_valid_line(), _rejection_reason())
        .when(open_date(_extract_field("open_time")).isNull(), "accepted_without_time")
        .otherwise("accepted")
    )
    return lines.groupBy("file_name", outcome.alias("outcome")).agg(
        count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )


def _is_valid_line() -> Column:
    """Check whether a line is valid. Most are, so match all fields in a single regex pass."""
    line_pattern = ",".join(f"(?:{pattern})?" for pattern in FIELD_PATTERNS.values())
    matches_format = is_full_match(col("file_name"), FILE_NAME_PATTERN) & is_full_match(
        col("raw_line"), line_pattern
    )
    return coalesce(matches_format & _has_valid_business_day(), lit(False))


def _rejection_reason() -> Column:
    """Return the reason code of the first validation check that a line fails."""
    line = col("raw_line")
    reason = (
        when(~is_full_match(col("file_name"), FILE_NAME_PATTERN), "bad_file_name")
        .when(line.isNull() | (line == ""), "blank")
        .when(line == HEADER, "header")
        .when(size(split(line, ",")) != len(FIELD_PATTERNS), "field_count")
    )
    for name, pattern in FIELD_PATTERNS.items():
        is_valid = is_full_match(_extract_field(name), f"(?:{pattern})?")
        if name == "business_day":
            is_valid &= _has_valid_business_day()
        reason = reason.when(~is_valid, f"bad_{name}")
    return reason


def _has_valid_business_day() -> Column:
    raw_value = _extract_field("business_day")
    return parse_date_prefix(raw_value).isNotNull() | (raw_value == "")


def _extract_field(name: str) -> Column:
    return get(split("raw_line", ","), list(FIELD_PATTERNS).index(name))


def _cast_field(name: str, data_type: str) -> Column:
    raw_value = _extract_field(name)
    return when(raw_value != "", raw_value.cast(data_type)).alias(name)
