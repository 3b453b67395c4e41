"""Declared schemas, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.functions.metrics import METRICS
from tillcast.functions.money import TOTAL_TYPE
from tillcast.functions.timeparts import CALENDAR_COLUMNS
from tillcast.operators.sales import WINDOW_COLUMNS

Schema = Mapping[str, str]

# Maps source system column names to the names used internally.
SOURCE_NAMES = {"bill_created_by": "employee_id"}

SOURCE_BILLS = {
    "client_id": "string",
    "bill_id": "bigint",
    "business_day": "date",
    "bill_created_by": "bigint",
    "bill_total": "decimal(18,2)",
    "bill_open_date_time": "string",
    "date_key": "int",
}
CHANGE_HEADER = {
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "change_type": "string",
}
EXPORT_LINES = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}
UPLOADS = {
    "client_id": "string",
    "task": "string",
    "upload_id": "bigint",
    "uploaded_at": "timestamp_ntz",
    "intercept": "double",
    "terms": "array<struct<feature:string,weight:double>>",
}

INPUT_TABLES = {
    "bills": SOURCE_BILLS,
    "bill_changes": {**CHANGE_HEADER, **SOURCE_BILLS},
    "bill_export_lines": EXPORT_LINES,
    "tenant_configs": {"config_id": "string", "config_json": "string"},
    "tenant_exclusions": {"client_id": "string", "reason": "string"},
    "model_uploads": UPLOADS,
}

BILLS = {
    SOURCE_NAMES.get(name, name): data_type for name, data_type in SOURCE_BILLS.items()
}
EXPORTED_BILLS = {
    "line_id": "bigint",
    "client_id": "string",
    "bill_id": "bigint",
    "business_day": "date",
    "employee_id": "bigint",
    "bill_total": "decimal(18,2)",
    "opened_at": "timestamp_ntz",
    "date_key": "int",
}
TYPED_BILLS = {**BILLS, "bill_open_date_time": "timestamp_ntz"}
CONSOLIDATED_BILLS = {**TYPED_BILLS, "origin": "string"}
REJECTED_LINES = {**EXPORT_LINES, "reason": "string"}
MODELS = {
    **UPLOADS,
    "weekday_offsets": "array<double>",
    "cells": "array<double>",
    "estimator": "binary",
    "features": "array<string>",
    "dayparts": "array<string>",
    "run_id": "string",
}
SHARED_MODELS = {name: MODELS[name] for name in ("task", "intercept", "terms")}
NETWORKS = {"task": "string", "weights": "array<array<double>>"}

DAY = {"client_id": "string", "date": "date"}
SHIFT = {**DAY, "daypart": "string"}
_CALENDAR = dict.fromkeys(CALENDAR_COLUMNS, "int")

DAILY_TOTALS = {**DAY, "total_sales": TOTAL_TYPE, "bill_rows": "bigint"}
SHIFT_COUNTS = {
    **SHIFT,
    **dict.fromkeys(
        ["employee_id", "bills_per_employee", "total_bills", "bill_rows"], "bigint"
    ),
}
DAILY_SALES = {**DAY, "total_sales": TOTAL_TYPE, **_CALENDAR}
SALES_FEATURES = {
    **DAY,
    "total_sales": "double",
    **_CALENDAR,
    **dict.fromkeys(WINDOW_COLUMNS, "double"),
}
SALES_FORECAST = {**DAY, "predicted_sales": "double"}
STAFFING_PLAN = {**SHIFT, "predicted_bills": "double", "required_staff": "bigint"}
FORECAST_ISSUE_KEY = {"client_id": "string", "task": "string", "origin": "date"}
ISSUED_FORECASTS = {
    **FORECAST_ISSUE_KEY,
    "date": "date",
    "daypart": "string",
    "horizon": "int",
    "predicted": "double",
}
ISSUED_FORECAST_SCORES = {
    **ISSUED_FORECASTS,
    "actual": "double",
    "status": "string",
    "residual": "double",
}
MONTHLY_SKETCHES = {
    "client_id": "string",
    "month": "date",
    "bill_rows": "bigint",
    "employees": "binary",
    "bills": "binary",
}
TRAINING_METRICS = {
    "client_id": "string",
    "task": "string",
    "feature_mode": "string",
    "train_rows": "bigint",
    **dict.fromkeys(METRICS, "double"),
}
RETRAINING_LOG = {
    "run_id": "string",
    "client_id": "string",
    "task": "string",
    "action": "string",
}
PLANNING_LOG = {
    "run_id": "string",
    "client_id": "string",
    "job": "string",
    "status": "string",
    "observed_dates": "bigint",
    "last_date": "date",
    "output_rows": "bigint",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def validate_schema(df: DataFrame, schema: Schema, table: str) -> None:
    """Raise `SchemaError` for missing columns or type mismatches. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in schema.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaError(
            f"Table {table} doesn't have its declared schema: {'; '.join(errors)}"
        )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with nulls."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_cols else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).filter(lit(False)), schema)
