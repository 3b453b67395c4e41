"""Convert bills to *activity*: fact rows with time dimensions and additive measures.

Activity can be rolled up to any coarser grain and keeps the same measures. A job that needs both
sales and demand therefore reads the bills once and derives both from `shift_totals`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillcast.functions import timeparts
from tillcast.functions.money import sum_money
from tillcast.functions.text import is_full_match

DAY_KEYS = ("client_id", "date")
SHIFT_KEYS = (*DAY_KEYS, "daypart")


def to_bill_activity(bills: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one activity row per bill with a parseable open time, including `passthrough_cols`.

    `total_sales` is the bill's amount, `bill_rows` is 1, and `total_bills` is 1 if it has an id.
    Also supports streaming DataFrames.
    """
    raw_open_time = col("bill_open_date_time")
    hour = timeparts.clock_hour(raw_open_time)
    return (
        bills.filter(is_full_match(raw_open_time, timeparts.OPEN_TIME_PATTERN))
        .select(
            "client_id",
            timeparts.parse_date_prefix(raw_open_time).alias("date"),
            hour.alias("hour"),
            timeparts.daypart(hour).alias("daypart"),
            "employee_id",
            "bill_id",
            col("bill_total").alias("total_sales"),
            col("bill_id").isNotNull().cast("long").alias("total_bills"),
            lit(1).cast("long").alias("bill_rows"),
            *passthrough_cols,
        )
        .filter(col("date").isNotNull())
    )


def filter_operating_hours(activity: DataFrame) -> DataFrame:
    """Filter out off-hours activity, which counts for sales but not for staffing."""
    return activity.filter(col("daypart") != timeparts.OFF_HOURS)


def roll_up(activity: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures grouped by `keys`. Spark prunes any that are unused downstream."""
    return activity.groupBy(*keys).agg(
        sum_money("total_sales").alias("total_sales"),
        F.sum("total_bills").alias("total_bills"),
        F.sum("bill_rows").alias("bill_rows"),
    )


def shift_totals(activity: DataFrame) -> DataFrame:
    """Aggregate activity by tenant, date and daypart, including off-hours."""
    return roll_up(activity, *SHIFT_KEYS)
