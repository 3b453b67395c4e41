"""Approximate aggregates from bounded-size sketches, for when exact ones are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    when,
    xxhash64,
)

from tillcast.functions.timeparts import format_year_month
from tillcast.operators.activity import filter_operating_hours
from tillcast.operators.staff import filter_known_employees

# Sketches of 2^12 entries have a standard error of 1.6%; low cardinalities are nearly exact.
SKETCH_BITS = 12

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

ALL_HISTORY = "all"


def build_monthly_sketches(activity: DataFrame) -> DataFrame:
    """Count bill rows and build HLL sketches of employee and bill ids per tenant and month."""
    return (
        filter_operating_hours(activity)
        .groupBy("client_id", trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("bill_rows"),
            hll_sketch_agg("employee_id", SKETCH_BITS).alias("employees"),
            hll_sketch_agg("bill_id", SKETCH_BITS).alias("bills"),
        )
    )


def estimate_periods(sketches: DataFrame, period: Column) -> DataFrame:
    """Merge monthly sketches to estimate distinct counts for any `period` derived from `month`."""
    return (
        sketches.withColumn("period", period)
        .groupBy("client_id", "period")
        .agg(
            F.sum("bill_rows").alias("bill_rows"),
            hll_sketch_estimate(hll_union_agg("employees")).alias("approx_employees"),
            hll_sketch_estimate(hll_union_agg("bills")).alias("approx_bills"),
        )
    )


def estimate_months_and_total(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts for each month (labeled yyyy-MM) and for `ALL_HISTORY`."""
    month = format_year_month(col("month"))
    return estimate_periods(sketches, explode(array(month, lit(ALL_HISTORY))))


def estimate_productivity(activity: DataFrame) -> DataFrame:
    """Estimate bills per employee shift as a ratio of two distinct counts, in one small shuffle.

    Theta sketches depend only on the distinct values, so duplicate rows don't affect the estimates.
    """

    def estimate_distinct(values: Column) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(values, SKETCH_BITS))

    shift_hash = xxhash64("date", "employee_id")
    shift_bill_hash = when(
        col("bill_id").isNotNull(), xxhash64("date", "employee_id", "bill_id")
    )
    return (
        filter_known_employees(filter_operating_hours(activity))
        .groupBy("client_id", "daypart")
        .agg(
            estimate_distinct(shift_hash).alias("approx_employee_shifts"),
            (estimate_distinct(shift_bill_hash) / estimate_distinct(shift_hash)).alias(
                "approx_bills_per_staff"
            ),
        )
    )


def estimate_amount_quantiles(activity: DataFrame) -> DataFrame:
    """Estimate `QUANTILES` of bill amounts per tenant and daypart, including off-hours."""
    amount = col("total_sales").cast("double")
    quantiles = percentile_approx(amount, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        activity.filter(col("total_sales").isNotNull())
        .groupBy("client_id", "daypart")
        .agg(
            count("*").alias("bill_rows"),
            *(
                get(quantiles, index).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
