"""Data quality and profiling jobs that check all tenants' bills before forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.operators import changes, quality, sketches
from tillcast.sources.inputs import Inputs, Source
from tillcast.sources.outputs import Outputs
from tillcast.workspace import materialize


def bill_quality_profile(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count the bills per tenant that jobs silently drop, double-count or special-case."""
    return quality.profile_bills(Inputs(spark, source).bills)


def repeated_bill_ids(spark: SparkSession, source: Source | str) -> DataFrame:
    """List duplicate bill ids. Duplicates inflate sales and demand, but not productivity."""
    return quality.repeated_bills(Inputs(spark, source).bills)


def trading_gaps(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find date ranges with no bills, which break the weekday alignment of row-based lags."""
    return quality.closed_runs(Inputs(spark, source).daily)


def sales_outlier_days(
    spark: SparkSession, source: Source | str, *, factor: float = 3.0
) -> DataFrame:
    """Flag days with near-zero or extreme sales, which distort features and percentage errors."""
    return quality.outlier_days(Inputs(spark, source).daily, factor)


def business_day_reconciliation(spark: SparkSession, source: Source | str) -> DataFrame:
    """Reconcile the calendar-day sales used by forecasts with the POS business-day totals."""
    return quality.reconcile_business_days(Inputs(spark, source).bills)


def change_lateness_profile(spark: SparkSession, source: Source | str) -> DataFrame:
    """Measure how late bills and corrections arrive, to decide when daily totals are final."""
    return changes.count_changes_by_lateness(Inputs(spark, source).changes)


def approx_active_staff(
    spark: SparkSession, source: Source | str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct employee and bill counts per tenant, by month and over all history.

    Monthly sketches are persisted so longer periods can be estimated without rescanning the bills.
    Sketches from earlier runs are deleted for months that no longer have any bills.
    """
    inputs = Inputs(spark, source)
    table = Outputs(spark, output_dir).sketches
    monthly = materialize(sketches.build_monthly_sketches(inputs.activity))
    stale_keys = (
        inputs.restrict(table.read())
        .select(*table.keys)
        .join(monthly, table.keys, "anti")
    )
    tombstones = stale_keys.withColumn("deleted", lit(True))
    table.upsert(monthly.unionByName(tombstones, allowMissingColumns=True))
    return sketches.estimate_months_and_total(inputs.restrict(table.read()))


def approx_daypart_productivity(spark: SparkSession, source: Source | str) -> DataFrame:
    """Estimate bills per employee shift, for use when exact distinct counts are too expensive."""
    return sketches.estimate_productivity(Inputs(spark, source).activity)


def approx_bill_total_quantiles(spark: SparkSession, source: Source | str) -> DataFrame:
    """Estimate bill amount quantiles to detect outliers that would distort daily sales."""
    return sketches.estimate_amount_quantiles(Inputs(spark, source).activity)
