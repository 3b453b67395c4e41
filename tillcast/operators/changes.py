"""Apply a CDC feed of bill inserts, updates and deletes to the bills and derived tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_diff,
    lag,
    lit,
    when,
)

from tillcast.functions.features import WARM_UP_ROWS
from tillcast.functions.series import date_asc_window, tenant_window
from tillcast.functions.timeparts import open_date
from tillcast.operators.activity import (
    DAY_KEYS,
    SHIFT_KEYS,
    to_bill_activity,
    filter_operating_hours,
)
from tillcast.operators.key_filter import prefilter_by_keys, semi_join_by_keys
from tillcast.operators.relational import (
    add_increments,
    get_newer_records,
    filter_by_tenants_salted,
)
from tillcast.operators.sales import FEATURE_TABLE_COLUMNS, daily_totals, with_features
from tillcast.operators.staff import EMPLOYEE_SHIFT_KEY, aggregate_employee_activity

# Ordering columns for changes to the same bill; the latest change takes precedence.
CHANGE_ORDER = ("changed_at", "change_id")

_SHIFT_COUNT_COLUMNS = ("bills_per_employee", "total_bills", "bill_rows")


def get_ignored_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes that can't be applied because they have no bill id."""
    ignored = changes.filter(~_is_applicable()).distinct()
    return ignored.withColumn("reason", lit("no_bill_id"))


def get_latest_unapplied_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest change per bill, unless it or a later one is already in `applied`.

    Each insert without a bill id is treated as a separate bill. Voided bills are flagged `deleted`.
    """
    surrogate_key = when(col("bill_id").isNull(), col("change_id"))
    unapplied = get_newer_records(
        changes.filter(_is_applicable()).withColumn("own_key", surrogate_key),
        applied.withColumn("own_key", surrogate_key),
        ["client_id", "bill_id", "own_key"],
        CHANGE_ORDER,
    )
    return unapplied.withColumn("deleted", col("change_type") == "delete").drop(
        "own_key"
    )


def count_changes_by_lateness(changes: DataFrame) -> DataFrame:
    """Count each tenant's changes by the number of days since the bill was opened."""
    change_date = col("changed_at").cast("date")
    days_late = date_diff(change_date, open_date(col("bill_open_date_time")))
    count_sum = F.sum("change_count")
    share = count_sum.over(tenant_window().orderBy("days_late")) / count_sum.over(
        tenant_window()
    )
    return (
        changes.select("client_id", "change_id", days_late.alias("days_late"))
        .dropna(subset="days_late")
        .groupBy("client_id", "days_late")
        .agg(count_distinct("change_id").alias("change_count"))
        .withColumn("cumulative_share", share)
    )


def compute_daily_deltas(signed_bills: DataFrame) -> DataFrame:
    """Compute deltas to the daily totals from added (`sign` 1) and retracted (`sign` -1) bills."""
    signed_measures = {
        name: col(name) * col("sign") for name in ("total_sales", "bill_rows")
    }
    return daily_totals(
        to_bill_activity(signed_bills, "sign").withColumns(signed_measures)
    )


def shift_counts(bills: DataFrame) -> DataFrame:
    """Count bills per employee shift, including `bill_rows` to detect shifts that become empty."""
    return aggregate_employee_activity(
        filter_operating_hours(to_bill_activity(bills)), "total_bills", "bill_rows"
    )


def compute_shift_deltas(signed_bills: DataFrame) -> DataFrame:
    """Compute deltas to `shift_counts` from added (`sign` 1) and retracted (`sign` -1) bills.

    Distinct counts are additive here because a `batch` always replaces all the rows of a bill.
    """
    activity = filter_operating_hours(to_bill_activity(signed_bills, "batch", "sign"))
    counts_by_sign = activity.groupBy(*EMPLOYEE_SHIFT_KEY, "batch", "sign").agg(
        count_distinct("bill_id").alias("bills_per_employee"),
        *(F.sum(name).alias(name) for name in ("total_bills", "bill_rows")),
    )
    deltas = ((col(name) * col("sign")).alias(name) for name in _SHIFT_COUNT_COLUMNS)
    return counts_by_sign.select(*EMPLOYEE_SHIFT_KEY, *deltas)


def apply_shift_deltas(counts: DataFrame, differences: DataFrame) -> DataFrame:
    """Return updated counts for all employees of affected shifts, flagging empty ones `deleted`."""
    combined = semi_join_by_keys(counts, differences, SHIFT_KEYS).unionByName(
        differences
    )
    totals = combined.groupBy(*EMPLOYEE_SHIFT_KEY).agg(
        *(F.sum(name).alias(name) for name in _SHIFT_COUNT_COLUMNS)
    )
    return totals.withColumn("deleted", col("bill_rows") == 0)


def restate_days(daily: DataFrame, differences: DataFrame) -> DataFrame:
    """Return updated totals for the days in `differences`, flagging empty days `deleted`."""
    candidates = prefilter_by_keys(daily, differences, DAY_KEYS)
    return add_increments(candidates, differences, DAY_KEYS).withColumn(
        "deleted", col("bill_rows") == 0
    )


def restate_features(daily: DataFrame, touched_days: DataFrame) -> DataFrame:
    """Recompute the feature rows affected by `touched_days` from the refreshed `daily` totals.

    A row is affected if its longest window includes a changed day. Changed days that no longer
    exist are flagged `deleted`.
    """
    changed_keys = touched_days.select(*DAY_KEYS).distinct()
    # Union the changed days in as marker rows, so the daily rows are shuffled only for the windows.
    days = filter_by_tenants_salted(
        daily, touched_days.select("client_id").distinct()
    ).unionByName(
        changed_keys.withColumn("touched_on", col("date")), allowMissingColumns=True
    )
    days = days.withColumn("last_touch", F.max("touched_on").over(date_asc_window()))
    window_start = lag("date", WARM_UP_ROWS).over(date_asc_window())
    upserts = (
        with_features(days.filter(col("total_sales").isNotNull()))
        .withColumn("window_start", coalesce(window_start, "last_touch"))
        .filter(col("last_touch") >= col("window_start"))
        .select(*FEATURE_TABLE_COLUMNS, lit(False).alias("deleted"))
    )
    remaining = prefilter_by_keys(daily, touched_days, DAY_KEYS)
    deletes = changed_keys.join(remaining, list(DAY_KEYS), "left_anti").withColumn(
        "deleted", lit(True)
    )
    return upserts.unionByName(deletes, allowMissingColumns=True)


def compare_daily_sales(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare old and new sales per day, with a `status` of added, removed, same or changed."""
    return _diff_by_key(
        old, new, list(DAY_KEYS), "total_sales", "sales", gone="removed"
    )


def compare_plans(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare old and new staff per shift, with a `status` of added, dropped, same or changed."""
    return _diff_by_key(
        old, new, list(SHIFT_KEYS), "required_staff", "staff", gone="dropped"
    )


def _diff_by_key(
    old: DataFrame,
    new: DataFrame,
    keys: list[str],
    value_col: str,
    suffix: str,
    gone: str,
) -> DataFrame:
    old_col = f"old_{suffix}"
    new_col = f"new_{suffix}"
    old = old.select(*keys, col(value_col).alias(old_col), lit(True).alias("in_old"))
    new = new.select(*keys, col(value_col).alias(new_col), lit(True).alias("in_new"))
    status = (
        when(col("in_old").isNull(), "added")
        .when(col("in_new").isNull(), gone)
        .when(col(old_col).eqNullSafe(col(new_col)), "same")
        .otherwise("changed")
    )
    return old.join(new, keys, "full").select(
        *keys, old_col, new_col, status.alias("status")
    )


def _is_applicable() -> Column:
    return col("bill_id").isNotNull() | (col("change_type") == "insert")
