"""Employee shift, headcount and productivity aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    map_from_arrays,
    shiftright,
    struct,
    try_divide,
    when,
)

from tillcast.functions.series import tenant_window
from tillcast.functions.timeparts import DAYPARTS
from tillcast.operators.activity import SHIFT_KEYS, filter_operating_hours
from tillcast.operators.key_filter import semi_join_by_keys
from tillcast.operators.relational import rank_from_counts

EMPLOYEE_SHIFT_KEY = (*SHIFT_KEYS, "employee_id")


def build_bill_bitmaps(activity: DataFrame, *measures: str) -> DataFrame:
    """Build a bill id bitmap (`bits`) and sum `measures` per employee shift and 64-id `word`.

    Tills assign sequential bill ids, so a shift's ids fall into a few words and are partially
    aggregated before the shuffle. Bills with a null id set no bit.
    """
    word_index = coalesce(shiftright("bill_id", 6), lit(0)).alias("word")
    mask = expr("coalesce(shiftleft(1L, cast(bill_id & 63 as int)), 0L)")
    sums = (F.sum(name).alias(name) for name in measures)
    return activity.groupBy(*EMPLOYEE_SHIFT_KEY, word_index).agg(
        bit_or(mask).alias("bits"), *sums
    )


def aggregate_employee_activity(activity: DataFrame, *measures: str) -> DataFrame:
    """Compute the exact distinct `bills_per_employee` and sum `measures` per employee shift."""
    distinct_bills = coalesce(F.sum(bit_count("bits")), lit(0)).alias(
        "bills_per_employee"
    )
    sums = (F.sum(name).alias(name) for name in measures)
    return (
        build_bill_bitmaps(activity, *measures)
        .groupBy(*EMPLOYEE_SHIFT_KEY)
        .agg(distinct_bills, *sums)
    )


def employee_shifts(activity: DataFrame) -> DataFrame:
    """Count `bills_per_employee` (distinct) and `total_bills` (with duplicates) per employee shift.

    Bills without an employee are kept under a null id, as they count toward demand and headcount.
    """
    return aggregate_employee_activity(filter_operating_hours(activity), "total_bills")


def aggregate_sales_and_staff(activity: DataFrame) -> DataFrame:
    """Roll up once for both tasks, for use as activity or, in operating hours, employee shifts."""
    return aggregate_employee_activity(
        activity, "total_sales", "total_bills", "bill_rows"
    )


def merge_words(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge stored and new bitmaps of affected employee shifts, keeping old bits in `earlier`."""
    existing = semi_join_by_keys(stored, arrived, EMPLOYEE_SHIFT_KEY)
    combined = existing.withColumn("earlier", col("bits")).unionByName(
        arrived, allowMissingColumns=True
    )
    merged_bits = (bit_or(name).alias(name) for name in ("bits", "earlier"))
    return combined.groupBy(*EMPLOYEE_SHIFT_KEY, "word").agg(*merged_bits)


def compute_workload_increments(merged_bitmaps: DataFrame) -> DataFrame:
    """Count `employee_shifts` and `shift_bills` added by `merge_words`, per tenant and daypart."""
    new_bills = bit_count("bits") - coalesce(bit_count("earlier"), lit(0))
    shifts = merged_bitmaps.groupBy(*EMPLOYEE_SHIFT_KEY).agg(
        (count("earlier") == 0).alias("is_new"), F.sum(new_bills).alias("new_bills")
    )
    return shifts.groupBy("client_id", "daypart").agg(
        count_if("is_new").alias("employee_shifts"),
        F.sum("new_bills").alias("shift_bills"),
    )


def filter_known_employees(shifts: DataFrame) -> DataFrame:
    """Keep shifts with a non-null `employee_id`; only these count toward productivity."""
    return shifts.filter(col("employee_id").isNotNull())


def compute_productivity(shifts: DataFrame) -> DataFrame:
    """Compute the employee shift count and mean bills per shift for each tenant and daypart."""
    return (
        filter_known_employees(shifts)
        .groupBy("client_id", "daypart")
        .agg(
            count("*").alias("employee_shifts"),
            avg("bills_per_employee").alias("avg_bills_per_staff"),
        )
    )


def compute_headcount(activity: DataFrame) -> DataFrame:
    """Count each tenant's employees with a bill in operating hours. Null ids count as one person."""
    employees = (
        filter_operating_hours(activity).select("client_id", "employee_id").distinct()
    )
    return employees.groupBy("client_id").agg(
        count("employee_id").alias("known_employees"), count("*").alias("max_staff")
    )


def summarize_workforce(shifts: DataFrame) -> DataFrame:
    """Aggregate shifts into one row of staff planning inputs per tenant, in a single pass.

    Each row has the tenant's `last_date`, its headcount `max_staff`, and a `workload` map from
    daypart to the number of employee `shifts` and the `bills` handled in them.
    """

    def get_daypart_bills(daypart: str) -> Column:
        condition = (col("daypart") == daypart) & col("employee_id").isNotNull()
        return when(condition, col("bills_per_employee"))

    employees = shifts.groupBy("client_id", "employee_id").agg(
        F.max("date").alias("last_date"),
        *(count(get_daypart_bills(name)).alias(f"{name}_shifts") for name in DAYPARTS),
        *(F.sum(get_daypart_bills(name)).alias(f"{name}_bills") for name in DAYPARTS),
    )
    workloads = [
        struct(
            F.sum(f"{name}_shifts").alias("shifts"),
            F.sum(f"{name}_bills").alias("bills"),
        )
        for name in DAYPARTS
    ]
    return employees.groupBy("client_id").agg(
        F.max("last_date").alias("last_date"),
        count("*").alias("max_staff"),
        map_from_arrays(lit(list(DAYPARTS)), array(*workloads)).alias("workload"),
    )


def aggregate_shift_staffing(shifts: DataFrame) -> DataFrame:
    """Compute each shift's `total_bills` and `actual_staff`, the count of known employees."""
    return shifts.groupBy(*SHIFT_KEYS).agg(
        F.sum("total_bills").alias("total_bills"),
        count("employee_id").alias("actual_staff"),
    )


def aggregate_employee_totals(shifts: DataFrame) -> DataFrame:
    """Count each known employee's `shifts` and `bills` per daypart."""
    return (
        filter_known_employees(shifts)
        .groupBy("client_id", "daypart", "employee_id")
        .agg(count("*").alias("shifts"), F.sum("bills_per_employee").alias("bills"))
    )


def rank_employees(totals: DataFrame) -> DataFrame:
    """Rank `aggregate_employee_totals` rows by bills per shift within each tenant and daypart."""
    rank_keys = ["client_id", "daypart", "avg_bills"]
    daypart_window = tenant_window("daypart")
    averages = totals.withColumn("avg_bills", col("bills") / col("shifts"))
    daypart_avg = F.sum("bills").over(daypart_window) / F.sum("shifts").over(
        daypart_window
    )
    rank = rank_from_counts(col("tied"), daypart_window.orderBy(desc("avg_bills")))
    rankings = (
        averages.groupBy(*rank_keys)
        .agg(
            count("*").alias("tied"),
            *(F.sum(name).alias(name) for name in ("bills", "shifts")),
        )
        .select(
            *rank_keys,
            try_divide("avg_bills", daypart_avg).alias("relative_productivity"),
            rank.cast("int").alias("productivity_rank"),
        )
    )
    return averages.join(rankings, rank_keys, "left").select(
        "client_id",
        "daypart",
        "employee_id",
        "shifts",
        "avg_bills",
        "relative_productivity",
        "productivity_rank",
    )
