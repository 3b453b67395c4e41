"""Demand aggregation (bills per daypart) and feature encoding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    lit,
    posexplode,
    row_number,
    sort_array,
    weekday,
)

from tillcast.functions.features import demand_vector
from tillcast.functions.series import date_asc_window, tenant_window
from tillcast.functions.timeparts import DAYPARTS, daypart, following_days
from tillcast.operators.activity import (
    DAY_KEYS,
    SHIFT_KEYS,
    filter_operating_hours,
    roll_up,
)
from tillcast.operators.holdout import HORIZON_DAYS


def aggregate_shift_demand(activity: DataFrame) -> DataFrame:
    """Count bills with a non-null id, including duplicates, for each shift with activity."""
    return (
        filter_operating_hours(activity)
        .groupBy(*SHIFT_KEYS)
        .agg(
            F.sum("total_bills").alias("total_bills"),
            weekday("date").alias("day_of_week"),
        )
    )


def encode_demand(demand: DataFrame) -> DataFrame:
    """Add each tenant's daypart `vocabulary` and the `features` vector encoded with it."""
    vocabulary = sort_array(collect_set("daypart").over(tenant_window()))
    return demand.withColumn("vocabulary", vocabulary).withColumn(
        "features", _feature_vector()
    )


def generate_future_shifts(
    tenants: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Explode each row by day and daypart after its `last_date`, numbering `slot` from 1."""
    future_dates = following_days(col("last_date"), horizon)
    slot = col("day") * len(DAYPARTS) + col("meal") + 1
    return (
        tenants.select("*", posexplode(future_dates).alias("day", "date"))
        .select("*", posexplode(lit(list(DAYPARTS))).alias("meal", "daypart"))
        .withColumns({"slot": slot, "day_of_week": weekday("date")})
        .drop("day", "meal")
    )


def encode_future_shifts(activity: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return each tenant's future shifts, encoding `features` with its historical vocabulary."""
    tenants = (
        filter_operating_hours(activity)
        .groupBy("client_id", "daypart")
        .agg(F.max("date").alias("last_date"))
        .groupBy("client_id")
        .agg(
            F.max("last_date").alias("last_date"),
            sort_array(collect_list("daypart")).alias("vocabulary"),
        )
    )
    return generate_future_shifts(tenants, horizon).select(
        *SHIFT_KEYS, "slot", _feature_vector().alias("features")
    )


def aggregate_hourly_demand(activity: DataFrame) -> DataFrame:
    """Sum bills by weekday and hour, average per trading day, and flag each daypart's peak hour."""
    weekday_window = tenant_window("day_of_week")
    peak_window = tenant_window("day_of_week", "daypart").orderBy(
        desc("total_bills"), "hour"
    )
    return (
        roll_up(activity, *DAY_KEYS, "hour")
        .withColumn("day_of_week", weekday("date"))
        .withColumn("day_number", dense_rank().over(date_asc_window("day_of_week")))
        .groupBy("client_id", "day_of_week", "hour")
        .agg(
            daypart(col("hour")).alias("daypart"),
            F.sum("total_bills").alias("total_bills"),
            F.max("day_number").alias("day_number"),
        )
        .withColumns(
            {
                "avg_bills": col("total_bills")
                / F.max("day_number").over(weekday_window),
                "is_peak": row_number().over(peak_window) == 1,
            }
        )
        .drop("day_number")
    )


def _feature_vector() -> Column:
    return demand_vector(col("vocabulary"))
