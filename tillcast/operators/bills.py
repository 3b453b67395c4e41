"""Row-level transformations for inspecting individual bills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, weekday

from tillcast.functions import timeparts
from tillcast.functions.series import tenant_window
from tillcast.operators.relational import rank_from_counts


def add_time_columns(bills: DataFrame) -> DataFrame:
    """Return each bill with its parsed open time and derived time columns (null if unparseable)."""
    raw_open_time = col("bill_open_date_time")
    date = col("opened_at").cast("date")
    hour = F.hour("opened_at")
    opened_at = timeparts.open_time(raw_open_time).alias("opened_at")
    return bills.select("client_id", "bill_id", raw_open_time, opened_at).withColumns(
        {
            "date": date,
            "day_start": date.cast("timestamp_ntz"),
            "hour": hour,
            "day_of_week": weekday(date),
            "daypart": timeparts.daypart(hour),
        }
    )


def sort_and_rank_by_date_key(bills: DataFrame) -> DataFrame:
    """Sort bills by tenant and `date_key`, nulls first, and add a `date_rank` column."""
    rank = rank_from_counts(col("count"), tenant_window().orderBy("date_key"))
    date_ranks = (
        bills.groupBy("client_id", "date_key").count().withColumn("date_rank", rank)
    )
    join_condition = [
        col("bill.client_id") == col("day.client_id"),
        col("bill.date_key").eqNullSafe(col("day.date_key")),
    ]
    ranked = bills.alias("bill").join(date_ranks.alias("day"), join_condition, "left")

    # Salt the sort key with the source partition ID so Spark can split a single skewed date.
    salted = ranked.select("bill.*", "date_rank", spark_partition_id().alias("salt"))
    return salted.orderBy("client_id", "date_key", "salt").drop("salt")
