"""Window specs and helpers for per-tenant daily time series.

These windows are only applied to rows already aggregated by date, so partition size is bounded by
the date range regardless of how many bills a tenant has.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    desc,
    get,
    map_from_entries,
    shiftright,
    struct,
)


def tenant_window(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by tenant and any additional `partition_cols`."""
    return Window.partitionBy("client_id", *partition_cols)


def date_asc_window(*partition_cols: str) -> WindowSpec:
    """Return a tenant window ordered by date ascending."""
    return tenant_window(*partition_cols).orderBy("date")


def date_desc_window() -> WindowSpec:
    """Return a tenant window ordered by date descending."""
    return tenant_window().orderBy(desc("date"))


def trailing_window(num_rows: int, skip: int = 0) -> WindowSpec:
    """Return a window frame of `num_rows` rows ending `skip` rows before the current row."""
    return date_asc_window().rowsBetween(1 - num_rows - skip, -skip)


def expanding_window(*partition_cols: str, skip: int = 0) -> WindowSpec:
    """Return a window frame from the partition start to `skip` rows before the current row."""
    return date_asc_window(*partition_cols).rowsBetween(
        Window.unboundedPreceding, -skip
    )


def future_values_by_date(value: Column, days: int) -> Column:
    """Build a date-to-value map covering every observed date in the next `days` days."""
    lookahead_window = date_asc_window().rowsBetween(1, days)
    return map_from_entries(collect_list(struct("date", value)).over(lookahead_window))


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array (exact for decimals), or null if it is empty."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
