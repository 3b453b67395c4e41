"""Feature engineering for the sales and demand models."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    get,
    least,
    lit,
    row_number,
    size,
    sqrt,
    stddev_samp,
    struct,
    transform,
    when,
)

from tillcast.functions.series import date_asc_window, expanding_window, trailing_window
from tillcast.functions.timeparts import DAYPARTS, daypart_index

# Lag offsets and rolling window sizes for daily sales, in rows.
LAGS = (1, 7, 14)
MEAN_WINDOWS = (7, 14, 30)
STD_WINDOW = 7
LONGEST_WINDOW = max(MEAN_WINDOWS)
WARM_UP_ROWS = LONGEST_WINDOW - 1

# Feature names in model input order.
SALES_FEATURES = (
    "day_of_week",
    "month",
    "lag_1",
    "lag_7",
    "lag_14",
    "rolling_mean_7",
    "rolling_mean_14",
    "rolling_mean_30",
    "rolling_std_7",
)
DEMAND_FEATURES = (
    "day_of_week",
    "daypart_Breakfast",
    "daypart_Dinner",
    "daypart_Lunch",
)


def sum_columns(cols: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, cols)


def feature_vector(col_names: Sequence[str]) -> Column:
    """Assemble the named columns into an array of doubles."""
    return array(*(col(name).cast("double") for name in col_names))


def window_features(amount: Column, exclude_current: bool = False) -> dict[str, Column]:
    """Build lag and rolling features for a daily decimal amount, null until enough rows exist.

    Rolling windows end at the current row, or at the previous row if `exclude_current` is set.
    Means use exact running totals and a single division, so the mean of a constant series equals
    its value exactly.
    """
    skip = int(exclude_current)
    value = amount.cast("double")
    available_rows = row_number().over(date_asc_window()) - skip
    running_cents = F.sum(amount * 100).over(expanding_window(skip=skip))

    def rolling_mean(n: int) -> Column:
        cents = running_cents - coalesce(
            F.lag(running_cents, n).over(date_asc_window()), lit(0)
        )
        return when(available_rows >= n, cents.cast("double") / (100 * n))

    rolling_std = stddev_samp(value).over(trailing_window(STD_WINDOW, skip))
    return {
        **{f"lag_{lag}": F.lag(value, lag).over(date_asc_window()) for lag in LAGS},
        **{f"rolling_mean_{n}": rolling_mean(n) for n in MEAN_WINDOWS},
        f"rolling_std_{STD_WINDOW}": when(available_rows >= STD_WINDOW, rolling_std),
    }


def history_features(history: Column) -> dict[str, Column]:
    """Build the next day's lag and rolling features from an array of totals, newest first.

    The array must cover the longest lag. If it is shorter than a rolling window, that mean uses
    all available values.
    """
    values = [get(history, index) for index in range(max(LAGS))]

    # Unroll short sums, which is faster than F.aggregate. Unrolling the longest one too would make
    # codegen fuse a week of forecast steps into one method too large for the JIT compiler.
    def rolling_mean(n: int) -> Column:
        if n <= len(values):
            return sum_columns(values[:n]) / n
        total = aggregate(F.slice(history, 1, n), lit(0.0), lambda acc, x: acc + x)
        return total / least(size(history), lit(n))

    # Shift by the first value to avoid catastrophic cancellation in the variance.
    deltas = [value - values[0] for value in values[1:STD_WINDOW]]
    sum_sq_dev = (
        sum_columns(delta**2 for delta in deltas)
        - sum_columns(deltas) ** 2 / STD_WINDOW
    )
    return {
        **{f"lag_{lag}": values[lag - 1] for lag in LAGS},
        **{f"rolling_mean_{n}": rolling_mean(n) for n in MEAN_WINDOWS},
        f"rolling_std_{STD_WINDOW}": sqrt(sum_sq_dev / (STD_WINDOW - 1)),
    }


def demand_features() -> list[Column]:
    """Build the `DEMAND_FEATURES` columns from `day_of_week` and `daypart`."""
    one_hot = [(col("daypart") == name).cast("double") for name in sorted(DAYPARTS)]
    return [col("day_of_week"), *one_hot]


def demand_vector(vocabulary: Column) -> Column:
    """Build a vector of the weekday and the daypart, one-hot encoded over the tenant's dayparts."""
    one_hot = transform(
        vocabulary, lambda name: (name == col("daypart")).cast("double")
    )
    return concat(feature_vector(["day_of_week"]), one_hot)


def weekday_daypart_pairs() -> Column:
    """Return an array of all 21 (day_of_week, daypart) pairs in `weekday_daypart_index` order."""
    pairs = (
        struct(lit(weekday).alias("day_of_week"), lit(name).alias("daypart"))
        for weekday in range(7)
        for name in DAYPARTS
    )
    return array(*pairs)


def weekday_daypart_index() -> Column:
    """Return the zero-based index of a row's (`day_of_week`, `daypart`) pair within the week."""
    return col("day_of_week") * len(DAYPARTS) + daypart_index(col("daypart"))
