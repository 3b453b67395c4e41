"""Daily sales aggregates, features and training examples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from tillcast.functions.features import LONGEST_WINDOW, SALES_FEATURES, window_features
from tillcast.functions.money import sum_money
from tillcast.functions.series import date_asc_window, tenant_window
from tillcast.functions.timeparts import CALENDAR_COLUMNS, calendar_features
from tillcast.operators.activity import DAY_KEYS, roll_up
from tillcast.operators.holdout import (
    HOLDOUT_DATES,
    split_holdout,
    with_train_row_count,
)
from tillcast.operators.relational import alias_columns

# Lag and rolling columns in the order of the exported feature table.
WINDOW_COLUMNS = (
    "lag_1",
    "lag_7",
    "rolling_mean_7",
    "rolling_std_7",
    "lag_14",
    "rolling_mean_14",
    "rolling_mean_30",
)
FEATURE_TABLE_COLUMNS = (*DAY_KEYS, "total_sales", *CALENDAR_COLUMNS, *WINDOW_COLUMNS)

# Report labels for each value of `past_only`.
FEATURE_MODES = {False: "includes_label", True: "past_only"}

# The warm-up ends once this feature is non-null.
_LAST_FEATURE = f"rolling_mean_{LONGEST_WINDOW}"


def daily_totals(activity: DataFrame) -> DataFrame:
    """Compute exact `total_sales` and `bill_rows` for each tenant and date with bills."""
    return roll_up(activity, *DAY_KEYS).drop("total_bills")


def add_calendar_columns(daily: DataFrame) -> DataFrame:
    """Return daily sales with calendar feature columns."""
    return daily.select(
        *DAY_KEYS, "total_sales", *alias_columns(calendar_features(col("date")))
    )


def with_features(daily: DataFrame, past_only: bool = False) -> DataFrame:
    """Add calendar, lag and rolling columns. Lags and windows are row-based and skip closed days.

    Unless `past_only` is set, a day's rolling values include its own total.
    """
    total_sales = col("total_sales")
    features = {
        **calendar_features(col("date")),
        **window_features(total_sales, past_only),
    }
    return daily.withColumns(features).withColumn(
        "total_sales", total_sales.cast("double")
    )


def build_feature_table(daily: DataFrame) -> DataFrame:
    """Build features for every day, including the warm-up period."""
    return with_features(daily).select(*FEATURE_TABLE_COLUMNS)


def build_complete_features(daily: DataFrame, past_only: bool = False) -> DataFrame:
    """Build features and drop the warm-up days, whose features are incomplete."""
    return _drop_warm_up_rows(with_features(daily, past_only))


def build_sales_examples(
    daily: DataFrame, past_only: bool = False, holdout_dates: int = HOLDOUT_DATES
) -> DataFrame:
    """Build daily examples with the label `total_sales`, `SALES_FEATURES` and a holdout `split`."""
    return build_examples_from_features(with_features(daily, past_only), holdout_dates)


def with_split(features: DataFrame, holdout_dates: int = HOLDOUT_DATES) -> DataFrame:
    """Add `split` (null on warm-up days) and `train_rows` to the feature rows."""
    split = when(col(_LAST_FEATURE).isNotNull(), col("split"))
    return with_train_row_count(
        split_holdout(features, holdout_dates).withColumn("split", split)
    )


def build_examples_from_features(
    features: DataFrame, holdout_dates: int = HOLDOUT_DATES
) -> DataFrame:
    """Build the same examples as `build_sales_examples` from precomputed features.

    An existing split from `with_split` is reused to avoid another shuffle.
    """
    examples = _drop_warm_up_rows(features)
    columns = (*DAY_KEYS, "total_sales", *SALES_FEATURES)
    if "train_rows" in examples.columns:
        return examples.select(*columns, "split", "train_rows")
    return split_holdout(examples.select(*columns), holdout_dates)


def fill_closed_days(daily: DataFrame) -> DataFrame:
    """Fill gaps in each tenant's date range with zero-sales rows where `observed` is false."""
    span_end = coalesce(date_sub(lead("date").over(date_asc_window()), 1), "date")
    spans = daily.withColumn("until", span_end)
    days = spans.withColumn("day", explode(sequence("date", "until")))
    is_observed = col("day") == col("date")
    return days.select(
        "client_id",
        col("day").alias("date"),
        is_observed.alias("observed"),
        when(is_observed, col("total_sales")).otherwise(0).alias("total_sales"),
    )


def aggregate_sales_by_period(daily: DataFrame) -> DataFrame:
    """Aggregate sales by ISO week and month, per tenant and overall (null `client_id`)."""
    periods = [
        struct(
            lit(unit).alias("period_type"), trunc("date", unit).alias("period_start")
        )
        for unit in ("week", "month")
    ]
    period_keys = ["period_type", "period_start"]
    return (
        daily.select("client_id", "total_sales", inline(array(*periods)))
        .groupingSets(
            [["client_id", *period_keys], period_keys], "client_id", *period_keys
        )
        .agg(
            count("*").alias("trading_days"),
            sum_money("total_sales").alias("total_sales"),
            F.max("total_sales").alias("best_day_sales"),
        )
    )


def aggregate_sales_by_daypart(activity: DataFrame) -> DataFrame:
    """Compute bills, sales and sales share per tenant and daypart, including off-hours."""
    sales = col("total_sales").cast("double")
    tenant_sales = F.sum("total_sales").over(tenant_window()).cast("double")
    return (
        activity.groupBy("client_id", "daypart")
        .agg(
            F.sum("total_bills").alias("total_bills"),
            sum_money("total_sales").alias("total_sales"),
            count("total_sales").alias("amounts"),
        )
        .withColumns(
            {
                "avg_bill_total": try_divide(sales, col("amounts")),
                "sales_share": try_divide(sales, tenant_sales),
            }
        )
        .drop("amounts")
    )


def _drop_warm_up_rows(features: DataFrame) -> DataFrame:
    return features.dropna(subset=_LAST_FEATURE)
