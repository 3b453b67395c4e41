"""A sales model pooled across all tenants, usable with as little as one day of history.

Tenants differ in size, so the model predicts a day's relative deviation from the tenant's rolling
median. It combines the tenant's own weekly seasonality and trend, and shrinks towards the pooled
seasonality for weekdays with few observations. Every day of the horizon is forecast directly from
the origin rather than recursively.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    collect_list,
    count,
    get,
    greatest,
    lead,
    least,
    lit,
    sort_array,
    when,
)

from tillcast.functions.linear import linear_prediction, weights_to_terms
from tillcast.functions.series import (
    date_asc_window,
    future_values_by_date,
    expanding_window,
    sorted_median,
    trailing_window,
)
from tillcast.models import ridge

FEATURES = (
    "own_weekday",
    "own_bias",
    "last_week",
    "last_four_weeks",
    *(f"shared_weekday_{weekday}" for weekday in range(7)),
)

LEVEL_ROWS = 28

# Clip deviations to this range so that one mistyped amount can't dominate the fit.
LOWEST_DEVIATION, HIGHEST_DEVIATION = -1.0, 2.0


def build_daily_features(daily: DataFrame, horizon: int) -> DataFrame:
    """Build each tenant's features as of the end of each day, with the subsequent `actuals`."""
    sales = F.col("total_sales").cast("double")
    level = F.col("level")
    with_level = (
        daily.withColumn(
            "recent", sort_array(collect_list(sales).over(trailing_window(LEVEL_ROWS)))
        )
        .withColumn("level", sorted_median(F.col("recent")))
        .withColumn("deviation", _deviation(sales))
    )
    clipped_sales = level + _scale() * F.col("deviation")
    weekday_deviations = [
        when(F.weekday("date") == day, F.col("deviation")) for day in range(7)
    ]
    return with_level.select(
        "client_id",
        F.col("date").alias("origin"),
        "level",
        avg("deviation").over(expanding_window()).alias("own_bias"),
        _deviation(avg(clipped_sales).over(trailing_window(7))).alias("last_week"),
        _deviation(avg(clipped_sales).over(trailing_window(LEVEL_ROWS))).alias(
            "last_four_weeks"
        ),
        array(
            *(F.sum(col).over(expanding_window()) for col in weekday_deviations)
        ).alias("weekday_sums"),
        array(
            *(count(col).over(expanding_window()) for col in weekday_deviations)
        ).alias("weekday_counts"),
        future_values_by_date(sales, horizon).alias("actuals"),
        lead("date").over(date_asc_window()).isNull().alias("is_last"),
    )


def fit_pooled(examples: DataFrame) -> DataFrame:
    """Fit the pooled model on daily features paired with a later `date` and its `actual_sales`.

    Returns at most one row.
    """
    values = [*_feature_values(), _deviation(F.col("actual_sales"))]
    names = [*FEATURES, "label"]
    training_data = examples.select(*values).toDF(*names)
    summary = training_data.agg(
        count("*").alias("examples"),
        lit([0.0] * len(names)).alias("anchor"),
        ridge.gram_matrix_sums([F.col(name) for name in names]).alias("sums"),
    )
    model = ridge.solve(summary.filter(F.col("examples") > 0), ridge.DEFAULT_PENALTY)
    return model.select(
        "intercept", weights_to_terms(F.col("weights"), FEATURES).alias("terms")
    )


def pooled_prediction(model: DataFrame) -> Column:
    """Predict sales on `date` from daily features, using the rolling median if `model` is empty."""
    model_row = model.first()
    if model_row is None:
        return F.col("level")
    weights = dict(model_row.terms)
    ordered_weights = lit([weights[name] for name in FEATURES])
    deviation = linear_prediction(
        lit(model_row.intercept), ordered_weights, _feature_values()
    )
    return F.col("level") + _scale() * deviation


def _feature_values() -> list[Column]:
    weekday = F.weekday("date")
    shrinkage = 1 / (get("weekday_counts", weekday) + 1)
    return [
        coalesce(get("weekday_sums", weekday), lit(0.0)) * shrinkage,
        F.col("own_bias"),
        F.col("last_week"),
        F.col("last_four_weeks"),
        *(when(weekday == day, shrinkage).otherwise(0.0) for day in range(7)),
    ]


def _scale() -> Column:
    return greatest(F.abs("level"), lit(1.0))


def _deviation(sales: Column) -> Column:
    relative_deviation = (sales - F.col("level")) / _scale()
    return least(
        greatest(relative_deviation, lit(LOWEST_DEVIATION)), lit(HIGHEST_DEVIATION)
    )
