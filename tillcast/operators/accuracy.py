"""How well models, and simple rules, predict each tenant's latest week."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    create_map,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tillcast.functions.features import SALES_FEATURES, WARM_UP_ROWS
from tillcast.functions.metrics import METRIC_LABELS, error_metrics, report_line
from tillcast.functions.series import date_asc_window, tenant_window, expanding_window
from tillcast.models.ridge import CONSTANT_FEATURE_TOLERANCE
from tillcast.models.scoring import DEMAND, SALES, Scorer
from tillcast.operators.holdout import TEST, TRAIN, get_test_split, split_holdout
from tillcast.operators.relational import alias_columns, with_row_number
from tillcast.operators.sales import with_features

_VERSION_SALTS = 1024


def score_holdout(examples: DataFrame, scorer: Scorer) -> DataFrame:
    """Predict the held-out rows from their observed features."""
    return scorer.score(get_test_split(examples))


def holdout_metrics(
    examples: DataFrame, scorer: Scorer, keys: Sequence[str] = ("client_id",)
) -> DataFrame:
    """The number of `test_rows` and the six standard figures of each model."""
    metrics = error_metrics(col(scorer.label), col(scorer.output))
    scored = score_holdout(examples, scorer)
    return scored.groupBy(*keys).agg(
        count("*").alias("test_rows"), *alias_columns(metrics)
    )


def evaluate_holdout(
    examples: DataFrame, scorer: Scorer, keys: Sequence[str]
) -> DataFrame:
    """Each held-out row with its prediction and the six standard figures of its tenant."""
    metrics = error_metrics(col(scorer.label), col(scorer.output), tenant_window())
    scored = score_holdout(examples, scorer)
    return scored.select(
        *keys, scorer.label, "train_rows", scorer.output, *alias_columns(metrics)
    )


def union_task_results(sales: DataFrame, demand: DataFrame) -> DataFrame:
    """Stack a sales and a demand result of the same shape, told apart by `task`."""
    sales = sales.withColumn("task", lit(SALES))
    demand = demand.withColumn("task", lit(DEMAND))
    return sales.unionByName(demand)


def format_report_lines(metrics: DataFrame) -> DataFrame:
    """Six numbered lines of text for each row of figures per tenant and task."""
    lines = [
        struct(
            lit(number).alias("line_no"),
            lit(label).alias("label"),
            col(metric).alias("metric_value"),
            report_line(metric, col(metric)).alias("report_line"),
        )
        for number, (metric, label) in enumerate(METRIC_LABELS.items(), start=1)
    ]
    return metrics.select("client_id", "task", inline(array(*lines)))


def baseline_metrics(daily: DataFrame) -> DataFrame:
    """Holdout accuracy of repeating the day before, the week before, or the last week's mean."""
    rules = {
        "previous_day": "lag_1",
        "previous_week": "lag_7",
        "trailing_mean": "rolling_mean_7",
    }
    days = with_features(daily, past_only=True).withColumn(
        "place", row_number().over(date_asc_window())
    )
    held_out = get_test_split(split_holdout(days.filter(col("place") > WARM_UP_ROWS)))
    predictions = [col(feature).alias(rule) for rule, feature in rules.items()]
    metrics = error_metrics(col("total_sales"), col("predicted_sales"))
    return (
        held_out.unpivot(
            ["client_id", "total_sales"], predictions, "baseline", "predicted_sales"
        )
        .groupBy("client_id", "baseline")
        .agg(
            count("*").alias("test_rows"),
            *alias_columns(metrics, "mae", "mse", "rmse", "r2", "mape")
        )
    )


def errors_by_horizon(replayed: DataFrame) -> DataFrame:
    """How the error of replayed sales forecasts grows with the days ahead."""
    scored = replayed.filter(col("actual_sales").isNotNull())
    summary = _error_summary(col("actual_sales"), col("predicted_sales"), "forecasts")
    return scored.groupBy("client_id", "horizon").agg(*summary)


def backtest_cell_means(demand: DataFrame) -> DataFrame:
    """Predict every shift by the mean of the same weekday and daypart on all earlier dates."""
    earlier_mean = avg("total_bills").over(
        expanding_window("day_of_week", "daypart", skip=1)
    )
    scored = demand.withColumn("predicted_bills", earlier_mean).dropna(
        subset="predicted_bills"
    )
    summary = _error_summary(col("total_bills"), col("predicted_bills"), "scored_rows")
    return scored.groupBy("client_id", "daypart").agg(*summary)


def version_errors(examples: DataFrame, versions: Scorer) -> DataFrame:
    """The holdout `mae` of each of a tenant's many models.

    A salt spreads those models over tasks, and the few held-out rows go to every salt in use.
    """
    share = ["client_id", "salt"]
    models = versions.models.withColumn(
        "salt", pmod(F.hash("upload_id"), _VERSION_SALTS)
    )
    held_out = get_test_split(examples).join(
        models.select(*share).distinct(), "client_id"
    )
    metrics = error_metrics(col(versions.label), versions.prediction)
    scored = models.join(held_out, share)
    return scored.groupBy("client_id", "upload_id").agg(*alias_columns(metrics, "mae"))


def rank_versions(errors: DataFrame, current: DataFrame) -> DataFrame:
    """Order each tenant's uploads for a task by `mae`, the newer first on a tie."""
    best_first = [F.round("mae", 4), desc("upload_id")]
    ranked = with_row_number(errors, "version_rank", ["client_id", "task"], best_first)
    marked = current.select("upload_id", lit(True).alias("is_current"))
    return ranked.join(marked, "upload_id", "left").select(
        "upload_id",
        "client_id",
        "task",
        "mae",
        col("is_current").isNotNull().alias("is_current"),
        col("version_rank").cast("int"),
    )


def profile_features(examples: DataFrame) -> DataFrame:
    """Per tenant and sales feature: its spread, its drift into the holdout and its signal."""

    def within(split: str, column: str) -> Column:
        return when(col("split") == split, col(column))

    values = create_map(
        *(part for name in SALES_FEATURES for part in (lit(name), col(name)))
    )
    value = within(TRAIN, "value")
    label = within(TRAIN, "total_sales")
    spread = stddev_pop(value)
    label_spread = stddev_pop(label)
    correlation = try_divide(covar_pop(value, label), spread * label_spread)
    both_vary = least(spread, label_spread) >= CONSTANT_FEATURE_TOLERANCE
    return (
        examples.select("*", explode(values).alias("feature", "value"))
        .groupBy("client_id", "feature")
        .agg(
            avg(value).alias("train_mean"),
            when(spread >= CONSTANT_FEATURE_TOLERANCE, spread)
            .otherwise(0.0)
            .alias("train_stddev"),
            avg(within(TEST, "value")).alias("test_mean"),
            when(both_vary, correlation).alias("label_correlation"),
        )
        .dropna(subset="train_mean")
    )


def _error_summary(actual: Column, predicted: Column, count_name: str) -> list[Column]:
    return [
        count("*").alias(count_name),
        avg(actual).alias("mean_actual"),
        avg(predicted).alias("mean_predicted"),
        *alias_columns(error_metrics(actual, predicted), "mae", "rmse"),
    ]
