"""Feature engineering, training and forecasting jobs for daily sales."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.features import SALES_FEATURES, feature_vector
from tillcast.models.estimators import EstimatorFactory
from tillcast.models.scoring import SALES, sales_scorer
from tillcast.operators import forecast, sales
from tillcast.operators.activity import DAY_KEYS
from tillcast.operators.holdout import HOLDOUT_DATES, HORIZON_DAYS
from tillcast.operators.relational import filter_by_tenants
from tillcast.operators.roster import SHORT_HISTORY, roster, served, skipped
from tillcast.plans import steps
from tillcast.sources.inputs import Inputs, Source
from tillcast.sources.outputs import Outputs
from tillcast.workspace import materialize, meanwhile


def sales_training(
    spark: SparkSession,
    source: Source | str,
    output_dir: str | None = None,
    *,
    estimator: EstimatorFactory | None = None,
    past_only: bool = False,
) -> DataFrame:
    """Train, evaluate and publish a sales model for each selected tenant with at least 37 dates.

    Exports each tenant's daily sales and features, delivers its model and six-line accuracy report,
    and reports skipped tenants. Returns the holdout week with the published model's predictions
    and six evaluation metrics.

    By default, a day's rolling features include its own total. This target leakage makes the
    metrics optimistic and is flagged in the accuracy table. With `past_only`, training uses only
    data available at forecast time.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    return steps.train_sales(
        _get_selected_daily_totals(inputs),
        inputs.selected,
        outputs,
        estimator,
        past_only,
    )


def sales_forecast(
    spark: SparkSession,
    source: Source | str,
    output_dir: str | None = None,
    *,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast next week's sales with each selected tenant's published model.

    The forecast is recursive: each prediction is used in the next day's features. Exports a CSV
    file per tenant and reports tenants skipped for having fewer than 43 dates or no usable model.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    scorer = inputs.sales_scorer
    origins = forecast.latest_origins(inputs.daily)
    tenants = materialize(
        roster(inputs.selected, origins, SHORT_HISTORY, scorer.models)
    )
    with meanwhile(
        spark, partial(outputs.report, "sales_forecast_skipped", skipped(tenants))
    ):
        predictions = steps.issue_forecast(
            served(tenants), scorer, outputs.sales_forecast, horizon
        )
    return predictions.select(*DAY_KEYS, "predicted_sales")


def sales_train_and_forecast(
    spark: SparkSession,
    source: Source | str,
    output_dir: str | None = None,
    *,
    estimator: EstimatorFactory | None = None,
    past_only: bool = False,
    holdout: int = HOLDOUT_DATES,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Train and publish each selected tenant's sales model, then reload it and forecast sales.

    As in `sales_training`, the last `holdout` dates are held out. Pass 0 to train on all history.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    daily = materialize(forecast.with_ages(_get_selected_daily_totals(inputs)))
    examples = sales.build_sales_examples(daily, past_only, holdout)
    models = steps.publish_models(SALES, examples, outputs, estimator)
    scorer = sales_scorer(models, estimator is not None)
    origins = scorer.attach(forecast.latest_origins(daily))
    predictions = steps.issue_forecast(origins, scorer, outputs.sales_forecast, horizon)
    return predictions.select(*DAY_KEYS, "horizon", "predicted_sales")


def daily_sales(
    spark: SparkSession, source: Source | str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by tenant and calendar day, and export each tenant's series as CSV."""
    inputs = Inputs(spark, source)
    export = Outputs(spark, output_dir).daily_sales
    series = sales.add_calendar_columns(materialize(inputs.daily))
    export.replace_all(series, inputs.source.tenants)
    return series.withColumn("total_sales", col("total_sales").cast("double"))


def sales_features(
    spark: SparkSession, source: Source | str, output_dir: str | None = None
) -> DataFrame:
    """Build daily lag and rolling-window features for every tenant and export them as CSV."""
    inputs = Inputs(spark, source)
    export = Outputs(spark, output_dir).sales_features
    features = materialize(sales.build_feature_table(inputs.daily))
    export.replace_all(features, inputs.source.tenants)
    return features


def sales_features_leak_free(spark: SparkSession, source: Source | str) -> DataFrame:
    """Build features from prior days only to avoid target leakage. Warm-up days are dropped."""
    features = sales.build_complete_features(
        Inputs(spark, source).daily, past_only=True
    )
    return features.select(*DAY_KEYS, "total_sales", *SALES_FEATURES)


def sales_features_calendar_days(
    spark: SparkSession, source: Source | str
) -> DataFrame:
    """Build features with closed days zero-filled, so a lag of 7 is always the same weekday."""
    features = sales.with_features(sales.fill_closed_days(Inputs(spark, source).daily))
    return features.select(*DAY_KEYS, "observed", "total_sales", *sales.WINDOW_COLUMNS)


def sales_training_set(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return labelled feature vectors per tenant and day, with the last week held out."""
    features = feature_vector(SALES_FEATURES).alias("features")
    examples = sales.build_sales_examples(Inputs(spark, source).daily)
    return examples.select(*DAY_KEYS, features, "total_sales", "split")


def next_day_features(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return model-agnostic features for predicting each tenant's next day."""
    return forecast.next_day_rows(forecast.latest_origins(Inputs(spark, source).daily))


def sales_forecast_contributions(
    spark: SparkSession, source: Source | str
) -> DataFrame:
    """Break down the next-day forecast by term for each selected tenant with a linear model.

    A tenant's contributions sum to the prediction for its first forecast day.
    """
    inputs = Inputs(spark, source)
    features = forecast.next_day_rows(
        forecast.latest_origins(_get_selected_daily_totals(inputs))
    )
    return forecast.term_contributions(sales_scorer(inputs.models).attach(features))


def sales_history_with_forecast(spark: SparkSession, source: Source | str) -> DataFrame:
    """Append next week's forecast to each selected tenant's daily sales, for use in dashboards."""
    inputs = Inputs(spark, source)
    daily = materialize(_get_selected_daily_totals(inputs))
    return forecast.append_forecast(
        daily, forecast.forecast_sales(daily, inputs.sales_scorer)
    )


def sales_forecast_intervals(
    spark: SparkSession, source: Source | str, *, coverage: float = 0.8
) -> DataFrame:
    """Compute daily prediction intervals from each tenant's past errors at the same horizon.

    Each interval covers the `coverage` fraction of those errors. It is null if there are fewer
    than 20 errors.
    """
    inputs = Inputs(spark, source)
    backtest = forecast.replay_forecasts(
        _get_selected_daily_totals(inputs), inputs.sales_scorer
    )
    return forecast.forecast_intervals(backtest, coverage)


def sales_period_rollup(spark: SparkSession, source: Source | str) -> DataFrame:
    """Roll up daily sales to ISO weeks and months, per tenant and across all tenants."""
    return sales.aggregate_sales_by_period(Inputs(spark, source).daily)


def daypart_sales_mix(spark: SparkSession, source: Source | str) -> DataFrame:
    """Aggregate each tenant's sales by daypart, including overnight sales that staffing ignores."""
    return sales.aggregate_sales_by_daypart(Inputs(spark, source).activity)


def _get_selected_daily_totals(inputs: Inputs) -> DataFrame:
    """Filter to selected tenants after aggregation, so the join doesn't shuffle bills by tenant."""
    return filter_by_tenants(inputs.daily, inputs.selected)
