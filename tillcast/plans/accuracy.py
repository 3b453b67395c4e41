"""Jobs that evaluate the accuracy of published models and staffing plans across all tenants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.models.scoring import demand_scorer, sales_scorer
from tillcast.operators import accuracy
from tillcast.operators.activity import DAY_KEYS, shift_totals
from tillcast.operators.demand import aggregate_shift_demand
from tillcast.operators.forecast import replay_forecasts
from tillcast.operators.holdout import split_holdout
from tillcast.operators.sales import daily_totals, build_sales_examples
from tillcast.operators.staffing import backtest_plan
from tillcast.sources import schemas
from tillcast.sources.deliveries import REPORT
from tillcast.sources.inputs import Inputs, Source
from tillcast.sources.outputs import Outputs
from tillcast.workspace import materialize


def sales_holdout_scores(spark: SparkSession, source: Source | str) -> DataFrame:
    """Score each tenant's holdout week with its published sales model and add daily residuals."""
    inputs = Inputs(spark, source)
    scored = accuracy.score_holdout(
        build_sales_examples(inputs.daily), inputs.sales_scorer
    )
    residual = col("total_sales") - col("predicted_sales")
    return scored.select(
        *DAY_KEYS, "total_sales", "predicted_sales", residual.alias("residual")
    )


def sales_model_metrics(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compute the six accuracy metrics for each published sales model on its holdout week."""
    inputs = Inputs(spark, source)
    return accuracy.holdout_metrics(
        build_sales_examples(inputs.daily), inputs.sales_scorer
    )


def demand_model_metrics(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compute the six accuracy metrics for each published demand model on its holdout week."""
    inputs = Inputs(spark, source)
    return accuracy.holdout_metrics(split_holdout(inputs.demand), inputs.demand_scorer)


def metrics_report(
    spark: SparkSession, source: Source | str, output_dir: str | None = None
) -> DataFrame:
    """Write a six-line accuracy report for every tenant and model, and return its lines."""
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    sales, demand = _build_sales_and_demand_examples(inputs)
    metrics = accuracy.union_task_results(
        accuracy.holdout_metrics(sales, inputs.sales_scorer),
        accuracy.holdout_metrics(demand, inputs.demand_scorer),
    )
    metrics = materialize(metrics)
    outputs.deliveries.write(metrics, REPORT)
    return accuracy.format_report_lines(metrics)


def model_version_ranking(spark: SparkSession, source: Source | str) -> DataFrame:
    """Rank all uploaded model versions on the holdout week to detect accuracy regressions."""
    inputs = Inputs(spark, source)
    versions = schemas.conform_to_schema(inputs.uploads, schemas.MODELS)
    sales, demand = _build_sales_and_demand_examples(inputs)
    errors = accuracy.union_task_results(
        accuracy.version_errors(sales, sales_scorer(versions)),
        accuracy.version_errors(demand, demand_scorer(versions)),
    )
    return accuracy.rank_versions(materialize(errors), inputs.models)


def sales_baseline_metrics(spark: SparkSession, source: Source | str) -> DataFrame:
    """Evaluate naive baselines on the holdout week for comparison with each tenant's model."""
    return accuracy.baseline_metrics(Inputs(spark, source).daily)


def sales_feature_profile(spark: SparkSession, source: Source | str) -> DataFrame:
    """Profile each tenant's sales features for predictive signal and recent drift."""
    return accuracy.profile_features(build_sales_examples(Inputs(spark, source).daily))


def sales_forecast_backtest(spark: SparkSession, source: Source | str) -> DataFrame:
    """Backtest the forecast from every historical day to measure error by horizon."""
    inputs = Inputs(spark, source)
    forecasts = replay_forecasts(inputs.daily, inputs.sales_scorer)
    return accuracy.errors_by_horizon(forecasts)


def demand_backtest(spark: SparkSession, source: Source | str) -> DataFrame:
    """Backtest how well weekday and daypart alone predict demand over the full history."""
    return accuracy.backtest_cell_means(Inputs(spark, source).demand)


def staffing_plan_backtest(spark: SparkSession, source: Source | str) -> DataFrame:
    """Backtest the staffing plan against actual staffing for the last week."""
    inputs = Inputs(spark, source)
    return backtest_plan(materialize(inputs.employee_shifts), inputs.demand_scorer)


def _build_sales_and_demand_examples(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Build sales and demand examples in a single pass over the bills.

    A tenant's shift count is bounded by its date range, so partitioning by tenant is safe.
    Downstream aggregations and windows then need no further shuffle.
    """
    activity = materialize(shift_totals(inputs.activity)).repartition("client_id")
    return build_sales_examples(daily_totals(activity)), split_holdout(
        aggregate_shift_demand(activity)
    )
