"""Planning pipeline steps, from ingesting source bills to publishing results.

These are shared by standalone jobs, chained jobs and resumable runs. Each step overwrites data
only for the tenants it processes, so it is safe to rerun.
"""

from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from tillcast.functions.metrics import METRICS
from tillcast.functions.staffing import MIN_STAFF
from tillcast.models.estimators import EstimatorFactory
from tillcast.models.scoring import DEMAND, SALES, Scorer, demand_scorer, sales_scorer
from tillcast.models.training import train_demand_models, train_sales_models
from tillcast.operators.accuracy import evaluate_holdout
from tillcast.operators.activity import DAY_KEYS, SHIFT_KEYS
from tillcast.operators.forecast import forecast_origins
from tillcast.operators.holdout import (
    HORIZON_DAYS,
    split_holdout,
    get_train_split,
    with_train_row_count,
)
from tillcast.operators.relational import filter_by_tenants_salted
from tillcast.operators.roster import untrained
from tillcast.operators.sales import (
    FEATURE_MODES,
    build_examples_from_features,
    build_sales_examples,
    with_features,
    with_split,
)
from tillcast.operators.staffing import plan_shifts
from tillcast.sources.database import Database
from tillcast.sources.deliveries import MODEL, REPORT
from tillcast.sources.model_store import ModelStore
from tillcast.sources.outputs import Outputs
from tillcast.sources.tenant_folders import TenantCsv
from tillcast.workspace import materialize, meanwhile

_TRAINERS = {SALES: train_sales_models, DEMAND: train_demand_models}


def land_bills(bills: DataFrame, tenants: DataFrame, outputs: Outputs) -> None:
    """Overwrite the landed bills of `tenants` and report row counts for excluded tenants."""
    counts = materialize(bills.groupBy("client_id").agg(count("*").alias("bill_rows")))
    # Anti-join against the excluded tenants, since there are far fewer of them than included ones.
    excluded_tenants = materialize(counts.join(tenants, "client_id", "left_anti"))
    outputs.landed_bills.replace(
        filter_by_tenants_salted(bills, excluded_tenants, "left_anti"),
        emptied=tenants.join(counts, "client_id", "left_anti"),
    )
    outputs.report("bills_left_out", excluded_tenants)


def land_tables(
    database: Database, tenants: DataFrame, outputs: Outputs, tables_per_job: int = 1000
) -> DataFrame:
    """Overwrite landed bills from each tenant's source table and return tenants that have one."""
    spark = outputs.spark
    matched = materialize(
        tenants.join(database.table_names(spark), "source_table", "left_semi")
    )
    tenant_ids = (
        row.client_id for row in matched.select("client_id").toLocalIterator()
    )
    for batch in batched(tenant_ids, tables_per_job):
        bills, empty_tenant_ids = database.read_bills(spark, batch)
        outputs.landed_bills.replace(
            bills, emptied=matched.filter(col("client_id").isin(empty_tenant_ids))
        )
    return matched


def publish_models(
    task: str,
    examples: DataFrame,
    outputs: Outputs,
    estimator: EstimatorFactory | None = None,
    run_id: str | None = None,
    store: ModelStore | None = None,
) -> DataFrame:
    """Fit models on the training split of a task's examples, then publish and reload them.

    Publishes to the live store unless `store` is given. Reports tenants whose regressor fails.
    """
    models = _TRAINERS[task](get_train_split(examples), estimator)
    if estimator is not None:
        has_error = col("error").isNotNull()
        outputs.report(
            f"{task}_fit_errors", models.filter(has_error).select("client_id", "error")
        )
        models = models.filter(~has_error)
    return (store or outputs.models).publish(models, run_id, task)


def train_sales(
    daily: DataFrame,
    tenants: DataFrame,
    outputs: Outputs,
    estimator: EstimatorFactory | None = None,
    past_only: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Export daily sales and features, train and deliver models, and return holdout scores."""
    exact_totals = daily.withColumn("exact_sales", col("total_sales"))
    features = materialize(with_split(with_features(exact_totals)))
    series = features.withColumn("total_sales", col("exact_sales")).drop(
        "split", "train_rows"
    )
    examples = (
        build_sales_examples(series, past_only)
        if past_only
        else build_examples_from_features(features)
    )
    with meanwhile(
        outputs.spark,
        partial(outputs.daily_sales.replace, series),
        partial(outputs.sales_features.replace, features),
    ):
        models = publish_models(SALES, examples, outputs, estimator, run_id)
        scorer = sales_scorer(models, estimator is not None)
        scores = materialize(evaluate_holdout(examples, scorer, DAY_KEYS))
        skipped = untrained(tenants, examples, scores)
        _deliver_training_results(
            SALES, models, scores, skipped, outputs, FEATURE_MODES[past_only]
        )
    return scores


def train_demand(
    demand: DataFrame,
    tenants: DataFrame,
    outputs: Outputs,
    estimator: EstimatorFactory | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Train and deliver the tenants' demand models, and return holdout scores."""
    examples = materialize(with_train_row_count(split_holdout(demand)))
    models = publish_models(DEMAND, examples, outputs, estimator, run_id)
    scores = materialize(evaluate_holdout(examples, demand_scorer(models), SHIFT_KEYS))
    _deliver_training_results(
        DEMAND, models, scores, untrained(tenants, examples, scores), outputs
    )
    return scores


def issue_forecast(
    origins: DataFrame, scorer: Scorer, export: TenantCsv, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute, export and return the forecast for origins with models attached.

    Materializing the small result is cheaper than planning the recursive forecast twice, and
    ensures regressors run only once.
    """
    forecast = materialize(forecast_origins(origins, scorer, horizon))
    export.replace(forecast)
    return forecast


def issue_plan(
    workforces: DataFrame,
    prediction: Column,
    export: TenantCsv,
    horizon: int = HORIZON_DAYS,
    buffer: float = 1.0,
    min_staff: int = MIN_STAFF,
) -> DataFrame:
    """Build, export and return the plan for materialized workforces with models attached."""
    plan = plan_shifts(workforces, prediction, horizon, buffer, min_staff)
    export.replace(plan)
    return plan


def _deliver_training_results(
    task: str,
    models: DataFrame,
    scores: DataFrame,
    skipped: DataFrame,
    outputs: Outputs,
    feature_mode: str | None = None,
) -> None:
    """Write each tenant's model and accuracy report, upsert metrics and report skipped tenants."""
    metrics = scores.select("client_id", "train_rows", *METRICS).distinct()
    task_metrics = metrics.withColumns(
        {"task": lit(task), "feature_mode": lit(feature_mode)}
    )
    with meanwhile(
        outputs.spark,
        partial(
            outputs.deliveries.write, models.join(metrics, "client_id"), MODEL, REPORT
        ),
        partial(outputs.report, f"{task}_training_skipped", skipped),
    ):
        outputs.training_metrics.upsert(task_metrics)
