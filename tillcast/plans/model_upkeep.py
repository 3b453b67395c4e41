"""Jobs that publish, export, audit and retrain the models in the model store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillcast.models.scoring import DEMAND, SALES, can_score, is_usable
from tillcast.operators.accuracy import union_task_results
from tillcast.operators.activity import shift_totals
from tillcast.operators.demand import aggregate_shift_demand
from tillcast.operators.holdout import split_holdout, get_train_split
from tillcast.operators.model_audit import (
    MODEL_KEY,
    RETRAINED,
    audit_models,
    decide_retraining_actions,
)
from tillcast.operators.relational import filter_by_tenants
from tillcast.operators.sales import daily_totals, build_sales_examples
from tillcast.plans import steps
from tillcast.sources import schemas
from tillcast.sources.deliveries import MODEL
from tillcast.sources.inputs import Inputs, Source
from tillcast.sources.outputs import Outputs
from tillcast.workspace import materialize


def model_publish(
    spark: SparkSession, source: Source | str, output_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded models into the store and return its contents with a `usable` flag.

    The latest upload per tenant and task becomes the current model, even if it is unusable.
    Publishing is idempotent and order-independent.
    """
    store = Outputs(spark, output_dir).models
    store.publish_uploads(Inputs(spark, source).uploads)
    return store.read().select(*schemas.UPLOADS, is_usable().alias("usable"))


def model_export(
    spark: SparkSession, source: Source | str, output_dir: str | None = None
) -> DataFrame:
    """Export each selected tenant's usable models to its folder as JSON, for use outside Spark.

    Model files are cleared if the model is no longer usable or the tenant is no longer selected.
    If the source has a tenant filter, other tenants' files are unchanged. Returns the exported
    models, read back from their files.
    """
    inputs = Inputs(spark, source)
    deliveries = Outputs(spark, output_dir).deliveries
    models = materialize(
        filter_by_tenants(inputs.models.filter(is_usable()), inputs.selected)
    )
    deliveries.withdraw_models(models, inputs.source.tenants)
    deliveries.write(models, MODEL)
    return deliveries.models_of(models).select(*schemas.UPLOADS)


def model_store_audit(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find selected tenants whose model is missing, invalid or stored under the wrong task.

    `new_dates` counts the dates of history since the model was uploaded. A pickled regressor is
    marked `untrusted` if the source doesn't allow loading it, since no job would use it.
    """
    inputs = Inputs(spark, source)
    trust_estimators = inputs.source.trust_estimators
    audit = audit_models(
        inputs.selected, inputs.models, inputs.activity, trust_estimators
    )
    return audit.drop("observed_dates")


def stale_model_retraining(
    spark: SparkSession,
    source: Source | str,
    output_dir: str | None = None,
    *,
    max_new_dates: int = 7,
    run_id: str | None = None,
) -> DataFrame:
    """Retrain only the models that are missing, unusable or stale by `max_new_dates` dates.

    Current uploads are upserted into the store first. Each model's action is then decided and
    logged once per run. A restart resumes the given `run_id`, or the last unfinished run by
    default: it reuses the logged actions and trains only the models the run has not yet published.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    with outputs.run(
        "stale_model_retraining", inputs.source.tenants, run_id
    ) as active_run_id:
        return _retrain(inputs, outputs, max_new_dates, active_run_id)


def _retrain(
    inputs: Inputs, outputs: Outputs, max_new_dates: int, run_id: str
) -> DataFrame:
    store = outputs.models
    trust_estimators = inputs.source.trust_estimators
    selected = materialize(inputs.selected)
    activity = materialize(filter_by_tenants(shift_totals(inputs.activity), selected))

    log = outputs.retraining_log
    is_current_run = col("run_id") == run_id
    unlogged_tenants = selected.join(
        log.read().filter(is_current_run), "client_id", "left_anti"
    )
    if not (log.version and unlogged_tenants.isEmpty()):
        store.publish_uploads(inputs.uploads)
        audit = audit_models(unlogged_tenants, store.read(), activity, trust_estimators)
        log.upsert(
            decide_retraining_actions(audit, max_new_dates).withColumn(
                "run_id", lit(run_id)
            )
        )
    actions = filter_by_tenants(log.read().filter(is_current_run), selected)

    models_to_retrain = actions.filter(col("action") == RETRAINED)
    pending = models_to_retrain.join(store.published_by(run_id), MODEL_KEY, "left_anti")
    sales = build_sales_examples(daily_totals(activity))
    demand = split_holdout(aggregate_shift_demand(activity))
    for task, examples in ((SALES, sales), (DEMAND, demand)):
        steps.publish_models(
            task,
            _filter_examples_for_task(examples, pending, task),
            outputs,
            run_id=run_id,
        )

    train_counts = union_task_results(
        _count_train_rows(sales), _count_train_rows(demand)
    )
    retrained_counts = train_counts.withColumn("action", lit(RETRAINED))
    model_status = store.read().select(
        *MODEL_KEY, can_score(trust_estimators).alias("has_model")
    )
    return (
        actions.join(retrained_counts, [*MODEL_KEY, "action"], "left")
        .join(model_status, MODEL_KEY, "left")
        .select(*MODEL_KEY, "action", "train_rows", "has_model")
        .fillna(False)
    )


def _filter_examples_for_task(
    examples: DataFrame, models: DataFrame, task: str
) -> DataFrame:
    return filter_by_tenants(examples, models.filter(col("task") == task))


def _count_train_rows(examples: DataFrame) -> DataFrame:
    return (
        get_train_split(examples)
        .groupBy("client_id")
        .agg(count("*").alias("train_rows"))
    )
