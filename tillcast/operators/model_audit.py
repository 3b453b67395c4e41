"""Audit each tenant's stored models and decide which to retrain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, explode, lit, when

from tillcast.functions.timeparts import OFF_HOURS
from tillcast.models.scoring import (
    DEMAND,
    SALES,
    TASKS,
    can_score,
    is_usable,
    is_usable_for_task,
)
from tillcast.operators.activity import DAY_KEYS
from tillcast.operators.holdout import (
    MIN_DEMAND_TRAINING_DATES,
    MIN_SALES_TRAINING_DATES,
)

MODEL_KEY = ["client_id", "task"]

KEPT = "kept"
RETRAINED = "retrained"
SKIPPED = "skipped"


def audit_models(
    tenants: DataFrame, models: DataFrame, activity: DataFrame, trust_estimators: bool
) -> DataFrame:
    """Return model `status`, `observed_dates` and `new_dates` since upload, per tenant and task."""
    status = (
        when(can_score(trust_estimators), "ok")
        .when(is_usable(), "untrusted")
        .when(is_usable_for_task(SALES) | is_usable_for_task(DEMAND), "wrong_task")
        .otherwise("broken")
    )
    upload_date = col("uploaded_at").cast("date")
    stored_models = models.select(
        *MODEL_KEY, "upload_id", status.alias("status"), upload_date.alias("as_of")
    )
    is_new = col("as_of").isNull() | (col("date") > col("as_of"))
    return (
        tenants.select("client_id", explode_tasks())
        .join(stored_models, MODEL_KEY, "left")
        .fillna("missing", "status")
        .join(_get_training_dates_by_task(activity), MODEL_KEY, "left")
        .groupBy(*MODEL_KEY, "upload_id", "status")
        .agg(
            count(when(is_new, col("date"))).alias("new_dates"),
            count("date").alias("observed_dates"),
        )
    )


def decide_retraining_actions(audit: DataFrame, max_new_dates: int) -> DataFrame:
    """Assign an `action`: keep valid, recent models; retrain the rest if history is sufficient."""
    is_fresh = (col("status") == "ok") & (col("new_dates") < max_new_dates)
    min_dates = when(col("task") == SALES, MIN_SALES_TRAINING_DATES).otherwise(
        MIN_DEMAND_TRAINING_DATES
    )
    action = when(is_fresh, KEPT).when(col("observed_dates") >= min_dates, RETRAINED)
    return audit.select(*MODEL_KEY, action.otherwise(SKIPPED).alias("action"))


def explode_tasks() -> Column:
    """Explode each row into one row per `task`."""
    return explode(lit(list(TASKS))).alias("task")


def _get_training_dates_by_task(activity: DataFrame) -> DataFrame:
    """Return the training dates per task. Demand excludes days with only off-hours activity."""
    days = activity.groupBy(*DAY_KEYS).agg(
        bool_or(col("daypart") != OFF_HOURS).alias("operating")
    )
    return days.select("*", explode_tasks()).filter(
        (col("task") == SALES) | col("operating")
    )
