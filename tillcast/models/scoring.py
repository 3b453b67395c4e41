"""Validate stored models and use them for prediction.

Each model is stored as one row, in one of three formats:

- `intercept` and `terms`: a linear model for either task, with `weekday_offsets` for sales;
- `cells`: a demand model's prediction for each of the 21 weekday and daypart combinations;
- `estimator`: a pickled custom sales regressor.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, get, lit

from tillcast.functions.features import (
    DEMAND_FEATURES,
    SALES_FEATURES,
    weekday_daypart_index,
    demand_features,
    feature_vector,
)
from tillcast.functions.linear import (
    is_valid_model,
    linear_prediction,
    terms_to_weights,
)
from tillcast.models.estimators import add_estimates

SALES, DEMAND = "sales", "demand"
TASKS = (SALES, DEMAND)


@dataclass(frozen=True)
class Scorer:
    """The usable models for one task and the prediction expression to apply after joining them.

    `label` names the target column and `output` the prediction column. Pickled regressors can be
    large, so they are held separately in `estimators` and never joined to the input rows.
    """

    models: DataFrame
    prediction: Column
    label: str
    output: str
    estimators: DataFrame | None = None

    def attach(self, df: DataFrame) -> DataFrame:
        """Inner join each row to its tenant's model, dropping tenants without one."""
        return df.join(self.models, "client_id")

    def score(self, df: DataFrame) -> DataFrame:
        """Add the prediction column named by `output`. `df` must contain the task's features."""
        df = self.attach(df)
        if self.estimators is None:
            return df.withColumn(self.output, self.prediction)
        estimated = add_estimates(df, self.estimators, feature_vector(SALES_FEATURES))
        scored = estimated.withColumn(
            self.output, coalesce("estimate", self.prediction)
        )
        return scored.drop("estimate").filter(col(self.output).isNotNull())


def is_usable_for_task(task: str) -> Column:
    """Check whether a stored model supports the given task, regardless of its `task` column."""
    features, model_col = {
        SALES: (SALES_FEATURES, "estimator"),
        DEMAND: (DEMAND_FEATURES, "cells"),
    }[task]
    is_valid_linear = is_valid_model(col("intercept"), col("terms"), features)
    return is_valid_linear | col(model_col).isNotNull()


def is_usable() -> Column:
    """Check whether a stored model supports the task in its `task` column."""
    return _matches_usable_task(SALES) | _matches_usable_task(DEMAND)


def can_score(trust_estimators: bool) -> Column:
    """Check whether a stored model is usable and, if pickled, trusted."""
    return is_usable() & _may_load(trust_estimators)


def linear_sales_prediction() -> Column:
    """Predict sales from a row's sales features, `intercept` and ordered `weights`."""
    values = [col(name) for name in SALES_FEATURES]
    linear = linear_prediction(col("intercept"), col("weights"), values)
    return linear + coalesce(weekday_offset(), lit(0.0))


def weekday_offset() -> Column:
    """Return a row's weekday offset from the end of `weights`, or null if the model has none."""
    return get("weights", col("day_of_week") + len(SALES_FEATURES))


def ridge_scorer(models: DataFrame) -> Scorer:
    """Build a sales scorer from fitted ridge models that have not been stored."""
    return Scorer(models, linear_sales_prediction(), "total_sales", "predicted_sales")


def sales_scorer(models: DataFrame, trust_estimators: bool = False) -> Scorer:
    """Load the usable sales models, skipping pickled ones unless `trust_estimators` is set."""
    weights = terms_to_weights(col("terms"), SALES_FEATURES)
    with_offsets = coalesce(concat(weights, "weekday_offsets"), weights)
    usable = _load(
        models.filter(_may_load(trust_estimators)), SALES, with_offsets, "estimator"
    )
    estimators = (
        usable.select("client_id", "estimator").dropna() if trust_estimators else None
    )
    return replace(ridge_scorer(usable.drop("estimator")), estimators=estimators)


def demand_scorer(models: DataFrame) -> Scorer:
    """Load the usable demand models for scoring rows with `day_of_week` and `daypart` columns."""
    usable = _load(
        models, DEMAND, terms_to_weights(col("terms"), DEMAND_FEATURES), "cells"
    )
    linear = linear_prediction(col("intercept"), col("weights"), demand_features())
    prediction = coalesce(get("cells", weekday_daypart_index()), linear)
    return Scorer(usable, prediction, "total_bills", "predicted_bills")


def _may_load(trust_estimators: bool) -> Column:
    return col("estimator").isNull() | lit(trust_estimators)


def _matches_usable_task(task: str) -> Column:
    return (col("task") == task) & is_usable_for_task(task)


def _load(models: DataFrame, task: str, weights: Column, model_col: str) -> DataFrame:
    usable = models.filter(_matches_usable_task(task))
    return usable.select(
        "client_id", "upload_id", "intercept", weights.alias("weights"), model_col
    )
