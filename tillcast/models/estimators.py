"""Custom per-tenant regressors: any object that implements `fit(X, y)` and `predict(X)`.

Spark builds the features and sends each tenant's rows to one task. Rows are daily or per-shift
aggregates, never individual bills, so the date range bounds the group size. Fitted regressors are
pickled, and unpickling can execute arbitrary code: only score with model stores that you trust.
"""

import logging
import sys
from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillcast.functions.features import LAGS, MEAN_WINDOWS, STD_WINDOW
from tillcast.models.ridge import CONSTANT_FEATURE_TOLERANCE

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)


class Estimator(Protocol):
    """The subset of the scikit-learn estimator interface that the jobs use."""

    def fit(self, features: np.ndarray, labels: np.ndarray, /) -> object: ...

    def predict(self, features: np.ndarray, /) -> np.ndarray: ...


EstimatorFactory = Callable[[], Estimator]


class NearestNeighbours:
    """A k-nearest neighbours regressor that uses standardised features and uniform weights.

    Constant features are ignored. Distance ties are broken by training row order.
    """

    def __init__(self, neighbours: int = 5):
        self.neighbours = neighbours

    def fit(self, features: np.ndarray, labels: np.ndarray) -> "NearestNeighbours":
        stddev = (features - features[0]).std(axis=0)
        self.scale = np.where(stddev >= CONSTANT_FEATURE_TOLERANCE, stddev, np.inf)
        self.features, self.labels = features, labels
        return self

    def predict(self, features: np.ndarray) -> np.ndarray:
        distances = np.square((features[:, None, :] - self.features) / self.scale).sum(
            axis=2
        )
        nearest = np.argsort(distances, axis=1, kind="stable")[:, : self.neighbours]
        return self.labels[nearest].mean(axis=1)


def fit_estimators(
    df: DataFrame,
    estimator_factory: EstimatorFactory,
    features: Column,
    label: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Fit a new regressor on each tenant's rows, sorted by `order_by`.

    Returns (client_id, estimator, error). If fitting or a trial prediction fails, the exception is
    recorded in `error` and other tenants are unaffected.
    """

    def fit_tenant(tenant_rows: pa.Table) -> pa.Table:
        ordered = tenant_rows.sort_by([(name, "ascending") for name in order_by])
        values = (
            ordered["features"]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
        )
        feature_matrix = values.reshape(len(ordered), -1).copy()
        pickled = None
        error_message = None
        try:
            model = estimator_factory()
            model.fit(feature_matrix, ordered[label].to_numpy().astype(float))
            model.predict(feature_matrix[-1:])
            pickled = cloudpickle.dumps(model)
        except Exception as error:
            error_message = f"{type(error).__name__}: {error}"
        result = pa.array([pickled], pa.binary()), pa.array(
            [error_message], pa.string()
        )
        return pa.table(
            [ordered["client_id"][:1], *result], ["client_id", "estimator", "error"]
        )

    examples = df.select("client_id", *order_by, features.alias("features"), label)
    schema = "client_id string, estimator binary, error string"
    return examples.groupBy("client_id").applyInArrow(fit_tenant, schema)


def add_estimates(df: DataFrame, estimators: DataFrame, features: Column) -> DataFrame:
    """Add an `estimate` column by scoring each row's feature vector with its tenant's regressor."""

    def predict(model: Estimator, tenant_rows: pa.Table) -> np.ndarray:
        return _predict(model, np.array(tenant_rows["vector"].to_pylist()))

    with_vectors = df.withColumn("vector", features)
    return _predict_per_tenant(with_vectors, estimators, predict, "double").drop(
        "vector"
    )


def forecast_recursively(
    origins: DataFrame, estimators: DataFrame, horizon: int
) -> DataFrame:
    """Add an `estimate` array with the recursive daily sales forecast from each origin."""

    def predict(model: Estimator, tenant_rows: pa.Table) -> list[list[float]]:
        dates = pd.to_datetime(tenant_rows["origin"].to_pylist())
        histories = tenant_rows["history"].to_pylist()
        for _ in range(horizon):
            dates += pd.Timedelta(days=1)
            history_features = [
                _compute_history_features(history) for history in histories
            ]
            feature_matrix = np.column_stack(
                [dates.weekday, dates.month, history_features]
            )
            for history, prediction in zip(histories, _predict(model, feature_matrix)):
                history.insert(0, prediction)
        return [history[:horizon][::-1] for history in histories]

    return _predict_per_tenant(origins, estimators, predict, "array<double>")


def _predict_per_tenant(
    df: DataFrame, estimators: DataFrame, predict: Callable, return_type: str
) -> DataFrame:
    """Cogroup each tenant's rows with its regressor and predict, unpickling the model only once.

    `estimate` is null if the tenant has no regressor or its regressor raises an exception.
    """
    [estimate_field] = StructType.fromDDL(f"estimate {return_type}")
    arrow_type = to_arrow_type(estimate_field.dataType)

    def score_tenant(tenant_rows: pa.Table, estimator_rows: pa.Table) -> pa.Table:
        predictions = pa.nulls(len(tenant_rows), arrow_type)
        if len(tenant_rows) and len(estimator_rows):
            try:
                model = cloudpickle.loads(estimator_rows["estimator"][0].as_py())
                predictions = pa.array(predict(model, tenant_rows), arrow_type)
            except Exception:
                logger.exception(
                    "The regressor of %s failed.", tenant_rows["client_id"][0]
                )
        return tenant_rows.append_column(estimate_field.name, predictions)

    grouped_estimators = estimators.select(
        col("client_id").alias("owner"), "estimator"
    ).groupBy("owner")
    cogrouped = df.groupBy("client_id").cogroup(grouped_estimators)
    return cogrouped.applyInArrow(
        score_tenant, StructType([*df.schema, estimate_field])
    )


def _predict(model: Estimator, feature_matrix: np.ndarray) -> np.ndarray:
    return np.asarray(model.predict(feature_matrix), dtype=float).reshape(
        len(feature_matrix)
    )


def _compute_history_features(history: list[float]) -> list[float]:
    """Compute the lag and rolling features in `SALES_FEATURES` from totals sorted newest first."""
    lags = (history[lag - 1] for lag in LAGS)
    means = (sum(history[:size]) / len(history[:size]) for size in MEAN_WINDOWS)
    return [
        *lags,
        *means,
        np.std(np.subtract(history[:STD_WINDOW], history[0]), ddof=1),
    ]
