"""Reference model implementations, computed per tenant and day, for validating the Spark jobs."""

import statistics
from collections import defaultdict
from datetime import date, timedelta

import numpy as np

from tests.compare import run_sql
from tillcast.plans import sql

DailySeries = list[tuple[date, float]]


def daily_series(data_dir: str) -> dict[str, DailySeries]:
    """Return each tenant's daily sales in ascending date order."""
    series = defaultdict(list)
    for tenant, day, total, *_ in sorted(
        run_sql(sql.render_statement("daily_sales"), data_dir)[1]
    ):
        series[tenant].append((day, total))
    return series


def selected_tenants(data_dir: str) -> set[str]:
    return {
        row[0] for row in run_sql(sql.render_statement("tenant_selection"), data_dir)[1]
    }


def features(day: date, history: list[float], window: list[float]) -> list[float]:
    lags = [history[-lag] for lag in (1, 7, 14)]
    means = [statistics.mean(window[-size:]) for size in (7, 14, 30)]
    return [day.weekday(), day.month, *lags, *means, statistics.stdev(window[-7:])]


def build_training_examples(
    series: DailySeries, past_only: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    totals = [total for _, total in series]
    indices = range(30 if past_only else 29, len(series))
    vectors = [
        features(series[i][0], totals[:i], totals[: i + (not past_only)])
        for i in indices
    ]
    return np.array(vectors), np.array([totals[i] for i in indices])


def ridge_weights(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the intercept and weights by least squares, adding one row per penalised weight."""
    std = (x - x[0]).std(axis=0)
    non_constant = std >= 1e-6
    x_scaled = (x - x.mean(axis=0))[:, non_constant] / std[non_constant]
    design = np.vstack([x_scaled, np.sqrt(penalty) * np.eye(non_constant.sum())])
    y_mean = statistics.mean(y)
    target = np.concatenate([y - y_mean, np.zeros(non_constant.sum())])
    weights = np.zeros(x.shape[1])
    weights[non_constant] = np.linalg.lstsq(design, target)[0] / std[non_constant]
    return np.array([y_mean - x.mean(axis=0) @ weights, *weights])


def fit_ridge(x: np.ndarray, y: np.ndarray, penalty: float):
    weights = ridge_weights(x, y, penalty)
    return lambda vector: float(weights[0] + weights[1:] @ vector)


def fit_knn(x: np.ndarray, y: np.ndarray):
    std = (x - x[0]).std(axis=0)

    def predict(vector) -> float:
        def squared_distance(i: int) -> float:
            diffs_and_scales = zip(vector - x[i], std, strict=True)
            return sum(
                (diff / scale) ** 2 for diff, scale in diffs_and_scales if scale >= 1e-6
            )

        return float(
            statistics.mean(
                y[i] for i in sorted(range(len(y)), key=squared_distance)[:5]
            )
        )

    return predict


def forecast(series: DailySeries, predict) -> DailySeries:
    history = [total for _, total in series[29:]]
    forecast_dates = [series[-1][0] + timedelta(horizon) for horizon in range(1, 8)]
    for day in forecast_dates:
        history.append(predict(features(day, history, history)))
    return list(zip(forecast_dates, history[-7:], strict=True))


def compute_metrics(actual, predicted) -> list[float | None]:
    """Return [MAE, MSE, RMSE, R-squared, MAPE, R-squared]."""
    actual = np.array(actual, dtype=float)
    error = actual - np.array(predicted)
    mse = float(np.mean(error**2))
    variance = statistics.pvariance(actual)
    r2 = (
        None
        if len(actual) == 1
        else float(1 - mse / variance if variance else mse == 0)
    )
    mape = np.mean(np.abs(error) / np.maximum(np.abs(actual), 2.0**-52))
    return [float(np.mean(np.abs(error))), mse, mse**0.5, r2, float(mape), r2]
