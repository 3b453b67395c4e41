"""Prediction accuracy metrics, computed per group of rows."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    concat,
    count,
    format_string,
    greatest,
    isnan,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

# The six standard metrics and their labels, in report order.
METRIC_LABELS = {
    "mae": "MAE",
    "mse": "MSE",
    "rmse": "RMSE",
    "r2": "R2",
    "mape": "MAPE",
    "confidence_score": "Confidence Score",
}
METRICS = tuple(METRIC_LABELS)

# Lower bound on the MAPE denominator, so a zero actual gives a very large but finite error.
MAPE_EPSILON = 2.0**-52


def error_metrics(
    actual: Column, predicted: Column, window: WindowSpec | None = None
) -> dict[str, Column]:
    """Build `METRICS` as group aggregates, or as window aggregates if `window` is given.

    R-squared is null for a single row. For constant actuals it is 1 if the predictions are exact
    and 0 otherwise. MAPE is a fraction. The confidence score is the reports' alias for R-squared.
    """

    def windowed(agg_expr: Column) -> Column:
        return agg_expr if window is None else agg_expr.over(window)

    actual = actual.cast("double")
    error = actual - predicted
    mse = windowed(avg(error * error))
    variance = windowed(var_pop(actual))
    raw_r2 = when(variance > 0, 1 - try_divide(mse, variance))
    r2 = when(windowed(count(error)) > 1, raw_r2.otherwise((mse == 0).cast("double")))
    return {
        "mae": windowed(avg(F.abs(error))),
        "mse": mse,
        "rmse": sqrt(mse),
        "r2": r2,
        "mape": windowed(
            avg(F.abs(error) / greatest(F.abs(actual), lit(MAPE_EPSILON)))
        ),
        "confidence_score": r2,
    }


def report_line(metric: str, value: Column) -> Column:
    """Format a metric as a report line, such as `MAE: 12.50` or `MAPE: 7.25%`."""
    fmt, scaled = ("%.2f%%", value * 100) if metric == "mape" else ("%.2f", value)
    text = when(value.isNull() | isnan(value), "nan").otherwise(
        format_string(fmt, scaled)
    )
    return concat(lit(f"{METRIC_LABELS[metric]}: "), text)
