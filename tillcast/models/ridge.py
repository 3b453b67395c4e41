"""Batched per-tenant ridge regression.

Spark aggregates each tenant's rows into sufficient statistics (sums of products). Only these are
sent to Python, where the small linear systems for a batch of tenants are solved together. The sums
are additive, so an expanding window yields the fit at every past date in a single pass.

The penalty applies to standardised weights; the intercept is not penalised.
"""

import sys
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    get,
    lit,
    map_from_entries,
    map_values,
    pandas_udf,
    size,
    struct,
)

from tillcast.functions.features import SALES_FEATURES, feature_vector
from tillcast.functions.series import (
    date_asc_window,
    date_desc_window,
    expanding_window,
)

# Pickle the solver by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Large enough that short histories and recursive predictions don't make a forecast diverge.
DEFAULT_PENALTY = 30.0

# A feature with a standard deviation below this is treated as constant and gets zero weight.
CONSTANT_FEATURE_TOLERANCE = 1e-6


def gram_matrix_sums(
    values: Sequence[Column], window: WindowSpec | None = None
) -> Column:
    """Return the row-major upper triangle of Z'Z, where Z = (1, *values) with the label last."""
    products = (a * b for a, b in combinations_with_replacement([lit(1.0), *values], 2))
    sums = (F.sum(product) for product in products)
    return array(*(sums if window is None else (total.over(window) for total in sums)))


def fit_default(df: DataFrame) -> DataFrame:
    """Fit the training jobs' per-tenant model, using `DEFAULT_PENALTY` and weekday offsets.

    A linear term in the weekday number can't capture weekly seasonality, so seven offsets are
    appended to the weights of `SALES_FEATURES`.
    """
    return solve(summarize(df, weekday_offsets=True), DEFAULT_PENALTY)


def fit_default_expanding(df: DataFrame, skip: int, condition: Column) -> DataFrame:
    """Return the rows matching `condition`, each with an expanding-window `fit_default` model.

    The window covers the tenant's history and ends `skip` rows before the current row.
    """
    anchored, variables = _center_on_anchor(df, date_asc_window(), weekday_offsets=True)
    summaries = anchored.withColumn(
        "sums", gram_matrix_sums(variables, expanding_window(skip=skip))
    )
    return solve(summaries.where(condition), DEFAULT_PENALTY)


def summarize(df: DataFrame, weekday_offsets: bool = False) -> DataFrame:
    """Aggregate sales training rows into sufficient statistics for `solve`, one row per tenant.

    With `weekday_offsets`, sums are computed per weekday. Products with the weekday indicators are
    derived from these, since computing them directly would make the aggregate too wide for codegen.
    """
    anchored, variables = _center_on_anchor(
        df, date_desc_window(), weekday_offsets=False
    )
    sums = gram_matrix_sums(variables).alias("sums")
    if not weekday_offsets:
        return anchored.groupBy("client_id", "anchor").agg(sums)
    by_weekday = map_from_entries(collect_list(struct("day_of_week", "sums")))
    weekday_stats = anchored.groupBy("client_id", "anchor", "day_of_week").agg(sums)
    tenant_stats = weekday_stats.groupBy("client_id", "anchor").agg(
        by_weekday.alias("sums")
    )
    zeros = array_repeat(lit(0.0), size(map_values("sums")[0]))
    ordered_sums = (coalesce(col("sums")[day], zeros) for day in range(7))
    return tenant_stats.withColumn("sums", concat(*ordered_sums))


def solve(summaries: DataFrame, penalty: Column | float) -> DataFrame:
    """Solve each row's ridge system, replacing `anchor` and `sums` with `intercept` and `weights`."""
    solver = pandas_udf(
        _solve_batch, "struct<intercept: double, weights: array<double>>"
    )
    solution = solver("anchor", "sums", lit(penalty).cast("double"))
    solved = summaries.withColumn("solution", solution)
    return solved.select("*", "solution.*").drop("anchor", "sums", "solution")


def _center_on_anchor(
    df: DataFrame, window: WindowSpec, weekday_offsets: bool
) -> tuple[DataFrame, list[Column]]:
    """Center all variables on the anchor, which is the tenant's first row in `window`.

    Centering preserves precision in the sums when values are large and have low variance.
    """
    days = range(7) if weekday_offsets else ()
    indicators = {
        f"on_day_{day}": (col("day_of_week") == day).cast("double") for day in days
    }
    names = [*SALES_FEATURES, *indicators, "total_sales"]
    anchor = first(feature_vector(names)).over(window)
    anchored = df.withColumns(indicators).withColumn("anchor", anchor)
    return anchored, [
        col(name) - get("anchor", index) for index, name in enumerate(names)
    ]


def _unpack(anchor: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each fit's anchor and full Gram matrix Z'Z.

    For grouped sums, Z gains one indicator column per group, placed before the label.
    """
    n_fits, n_vars = anchor.shape
    row, column = np.triu_indices(n_vars + 1)
    by_group = sums.reshape(n_fits, -1, len(row))
    products = np.empty((n_fits, n_vars + 1, n_vars + 1))
    products[:, row, column] = products[:, column, row] = by_group.sum(axis=1)
    if (n_groups := by_group.shape[1]) == 1:
        return anchor, products
    totals = by_group[:, :, : n_vars + 1]
    products = np.block(
        [[products, totals.mT], [totals, totals[:, :, :1] * np.eye(n_groups)]]
    )
    order = [*range(n_vars), *range(n_vars + 1, n_vars + 1 + n_groups), n_vars]
    return (
        np.insert(anchor, [n_vars - 1] * n_groups, 0, axis=1),
        products[:, order][:, :, order],
    )


def _solve_batch(
    anchors: pd.Series, sums: pd.Series, penalties: pd.Series
) -> pd.DataFrame:
    if not (penalties > 0).all():
        raise ValueError("The ridge penalty must be positive.")
    anchor, products = _unpack(np.stack(anchors), np.stack(sums))
    n_vars = anchor.shape[1]

    count = products[:, 0, :1]
    totals = products[:, 0, 1:]
    scatter = products[:, 1:, 1:] - totals[:, :, None] * (totals / count)[:, None, :]
    variance = np.einsum("nii->ni", scatter)[:, :-1] / count
    stddev = np.sqrt(np.maximum(variance, 0.0))
    scale = 1 / np.where(stddev >= CONSTANT_FEATURE_TOLERANCE, stddev, np.inf)

    gram = scatter[:, :-1, :-1] * scale[:, :, None] * scale[:, None, :]
    gram += penalties.to_numpy()[:, None, None] * np.eye(n_vars - 1)
    rhs = scatter[:, :-1, -1] * scale
    weights = np.linalg.solve(gram, rhs[:, :, None])[:, :, 0] * scale

    means = anchor + totals / count
    intercept = means[:, -1] - (weights * means[:, :-1]).sum(axis=1)
    return pd.DataFrame({"intercept": intercept, "weights": list(weights)})
