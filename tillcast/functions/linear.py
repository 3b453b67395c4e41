"""Expressions for linear models stored as an intercept and an array of (feature, weight) terms."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    forall,
    get,
    lit,
    struct,
    transform,
    zip_with,
)

from tillcast.functions.features import sum_columns


def is_valid_model(intercept: Column, terms: Column, features: Sequence[str]) -> Column:
    """Check that all coefficients are finite and all terms refer to `features`. Never null."""
    terms_valid = forall(
        terms, lambda term: term.feature.isin(*features) & _is_finite(term.weight)
    )
    return coalesce(_is_finite(intercept) & terms_valid, lit(False))


def terms_to_weights(terms: Column, features: Sequence[str]) -> Column:
    """Convert terms to weights in `features` order, summing duplicates and defaulting to 0."""

    def sum_weights(feature: Column) -> Column:
        matching_terms = F.filter(terms, lambda term: term.feature == feature)
        return aggregate(matching_terms, lit(0.0), lambda acc, term: acc + term.weight)

    return transform(lit(list(features)), sum_weights)


def weights_to_terms(weights: Column, features: Sequence[str]) -> Column:
    """Convert weights in `features` order to an array of (feature, weight) structs."""
    return zip_with(
        lit(list(features)),
        weights,
        lambda feature, weight: struct(
            feature.alias("feature"), weight.alias("weight")
        ),
    )


def linear_prediction(
    intercept: Column, weights: Column, feature_cols: Sequence[Column]
) -> Column:
    """Return the intercept plus the dot product of the weights and feature values."""
    products = (get(weights, index) * value for index, value in enumerate(feature_cols))
    return sum_columns([intercept, *products])


def _is_finite(value: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison rejects both.
    return F.abs(value) < math.inf
