"""Ordinary least squares regression on a small number of features, using a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import not_null


def fit_linear(df: DataFrame, features: Sequence[str], label: Column) -> Column | None:
    """Fit a linear model and return its prediction expression, or None if no rows are labelled.

    Each feature gets a missing-value indicator. Spark computes the Gram matrix, and only that small
    system is solved on the driver. Predictions are clipped to the observed label range.
    """
    terms = ["1D"]
    for name in features:
        terms += [f"coalesce(double({name}), 0)", f"double({name} IS NULL)"]
    num_terms = len(terms)
    design_df = df.select(*map(F.expr, terms), label).toDF(
        *[f"t{n}" for n in range(num_terms + 1)]
    )

    upper_indices = np.triu_indices(num_terms + 1)
    sums_sql = ", ".join(
        f"sum(t{row} * t{column})" for row, column in zip(*upper_indices, strict=True)
    )
    min_label, max_label, cross_products = (
        design_df.filter(not_null(f"t{num_terms}"))
        .selectExpr(f"min(t{num_terms})", f"max(t{num_terms})", f"array({sums_sql})")
        .first()
    )
    if min_label is None:
        return None

    gram = np.zeros((num_terms + 1, num_terms + 1))
    gram[upper_indices] = gram.T[upper_indices] = cross_products
    weights = np.linalg.lstsq(
        gram[:num_terms, :num_terms], gram[:num_terms, num_terms], rcond=1e-12
    )[0]
    prediction_sql = " + ".join(
        f"{weight}D * {term}" for weight, term in zip(weights, terms, strict=True)
    )
    return F.least(
        F.greatest(F.expr(prediction_sql), F.lit(min_label)), F.lit(max_label)
    )
