"""Closed-form least squares regression, with or without one-hot encoded procedure codes."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sqrt

from spendlab.columns import CODE_INDEX, LABEL, NUMERIC_FEATURES, PREDICTION
from spendlab.models.moments import (
    Moments,
    to_symmetric_matrix,
    collect_overall_moments,
    product_pairs,
    sql_array,
    sum_products,
    estimate_origin,
)
from spendlab.operators.joins import lookup_join
from spendlab.sources.workspace import materialize

# Directions with less than this fraction of the standardised variance are treated as collinear.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and an unscaled coefficient per numeric feature."""

    intercept: float
    coefficients: dict[str, float]

    def prediction(self) -> Column:
        """Build the prediction expression, which is null if any feature is null."""
        terms = (col(name) * weight for name, weight in self.coefficients.items())
        return sum(terms, lit(self.intercept))

    def score(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add a prediction column to a batch or streaming DataFrame."""
        return df.withColumn(output_col, self.prediction())

    def errors(self, moments: Moments) -> tuple[float, float | None]:
        """Compute RMSE and R-squared from a dataset's moments, without rescanning its rows."""
        weights = np.array([*self.coefficients.values(), -1.0])
        bias = self.intercept + weights @ moments.mean
        sse = max(weights @ moments.scatter @ weights, 0.0) + moments.count * bias**2
        r2 = float(1 - sse / moments.scatter[-1, -1]) if moments.varies[-1] else None
        return float(np.sqrt(sse / moments.count)), r2


@dataclass(frozen=True)
class CodeLinearModel:
    """A linear model plus an offset per code. Codes unseen in training get no offset.

    ``offsets`` has the ``code`` column, the ``offset``, and the ``stddev`` of the code's
    indicator over the training set.
    """

    numeric: LinearModel
    code: str
    offsets: DataFrame
    feature_stddevs: dict[str, float]

    # The fit is solved in closed form, after one pass over the rows.
    iterations: ClassVar[int] = 1

    def score(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add a prediction column."""
        offsets_df = self.offsets.select(self.code, col("offset").alias(output_col))
        joined_df = lookup_join(df, offsets_df, [self.code], "left")
        return joined_df.withColumn(
            output_col, self.numeric.prediction() + coalesce(output_col, lit(0.0))
        )


def fit_from_moments(
    train: Moments, features: Sequence[str] = NUMERIC_FEATURES
) -> LinearModel:
    """Fit a linear model from the moments of ``(*features, label)``."""
    return _solve_normal_equations(train.mean, train.scatter, features)


def fit_linear_numeric(
    train: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> LinearModel:
    """Regress the label on the numeric features only. If ``train`` is empty, the model predicts 0."""
    moments = collect_overall_moments(train, [*features, LABEL])
    return fit_from_moments(moments, features) if moments else _zero_model(features)


def fit_linear(
    train: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    code: str = CODE_INDEX,
    penalty: float = 0.0,
) -> CodeLinearModel:
    """Regress the label on the numeric features and an indicator per value of ``code``.

    The loss is the mean squared error plus an L2 term: ``penalty`` times the squared coefficients
    of the slots scaled to unit variance. Given the numeric part, a code's optimal offset is its
    mean residual, shrunk by the penalty. Substituting that into the loss leaves a problem in the
    numeric features alone (the Frisch-Waugh-Lovell theorem), so the optimum follows from per-code
    sums. Without a penalty, offsets are made unique by constraining their mean over the rows to 0.
    """
    columns = [*features, LABEL]
    origin = estimate_origin(train, columns)
    code_stats_df = materialize(sum_products(train, columns, origin, code))
    overall, scatter = _pool_code_moments(code_stats_df, origin)
    if overall is None:
        offsets_df = code_stats_df.select(
            code, lit(0.0).alias("offset"), lit(0.0).alias("stddev")
        )
        return CodeLinearModel(
            _zero_model(features), code, offsets_df, dict.fromkeys(features, 0.0)
        )

    num_rows = float(overall.count)
    dof = max(overall.count - 1, 1)
    variances = np.maximum(overall.scatter.diagonal()[:-1], 0) / dof
    code_rows = col("products")[0]
    indicator_variance = code_rows * (num_rows - code_rows) / (num_rows * dof)
    # Each offset is the code's residual sum divided by its row count plus the penalty term.
    code_stats_df = code_stats_df.withColumn(
        "divisor", code_rows + num_rows * penalty * indicator_variance
    )

    mean = overall.mean
    if penalty and (
        code_moments := _shrinkage_weighted_code_moments(code_stats_df, overall)
    ):
        mean = code_moments.mean
        scatter = scatter + code_moments.scatter
    ridge = np.diag([*(num_rows * penalty * variances), 0])
    numeric_model = _solve_normal_equations(mean, scatter + ridge, features)

    offsets_df = code_stats_df.select(
        code,
        (_summed_residual(numeric_model, origin) / col("divisor")).alias("offset"),
        sqrt(indicator_variance).alias("stddev"),
    )
    return CodeLinearModel(
        numeric_model,
        code,
        offsets_df,
        dict(zip(features, np.sqrt(variances).tolist())),
    )


def _pool_code_moments(
    code_stats_df: DataFrame, origin: np.ndarray
) -> tuple[Moments | None, np.ndarray | None]:
    """Return the overall moments and the pooled within-code scatter matrix."""
    col_indexes = range(len(origin))
    within_template = "products[{entry}] - products[{i}] * products[{j}] / products[0]"
    pooled = code_stats_df.agg(
        _sum_entries("products[{entry}]", len(origin)).alias("products"),
        sql_array(f"min(low[{i}])" for i in col_indexes).alias("low"),
        sql_array(f"max(high[{i}])" for i in col_indexes).alias("high"),
        _sum_entries(within_template, len(origin)).alias("within"),
        sql_array(f"any(low[{i}] < high[{i}])" for i in col_indexes).alias("varies"),
    ).first()
    if pooled.products[0] is None:
        return None, None
    scatter = to_symmetric_matrix(pooled.within)[1:, 1:] * np.outer(
        pooled.varies, pooled.varies
    )
    return Moments.from_row(pooled, origin), scatter


def _shrinkage_weighted_code_moments(
    code_stats_df: DataFrame, overall: Moments
) -> Moments | None:
    """Return the moments of the code means, weighted by what each shrunk offset leaves unexplained."""
    template = "products[{i}] * products[{j}] * (1 / products[0] - 1 / divisor)"
    products = to_symmetric_matrix(
        code_stats_df.agg(_sum_entries(template, len(overall.origin))).first()[0]
    )
    return replace(overall, products=products) if products[0, 0] > 0 else None


def _summed_residual(model: LinearModel, origin: np.ndarray) -> Column:
    """Compute a code's residual sum (label minus prediction) from its row count and column sums."""
    slopes = np.array([*(-weight for weight in model.coefficients.values()), 1.0])
    weights = [slopes @ origin - model.intercept, *slopes]
    return sum(col("products")[i] * float(weight) for i, weight in enumerate(weights))


def _sum_entries(template: str, num_columns: int) -> Column:
    """Sum a SQL template over the codes, for each ``entry`` and its factors ``i`` and ``j``."""
    pairs = enumerate(product_pairs(num_columns))
    return sql_array(
        f"sum({template.format(entry=entry, i=i, j=j)})" for entry, (i, j) in pairs
    )


def _solve_normal_equations(
    mean: np.ndarray, scatter: np.ndarray, features: Sequence[str]
) -> LinearModel:
    """Solve the normal equations. Constant features get weight 0; collinear ones share the weight."""
    active = np.flatnonzero(scatter.diagonal()[:-1] > 0)
    scale = np.sqrt(scatter.diagonal()[active])
    standardised_weights, *_ = np.linalg.lstsq(
        scatter[np.ix_(active, active)] / np.outer(scale, scale),
        scatter[active, -1] / scale,
        rcond=_RANK_TOLERANCE,
    )
    weights = np.zeros(len(features))
    weights[active] = standardised_weights / scale
    return LinearModel(
        float(mean[-1] - weights @ mean[:-1]), dict(zip(features, weights.tolist()))
    )


def _zero_model(features: Sequence[str]) -> LinearModel:
    return LinearModel(0.0, dict.fromkeys(features, 0.0))
