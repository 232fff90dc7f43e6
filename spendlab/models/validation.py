"""Holdout evaluation, cross-validation, backtesting and learning curves for the linear baseline.

Each evaluation computes per-segment moments in a single pass and derives all its fits from them.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, when

from spendlab.columns import LABEL, NUMERIC_FEATURES, PAYMENT_KEY
from spendlab.functions.buckets import NUM_BUCKETS, key_bucket
from spendlab.functions.periods import PLAUSIBLE_YEARS
from spendlab.models.linear import LinearModel, fit_from_moments
from spendlab.models.moments import Moments, collect_moments_by_segment
from spendlab.operators.sampling import assign_split

_MIN_TRAIN_YEARS = 2


class ValidationResult(NamedTuple):
    """Row counts and test metrics for one train/test split."""

    train_rows: int
    test_rows: int
    rmse: float | None
    r2: float | None


VALIDATION_RESULT_SCHEMA = "train_rows long, test_rows long, rmse double, r2 double"


def evaluate_holdout(
    features_df: DataFrame,
) -> tuple[LinearModel | None, ValidationResult]:
    """Split by payment key hash, fit on the training set and evaluate on the test set."""
    moments = _collect_moments(
        features_df, assign_split(key_bucket(PAYMENT_KEY, "split"))
    )
    return _fit_and_evaluate(
        [moments["train"]] if "train" in moments else [], moments.get("test")
    )


def cross_validate(
    features_df: DataFrame, num_folds: int = 5
) -> dict[int, ValidationResult]:
    """Run k-fold cross-validation over ranges of split buckets, skipping empty folds."""
    moments = _collect_moments(
        features_df, floor(key_bucket(PAYMENT_KEY, "split") * num_folds / NUM_BUCKETS)
    )
    return {
        fold: _evaluate_split(
            (m for train_fold, m in moments.items() if train_fold != fold),
            moments[fold],
        )
        for fold in sorted(moments)
    }


def backtest(features_df: DataFrame) -> dict[int, ValidationResult]:
    """Evaluate on each year from the third onwards, training on all earlier years."""
    moments = _collect_moments(
        features_df.filter(col("year").between(*PLAUSIBLE_YEARS)), col("year")
    )
    return {
        year: _evaluate_split(
            (m for train_year, m in moments.items() if train_year < year), moments[year]
        )
        for year in sorted(moments)[_MIN_TRAIN_YEARS:]
    }


def compute_learning_curve(
    features_df: DataFrame, train_pcts: Sequence[int]
) -> dict[int, ValidationResult]:
    """Fit on nested samples of the training set and evaluate each fit on the full test set."""
    is_train = assign_split(key_bucket(PAYMENT_KEY, "split")) == "train"
    pct_bucket = floor(key_bucket(PAYMENT_KEY, "sample") * 100 / NUM_BUCKETS)
    moments = _collect_moments(features_df, when(is_train, pct_bucket))
    test = moments.pop(None, None)
    return {
        pct: _evaluate_split((m for bucket, m in moments.items() if bucket < pct), test)
        for pct in train_pcts
    }


def _collect_moments(features_df: DataFrame, segment: Column) -> dict:
    return collect_moments_by_segment(features_df, [*NUMERIC_FEATURES, LABEL], segment)


def _evaluate_split(
    train_partials: Iterable[Moments], test: Moments | None
) -> ValidationResult:
    _, result = _fit_and_evaluate(train_partials, test)
    return result


def _fit_and_evaluate(
    train_partials: Iterable[Moments], test: Moments | None
) -> tuple[LinearModel | None, ValidationResult]:
    train = Moments.combine(train_partials)
    model = fit_from_moments(train) if train else None
    rmse, r2 = model.errors(test) if model and test else (None, None)
    return model, ValidationResult(
        train.count if train else 0, test.count if test else 0, rmse, r2
    )
