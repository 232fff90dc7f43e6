"""A train/test split of the payments, and the models fitted and evaluated on it."""

import logging
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from threading import Lock
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, when, xxhash64

from spendlab.columns import (
    CODE_INDEX,
    LABEL,
    NUMERIC_FEATURES,
    PAYMENT_COLUMNS,
    PAYMENT_KEY,
    PERIOD,
    ROW_ID,
    SOURCE_ROW,
)
from spendlab.concurrency import run_concurrently
from spendlab.functions.buckets import key_bucket
from spendlab.functions.metrics import r_squared, rmse
from spendlab.models.binning import BinnedRows, binned
from spendlab.models.ensembles import fit_boosted, fit_forest, fit_tree
from spendlab.models.linear import CodeLinearModel, LinearModel, fit_linear
from spendlab.models.store import ModelSet, load_models
from spendlab.models.trees import TreeEnsemble
from spendlab.operators.encoding import CodeDictionary, Encoder
from spendlab.operators.features import (
    compact_columns,
    usable_features,
    with_amount_features,
)
from spendlab.operators.sampling import TRAIN_FRACTION, below_fraction, filter_split
from spendlab.sources.workspace import cached

logger = logging.getLogger(__name__)

_TREE_FITTERS = {"tree": fit_tree, "forest": fit_forest, "boosted": fit_boosted}
TREE_MODELS = tuple(_TREE_FITTERS)
MODELS = ("linear", *TREE_MODELS)

Model = LinearModel | CodeLinearModel | TreeEnsemble
FitOn = Literal["all", "train", "none"]


@dataclass(frozen=True)
class ExperimentConfig:
    """Feature, sampling and model settings for an experiment.

    Attributes:
        features: The numeric features, in slot order.
        fit_on: The rows used to fit the code dictionary and scales. 'train' keeps test rows from
            leaking into the encoding; 'none' treats all codes as unknown, disabling that feature.
        sample_fraction: Trains on a hash-based sample, for a quick run. The test set is not sampled.
        validation_fraction: The fraction of all rows moved from the train split to validation.
        bins: The number of bins per feature for the tree models.
        models: Hyperparameters for each model, e.g. ``{"forest": {"trees": 50}}``.
        saved_models: A directory of saved models to load, with their encoder, instead of fitting.
    """

    features: Sequence[str] = NUMERIC_FEATURES
    fit_on: FitOn = "all"
    sample_fraction: float | None = None
    validation_fraction: float = 0.0
    bins: int = 32
    models: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    saved_models: str | None = None

    def __post_init__(self) -> None:
        if self.fit_on not in get_args(FitOn):
            raise ValueError(
                f"fit_on must be one of {get_args(FitOn)}, not {self.fit_on!r}"
            )
        if unknown := set(self.models) - set(MODELS):
            raise ValueError(f"unknown models {sorted(unknown)}; choose from {MODELS}")


DEFAULT_CONFIG = ExperimentConfig()


class RegressionMetrics(NamedTuple):
    """A model's evaluation metrics on a dataset, on the log scale."""

    rows: int
    rmse: float | None
    r2: float | None


class Experiment:
    """A split dataset whose models are fitted lazily and cached. See ``experiment``."""

    def __init__(
        self,
        settings: ExperimentConfig,
        dictionary: CodeDictionary,
        examples_df: DataFrame,
        resources: ExitStack,
    ) -> None:
        self.settings = settings
        self.dictionary = dictionary
        self.examples = examples_df
        self.train = filter_split(examples_df, "train")
        # This count also materializes the cache, which keeps that cost out of the first fit's time.
        self.train_rows = self.train.count()
        self.fit_seconds: dict[str, float] = {}
        self._models: dict[str, Model] = {}
        self._resources = resources
        self._binned: tuple[BinnedRows, float] | None = None
        self._binning_lock = Lock()

    def model(self, name: str) -> Model:
        """Return a model, fitting it on first use and recording the time in ``fit_seconds``.

        Binning runs once for all tree models, but counts towards each one's training time.
        """
        if name not in self._models:
            if name == "linear":
                fit = partial(fit_linear, self.train, self.settings.features)
                binning_seconds = 0.0
            else:
                binned_rows, binning_seconds = self._bin()
                fit = partial(_TREE_FITTERS[name], binned_rows)
            start = time.perf_counter()
            self._models[name] = fit(**self.settings.models.get(name, {}))
            self.fit_seconds[name] = binning_seconds + time.perf_counter() - start
            logger.info("fitted %s in %.2f s", name, self.fit_seconds[name])
        return self._models[name]

    def models(self, names: Sequence[str]) -> dict[str, Model]:
        """Fit models concurrently. This is faster overall, but their training times overlap."""
        return run_concurrently(self.examples.sparkSession, names, self.model)

    def model_set(self, names: Sequence[str] = MODELS) -> ModelSet:
        """Fit models sequentially and bundle them with their encoder for saving."""
        models = {name: self.model(name) for name in names}
        fit_seconds = {name: self.fit_seconds[name] for name in names}
        return ModelSet(self.encoder, models, fit_seconds, self.train_rows)

    def adopt(self, pretrained: ModelSet) -> None:
        """Reuse models that were previously fitted with this experiment's dictionary."""
        self.encoder = pretrained.encoder
        self._models |= pretrained.models
        self.fit_seconds |= pretrained.fit_seconds

    def scored_test(self, name: str) -> DataFrame:
        """Return the test rows with a model's predictions."""
        return self.model(name).score(filter_split(self.examples, "test"))

    @cached_property
    def encoder(self) -> Encoder:
        """The code dictionary plus feature scales, computed lazily as no fit needs the scales."""
        fit_df = self.train if self.settings.fit_on == "train" else self.examples
        return Encoder.fit_scales(self.dictionary, fit_df, self.settings.features)

    def _bin(self) -> tuple[BinnedRows, float]:
        """Return the lazily binned training rows and the binning time in seconds."""
        with self._binning_lock:
            if self._binned is None:
                start = time.perf_counter()
                context = binned(self.train, self.settings.features, self.settings.bins)
                self._binned = (
                    self._resources.enter_context(context),
                    time.perf_counter() - start,
                )
            return self._binned


@contextmanager
def experiment(
    payments: DataFrame,
    settings: ExperimentConfig = DEFAULT_CONFIG,
    carry: Sequence[str] = (),
) -> Iterator[Experiment]:
    """Split the payments and cache their model input until the context exits.

    ``payments`` must have a ``source_row`` column. ``carry`` lists extra payment columns to pass
    through for reports to use alongside the predictions.
    """
    df = usable_features(payments).withColumns(
        {
            "bucket": key_bucket(PAYMENT_KEY, "split").cast("short"),
            ROW_ID: xxhash64(*PAYMENT_COLUMNS, SOURCE_ROW),
        }
    )
    bucket = col("bucket")
    split = (
        when(
            below_fraction(bucket, TRAIN_FRACTION - settings.validation_fraction),
            "train",
        )
        .when(below_fraction(bucket, TRAIN_FRACTION), "validation")
        .otherwise("test")
    )
    if settings.sample_fraction is not None:
        is_sampled = below_fraction(
            key_bucket(PAYMENT_KEY, "sample"), settings.sample_fraction
        )
        df = df.filter((split != "train") | is_sampled)

    pretrained = settings.saved_models and load_models(
        payments.sparkSession, settings.saved_models
    )
    if pretrained:
        settings = replace(settings, features=tuple(pretrained.encoder.numeric_scales))
        dictionary = pretrained.encoder.dictionary
    else:
        fit_dfs = {
            "all": payments,
            "train": df.filter(split == "train"),
            "none": payments.limit(0),
        }
        dictionary = CodeDictionary.fit(fit_dfs[settings.fit_on])

    required_cols = [
        *settings.features,
        *PERIOD,
        *carry,
        CODE_INDEX,
        LABEL,
        ROW_ID,
        "bucket",
    ]
    # Caching the ratios and label would take three times the space of the amount they derive from.
    compact_df = dictionary.index(df).select(compact_columns(required_cols))
    with cached(compact_df), ExitStack() as resources:
        examples_df = (
            with_amount_features(compact_df)
            .select(*dict.fromkeys(required_cols))
            .withColumn("side", split)
        )
        run = Experiment(settings, dictionary, examples_df, resources)
        if pretrained:
            run.adopt(pretrained)
        yield run


def evaluate(
    examples_df: DataFrame, models: Sequence[Model], split: str
) -> list[RegressionMetrics]:
    """Evaluate all the models on the given split in a single pass."""
    scored_df = filter_split(examples_df, split)
    metric_exprs = []
    for i, model in enumerate(models):
        pred_col = f"prediction_{i}"
        scored_df = model.score(scored_df, pred_col)
        metric_exprs.append(
            struct(count("*"), rmse(LABEL, pred_col), r_squared(LABEL, pred_col))
        )
    return [
        RegressionMetrics(*result) for result in scored_df.agg(*metric_exprs).first()
    ]
