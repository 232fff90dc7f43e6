"""Dashboard tables for the models of an active experiment."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, struct, when, xxhash64

from spendlab.columns import CODE, CODE_INDEX, LABEL, ROW_ID
from spendlab.functions.buckets import SEED
from spendlab.functions.metrics import rmse
from spendlab.models import explain
from spendlab.models.experiment import MODELS, Experiment, evaluate
from spendlab.operators import residuals
from spendlab.operators.ranking import with_position
from spendlab.operators.sampling import filter_split
from spendlab.sources.tables import inline_table

# Free text per model: a mapping, or literal rows of (model, note).
Notes = Mapping[str, str] | Iterable[tuple[str, str]]

_COMPARISON_SCHEMA = (
    "model string, train_rows long, test_rows long, training_time_seconds double, "
    "rmse double, r2 double, notes string"
)
_PERMUTATION_SCHEMA = (
    "model string, feature string, test_rows long, rmse double, shuffled_rmse double"
)


def model_comparison(run: Experiment, notes: Notes = ()) -> DataFrame:
    """Fit the four models sequentially and return their training times and test metrics."""
    notes_by_model = dict(notes)
    test_metrics = evaluate(run.examples, [run.model(name) for name in MODELS], "test")
    rows = [
        (
            name,
            run.train_rows,
            test_rows,
            run.fit_seconds[name],
            *metrics,
            notes_by_model.get(name),
        )
        for name, (test_rows, *metrics) in zip(MODELS, test_metrics)
    ]
    return inline_table(run.examples.sparkSession, rows, _COMPARISON_SCHEMA)


def monthly_fit(run: Experiment) -> DataFrame:
    """Return the monthly mean label and mean boosted prediction on the test set."""
    return monthly_error(run).drop("error_pct")


def monthly_error(run: Experiment) -> DataFrame:
    """Return ``monthly_fit`` with the signed percentage error between the two means."""
    return residuals.monthly_error(run.scored_test("boosted")).drop("num_records")


def monthly_spend_fit(run: Experiment) -> DataFrame:
    """Return the monthly mean amount and the forest's mean predicted amount on the test set."""
    return residuals.monthly_spend_fit(run.scored_test("forest"))


def calibrated_spend_fit(run: Experiment) -> DataFrame:
    """Return ``monthly_spend_fit`` with a smearing correction calibrated to the training total."""
    factor = residuals.smearing_factor(run.model("forest").score(run.train))
    return residuals.calibrated_spend_fit(run.scored_test("forest"), factor)


def residual_detail(run: Experiment) -> DataFrame:
    """Return the full linear model's residual for every test row."""
    return residuals.residual_detail(run.scored_test("linear"))


def importance_matrix(run: Experiment) -> DataFrame:
    """Return every slot's importance in each of the four models."""
    models = run.models(MODELS)
    linear_model = models.pop("linear")
    return explain.importance_matrix(linear_model, models, run.encoder.slots())


def permutation_importance(run: Experiment, seed: int = SEED) -> DataFrame:
    """Return each model's test RMSE before and after permuting each feature across all test rows.

    Two random orderings are joined on position to pair each row with a donor row that supplies
    the permuted value. All features and models share this permutation and are scored in one pass.
    """
    input_cols = [*run.settings.features, CODE_INDEX]
    feature_names = [*run.settings.features, CODE]
    original_df, donor_df = (
        with_position(
            filter_split(run.examples, "test").select(
                struct(*input_cols, LABEL).alias(role), ROW_ID
            ),
            [xxhash64(ROW_ID, lit(f"{seed}:{role}"))],
        )
        for role in ("own", "donor")
    )
    permuted_feature = explode(lit([None, *feature_names])).alias("shuffled")
    feature_exprs = {
        column: when(col("shuffled") == name, col("donor")).otherwise(col("own"))[
            column
        ]
        for name, column in zip(feature_names, input_cols)
    }
    scored_df = (
        original_df.join(donor_df, "position")
        .select("*", f"own.{LABEL}", permuted_feature)
        .withColumns(feature_exprs)
    )
    for name, model in run.models(MODELS).items():
        scored_df = model.score(scored_df, name)

    metrics_df = scored_df.groupBy("shuffled").agg(
        count("*"), *(rmse(LABEL, name) for name in MODELS)
    )
    results = {feature: metrics for feature, *metrics in metrics_df.collect()}
    test_rows, *baseline_rmses = results.get(None, [0, *[None] * len(MODELS)])
    rows = [
        (
            model,
            feature,
            test_rows,
            baseline_rmse,
            results[feature][i] if test_rows else None,
        )
        for i, (model, baseline_rmse) in enumerate(zip(MODELS, baseline_rmses), start=1)
        for feature in feature_names
    ]
    report_df = inline_table(run.examples.sparkSession, rows, _PERMUTATION_SCHEMA)
    return report_df.withColumn("importance", col("shuffled_rmse") - col("rmse"))
