"""Tests for the tree learner's parity with MLlib on dense vectors and its random sampling."""

from contextlib import nullcontext
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, var_pop

from spendlab.columns import CODE, CODE_INDEX, NUMERIC_FEATURES
from spendlab.functions.metrics import r_squared
from spendlab.models import blocks, ensembles, growing
from spendlab.models.binning import bin_edges, binned
from spendlab.models.ensembles import fit_boosted, fit_forest, fit_tree
from spendlab.models.experiment import ExperimentConfig, experiment
from spendlab.models.trees import ROOT, Node
from spendlab.operators.sampling import filter_split
from spendlab.sources.tables import PAYMENTS, inline_table
from tests.support import assert_same_rows, setting

FEATURES = ["x", "y"]
NUM_CODES = 6
NUM_ROWS = 4000
SCHEMA = "x long, y double, code_index int, label double, row_id long"


@pytest.fixture(scope="module")
def rows(spark):
    """Build features with fewer distinct values than bins so both learners share thresholds."""
    rng = np.random.default_rng(11)
    x = rng.integers(-10, 10, NUM_ROWS)
    y = rng.integers(0, 7, NUM_ROWS) / 4
    codes = rng.integers(0, NUM_CODES, NUM_ROWS)
    labels = (
        4.0 * (x >= 0)
        + y * y
        + 3.0 * (codes == 2)
        - (codes == 5)
        + rng.normal(size=NUM_ROWS)
    )
    columns = (column.tolist() for column in (x, y, codes, labels))
    return (
        inline_table(spark, zip(*columns, range(NUM_ROWS)), SCHEMA)
        .repartition(2)
        .checkpoint()
    )


@pytest.fixture(scope="module")
def dense(rows):
    indicators = {
        f"is_{n}": (col("code_index") == n).cast("double") for n in range(NUM_CODES)
    }
    assembler = VectorAssembler(
        inputCols=[*FEATURES, *indicators], outputCol="features"
    )
    return assembler.transform(rows.withColumns(indicators))


@pytest.fixture(scope="module")
def train(rows):
    with binned(rows, FEATURES) as result:
        yield result


@pytest.fixture(scope="module")
def forest(train):
    return fit_forest(train, trees=40, depth=2)


def max_prediction_difference(model, mllib_model, dense_df):
    predictions_df = model.score(mllib_model.transform(dense_df), "ours")
    return predictions_df.selectExpr("max(abs(ours - prediction))").first()[0]


def compute_bin_edges(values):
    distinct, counts = np.unique(values, return_counts=True)
    return bin_edges(distinct, distinct, counts, 32)


def get_tree_splits(model):
    return [
        {
            node_id: (node.rows, node.slot, node.threshold)
            for node_id, node in tree.items()
        }
        for tree in model.trees
    ]


def test_tree_matches_mllib(train, dense):
    model = fit_tree(train, depth=4, min_leaf=90)
    mllib_model = DecisionTreeRegressor(maxDepth=4, minInstancesPerNode=90).fit(dense)
    assert max_prediction_difference(model, mllib_model, dense) < 1e-9
    importances = [
        model.importances().get(slot, 0) for slot in range(len(FEATURES) + NUM_CODES)
    ]
    assert importances == pytest.approx(mllib_model.featureImportances.toArray())
    assert get_tree_splits(model.pruned(2)) == get_tree_splits(
        fit_tree(train, depth=2, min_leaf=90)
    )


def test_boosting_without_subsampling_matches_mllib(train, dense):
    model = fit_boosted(train, rounds=3, depth=2, subsample=1.0)
    mllib_model = GBTRegressor(maxIter=3, maxDepth=2, stepSize=0.1).fit(dense)
    assert model.weights == (1.0, 0.1, 0.1)
    assert max_prediction_difference(model, mllib_model, dense) < 1e-9


def test_boosted_tree_gain_equals_squared_error_reduction(train, rows):
    model = fit_boosted(train, rounds=3, depth=2, subsample=1.0)
    errors = (
        F.sum((col("label") - model.first(n).prediction()) ** 2) for n in (1, 2, 3)
    )
    error_reductions = -np.diff(rows.agg(var_pop("label") * NUM_ROWS, *errors).first())
    gains = [sum(node.gain for node in tree.values()) for tree in model.trees]
    assert gains == pytest.approx(error_reductions)


def test_boosting_round_reads_only_its_subsample(train, monkeypatch):
    monkeypatch.setattr(ensembles, "Grower", Mock(wraps=growing.Grower))
    model = fit_boosted(train, rounds=2, depth=1)
    for call, tree in zip(ensembles.Grower.call_args_list, model.trees, strict=True):
        packed_row_count = (
            call.args[0].blocks.agg(F.sum(length("labels")) / 8).first()[0]
        )
        assert packed_row_count == tree[ROOT].rows < NUM_ROWS / 5


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_no_boosting_task_scans_more_than_one_partition(
    spark, rows, tmp_path, adaptive
):
    def record_scan(batches):
        with (tmp_path / str(TaskContext.get().taskAttemptId())).open("a") as scan_log:
            scan_log.write(".")
        yield from batches

    with setting(spark, "spark.sql.adaptive.enabled", adaptive):
        instrumented_df = (
            rows.repartition(4).checkpoint().mapInArrow(record_scan, SCHEMA)
        )
        with binned(instrumented_df, FEATURES) as binned_train:
            fit_boosted(binned_train, rounds=2, depth=1)
    assert {len(log_path.read_text()) for log_path in tmp_path.iterdir()} == {1}


def test_uncached_boosting_subsamples_recompute_with_one_task_per_partition(
    rows, tmp_path, monkeypatch
):
    def record_scan(batches):
        with (tmp_path / str(TaskContext.get().taskAttemptId())).open("a") as scan_log:
            scan_log.write(".")
        yield from batches

    monkeypatch.setattr(ensembles, "cached", nullcontext)
    instrumented_df = rows.repartition(4).checkpoint().mapInArrow(record_scan, SCHEMA)
    with binned(instrumented_df, FEATURES) as binned_train:
        fit_boosted(binned_train, rounds=2, depth=1)
    assert {len(log_path.read_text()) for log_path in tmp_path.iterdir()} == {1}


def test_boosting_does_not_depend_on_partitioning(rows, train):
    with binned(rows.repartition(12, "label").checkpoint(), FEATURES) as repartitioned:
        model = fit_boosted(repartitioned, rounds=2, depth=2)
    assert get_tree_splits(model) == get_tree_splits(
        fit_boosted(train, rounds=2, depth=2)
    )


def test_each_tree_subsamples_rows_independently(train, forest):
    sample_sizes = [tree[ROOT].rows for tree in forest.trees]
    assert np.mean(sample_sizes) == pytest.approx(0.3 * NUM_ROWS, rel=0.02)
    assert np.std(sample_sizes) == pytest.approx((0.3 * NUM_ROWS) ** 0.5, rel=0.4)

    first_size, second_size = (
        tree[ROOT].rows for tree in fit_boosted(train, rounds=2, depth=1).trees
    )
    assert first_size != second_size
    assert [first_size, second_size] == pytest.approx([0.1 * NUM_ROWS] * 2, rel=0.2)


def test_forest_node_samples_best_feature_one_third_of_the_time(forest):
    root_splits_on_x = [tree[ROOT].slot == 0 for tree in forest.trees]
    assert np.mean(root_splits_on_x) == pytest.approx(1 / 3, abs=0.2)


def test_each_node_samples_one_third_of_features_and_emits_only_their_totals(
    train, monkeypatch
):
    grower = growing.Grower(train, depth=5, feature_share=1 / 3)
    codes = np.arange(NUM_CODES)
    trials = grower.trials(0, last_node=63)
    sampled_slots = [
        tuple(np.flatnonzero([*trials.numeric[node], *trials.has_code(node, codes)]))
        for node in range(64)
    ]
    assert set(map(len, sampled_slots)) == {3}
    assert len(set(sampled_slots)) > 20

    def compute_split_totals():
        packed = blocks.pack(train.rows.toArrow().to_batches(500), train.edges)
        root = grower._routes({ROOT: Node(0, 0.0)}), blocks.EVERY_ROW_ONCE, trials
        return list(
            zip(*pa.table(*blocks.split_totals(packed, [root])).to_pydict().values())
        )

    totals = compute_split_totals()
    assert {slot for _, _, slot, first, *_ in totals if slot or first} == set(
        sampled_slots[ROOT]
    )
    monkeypatch.setattr(blocks, "_BLOCK_ROWS", 500)
    assert_same_rows(compute_split_totals(), totals)


def test_forest_on_single_code_matches_mllib_r_squared(spark, sample_dir):
    payments_df = PAYMENTS.read_numbered(spark, sample_dir).withColumn(
        CODE, lit("only")
    )
    with experiment(
        payments_df, ExperimentConfig(models={"forest": {"trees": 30}})
    ) as run:
        (forest_r2,) = run.scored_test("forest").agg(r_squared()).first()
        assembler = VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, CODE_INDEX], outputCol="features"
        )
        train_df, test_df = (
            assembler.transform(filter_split(run.examples, s))
            for s in ("train", "test")
        )
        mllib_model = RandomForestRegressor(
            numTrees=30, subsamplingRate=0.3, seed=42
        ).fit(train_df)
        (mllib_r2,) = mllib_model.transform(test_df).agg(r_squared()).first()
    assert forest_r2 == pytest.approx(mllib_r2, abs=0.015)


def test_forest_does_not_depend_on_partitioning(rows, forest):
    with binned(rows.repartition(5, "label"), FEATURES) as repartitioned:
        assert get_tree_splits(
            fit_forest(repartitioned, trees=40, depth=2)
        ) == get_tree_splits(forest)


def test_sharded_split_ranking_produces_same_tree(train, monkeypatch):
    unsharded_model = fit_tree(train, depth=3)
    monkeypatch.setattr(growing, "_SPLITS_PER_SHARD", 2)
    assert get_tree_splits(fit_tree(train, depth=3)) == get_tree_splits(unsharded_model)


def test_constant_label_produces_no_splits(rows):
    with binned(rows.withColumn("label", lit(0.1)), FEATURES) as binned_train:
        model = fit_tree(binned_train)
    assert get_tree_splits(model) == [{ROOT: (NUM_ROWS, None, None)}]
    assert model.importances() == {}


def test_trees_with_empty_subsample_predict_mean_label(spark):
    single_row_df = inline_table(spark, [(1, 1.0, 0, 6.0, 1)], SCHEMA)
    with binned(single_row_df, FEATURES) as binned_train:
        for model in (fit_forest(binned_train), fit_boosted(binned_train, rounds=2)):
            assert model.score(single_row_df).first().prediction == pytest.approx(6.0)


def test_bin_edges_isolate_frequent_value_and_respect_max_bins():
    edges = compute_bin_edges(
        np.concatenate([np.arange(-400, 0), np.zeros(3000), np.arange(1, 6601)])
    )
    assert {-0.5, 0.5} <= set(edges)
    assert len(edges) < 32
    assert compute_bin_edges([3, 3, 9, 1]) == [2.0, 6.0]


def test_bin_edges_use_all_rows_regardless_of_partitioning(spark):
    df = spark.range(200_000).selectExpr(
        "floor(pow(id / 200000, 3) * 3000) AS count",
        "int(id = 123456) AS rare",
        "exp(id / 10000) AS amount",
        *("0 AS code_index", "0D AS label", "id AS row_id"),
    )
    features, table = df.columns[:3], df.toArrow()
    with binned(df, features) as original, binned(
        df.repartition(3, "count"), features
    ) as repartitioned:
        assert original.edges == repartitioned.edges
    count_edges, rare_edges, amount_edges = original.edges
    assert (count_edges, rare_edges) == (compute_bin_edges(table["count"]), [0.5])
    assert amount_edges == pytest.approx(
        np.quantile(table["amount"], np.arange(1, 32) / 32), 0.004
    )


@pytest.mark.parametrize("arguments", [{"depth": 0}, {"depth": 17}, {"subsample": 1.5}])
def test_rejects_invalid_hyperparameters(train, arguments):
    with pytest.raises(ValueError, match=next(iter(arguments))):
        fit_forest(train, **arguments)
