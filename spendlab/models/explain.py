"""Coefficient, feature importance and tree rule tables, labelled with feature and code names.

``slots_df`` comes from ``CodeDictionary.slots``, or from ``Encoder.slots`` when coefficients
need to be scaled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    map_from_arrays,
    try_element_at,
    zeroifnull,
)

from spendlab.columns import CODE, CODE_INDEX
from spendlab.models.linear import CodeLinearModel
from spendlab.models.trees import Tree, TreeEnsemble
from spendlab.operators.encoding import UNKNOWN_CODE, indicator_name
from spendlab.operators.joins import lookup_join
from spendlab.operators.ranking import top_k
from spendlab.sources.tables import inline_table


def with_coefficients(slots_df: DataFrame, model: CodeLinearModel) -> DataFrame:
    """Add each slot's ``coefficient``: its effect on the label per standard deviation."""
    joined_df = lookup_join(
        slots_df, model.offsets.select(CODE_INDEX, "offset"), [CODE_INDEX], "left"
    )
    raw_coef = coalesce(
        "offset", _lookup_by_slot(dict(enumerate(model.numeric.coefficients.values())))
    )
    return joined_df.select(
        *slots_df.columns, (raw_coef * zeroifnull("stddev")).alias("coefficient")
    )


def rank_coefficients(
    model: CodeLinearModel, slots_df: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` scaled coefficients by absolute value."""
    coefs_df = with_coefficients(slots_df, model).withColumn(
        "abs_coefficient", F.abs("coefficient")
    )
    ranked_df = top_k(coefs_df, [desc("abs_coefficient"), "slot"], k)
    return ranked_df.select("rank", "slot", "feature", "coefficient", "abs_coefficient")


def rank_importances(
    models: Mapping[str, TreeEnsemble], slots_df: DataFrame, k: int = 10
) -> DataFrame:
    """Return each tree model's top ``k`` slots by importance, breaking ties by lowest slot."""
    unpivoted_df = slots_df.select(
        "slot", "feature", *_importance_columns(models)
    ).unpivot(["slot", "feature"], list(models), "model", "importance")
    ranked_df = top_k(unpivoted_df, [desc("importance"), "slot"], k, within=["model"])
    return ranked_df.select("model", "rank", "slot", "feature", "importance")


def importance_matrix(
    linear_model: CodeLinearModel,
    tree_models: Mapping[str, TreeEnsemble],
    slots_df: DataFrame,
) -> DataFrame:
    """Return every slot's absolute scaled coefficient and its importance in each tree model."""
    return with_coefficients(slots_df, linear_model).select(
        "slot",
        "feature",
        F.abs("coefficient").alias("linear_abs_coef"),
        *_importance_columns(tree_models)
    )


def standardised_coefficients(model: CodeLinearModel) -> DataFrame:
    """Return the intercept and named coefficients of a model fitted on raw code strings.

    Coefficients are scaled by each feature's standard deviation in the training set.
    """
    code_coefs_df = model.offsets.select(
        indicator_name(col(CODE)).alias("feature"),
        (col("offset") * col("stddev")).alias("coefficient"),
    )
    if code_coefs_df.isEmpty():
        return code_coefs_df
    numeric_coefs = [
        (name, weight * model.feature_stddevs[name])
        for name, weight in model.numeric.coefficients.items()
    ]
    extra_rows = [
        ("intercept", model.numeric.intercept),
        *numeric_coefs,
        (UNKNOWN_CODE, 0.0),
    ]
    # Aggregate so the unknown code has exactly one row, even if training rows have null codes.
    return (
        code_coefs_df.union(
            inline_table(
                code_coefs_df.sparkSession,
                extra_rows,
                "feature string, coefficient double",
            )
        )
        .groupBy("feature")
        .agg(F.sum("coefficient").alias("coefficient"))
    )


def tree_rules(tree: Tree, slots_df: DataFrame) -> DataFrame:
    """Return one row per tree node, with its split's feature name and unscaled threshold."""
    nodes_df = inline_table(
        slots_df.sparkSession,
        [
            (i, node.slot, node.threshold, node.rows, node.mean)
            for i, node in sorted(tree.items())
        ],
        "node_id int, slot int, threshold double, train_rows long, mean_label double",
    )
    used_slots_df = slots_df.filter(
        col("slot").isin([node.slot for node in tree.values()])
    )
    joined_df = lookup_join(
        nodes_df, used_slots_df.select("slot", "feature"), ["slot"], "left"
    )
    return joined_df.select(
        "node_id", "feature", "threshold", "train_rows", "mean_label"
    )


def _importance_columns(models: Mapping[str, TreeEnsemble]) -> list[Column]:
    return [
        _lookup_by_slot(model.importances()).alias(name)
        for name, model in models.items()
    ]


def _lookup_by_slot(values: Mapping[int, float]) -> Column:
    """Look up each row's slot in a small literal map, defaulting to 0."""
    slot_map = map_from_arrays(lit(list(values)), lit(list(values.values())))
    return zeroifnull(try_element_at(slot_map.cast("map<int, double>"), col("slot")))
