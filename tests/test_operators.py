"""Tests comparing distributed operators with plain Python on skewed, multi-partition data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from spendlab.operators.distribution import exact_quantiles, running_total
from spendlab.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    compute_salt_counts,
    lookup_join,
)
from spendlab.operators.ranking import sort_stored_table, top_k, with_position
from spendlab.operators.volume import flag_high_volume
from spendlab.sources.tables import inline_table
from tests.support import assert_same_rows, get_physical_plan, setting


@pytest.fixture(scope="module")
def values():
    """Return skewed (id, key, value) rows, a third of which share one key and value."""
    rng = random.Random(3)
    edge_cases = [(None, -0.0), (None, 0.0), ("", 5e-324), ("alone", -1.0)]
    random_rows = [
        (f"k{rng.randrange(300)}", round(rng.gauss(0, 50), 1)) for _ in range(20_000)
    ]
    return [
        (n, *row)
        for n, row in enumerate(edge_cases + random_rows + [("hot", 7.0)] * 10_000)
    ]


@pytest.fixture(scope="module")
def rows(spark, values):
    return inline_table(spark, values, "id long, key string, value double").checkpoint()


def largest_partition_share(df):
    sizes = Counter(
        df.withColumn("part", spark_partition_id()).toArrow()["part"].to_pylist()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize(
    ("limit", "strategy"),
    [
        ("1000", "BroadcastHashJoin"),
        ("100", "ShuffledHashJoin"),
        ("10", "SortMergeJoin"),
    ],
)
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_dict_lookup(spark, rows, values, how, limit, strategy):
    names = {None: "null", "hot": "common", "k1": "one", "absent": "unused"}
    expected = {
        "inner": [(*row, names[row[1]]) for row in values if row[1] in names],
        "left": [(*row, names.get(row[1])) for row in values],
        "semi": [row for row in values if row[1] in names],
        "anti": [row for row in values if row[1] not in names],
    }
    lookup_df = inline_table(spark, names.items(), "key string, name string")
    with setting(spark, BROADCAST_LIMIT_SETTING, limit):
        joined_df = lookup_join(rows, lookup_df, ["key"], how)
    assert strategy in get_physical_plan(joined_df)
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected[how])


def test_lookup_join_rejects_mismatched_key_types(rows):
    with pytest.raises(TypeError, match="id"):
        lookup_join(rows, rows.select(col("id").cast("int")), ["id"])


def test_shuffled_lookup_join_spreads_hot_key_across_partitions(rows, as_if_large):
    lookup_df = rows.groupBy("key").count().checkpoint()
    assert largest_partition_share(lookup_join(rows, lookup_df, ["key"])) < 0.25


def test_shuffled_lookup_join_preserves_map_and_variant_columns(
    rows, values, as_if_large
):
    nested = "named_struct('a.b', array(map('id', id)), 'raw', parse_json(string(id))) AS nested"
    tagged_df = rows.selectExpr("key", "map('id', id) AS tags", nested)
    joined_df = lookup_join(
        tagged_df, rows.groupBy("key").count().checkpoint(), ["key"]
    )
    assert largest_partition_share(joined_df.select("key")) < 0.25
    intact_df = joined_df.where(
        "tags.id = nested.`a.b`[0].id AND tags.id = bigint(nested.raw)"
    )
    assert intact_df.count() == len(values)


def test_skewed_keys_are_salted_in_proportion_to_frequency(spark):
    keys_df = spark.range(6_000_000).selectExpr("if(id % 2 = 0, -1, id % 600) AS key")
    with setting(spark, "spark.sql.shuffle.partitions", "1500"):
        salt_count_col = compute_salt_counts(keys_df, col("key"))
    salt_counts = dict(
        spark.range(-1, 600).toDF("key").select("key", salt_count_col).collect()
    )
    assert salt_counts.pop(-1) == 8192
    assert {salt_counts[key] for key in range(1, 600, 2)} <= {16, 32}
    assert {salt_counts[key] for key in range(0, 600, 2)} == {1}


def test_running_total_gives_ties_same_total_without_skew(rows, values, as_if_large):
    result_df = running_total(rows, col("value"), {"n": lit(1), "total": col("value")})
    pdf = result_df.toArrow().to_pandas()
    sorted_values = np.sort([value for _, _, value in values])
    cumulative_counts = np.searchsorted(sorted_values, pdf.value, side="right")
    assert sorted(pdf.id) == list(range(len(values)))
    assert pdf.n.tolist() == cumulative_counts.tolist()
    np.testing.assert_allclose(
        pdf.total, sorted_values.cumsum()[cumulative_counts - 1], atol=1e-6
    )
    assert largest_partition_share(result_df) < 0.25


def test_exact_quantiles_match_numpy(rows, values):
    probabilities = {"least": 0.0, "third": 1 / 3, "median": 0.5, "greatest": 1.0}
    groups = {}
    for _, key, value in values:
        groups.setdefault(key, []).append(value)
    expected = [
        (key, len(group), *np.quantile(group, list(probabilities.values())).tolist())
        for key, group in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(rows, ["key"], "value", probabilities).collect(), expected
    )


def test_positions_are_consecutive_across_partitions(rows, values, as_if_large):
    numbered_df = with_position(rows, [desc("value"), "id"])
    expected = sorted(values, key=lambda row: (-row[2], row[0]))
    assert numbered_df.select("position", "id").collect() == [
        (position, row[0]) for position, row in enumerate(expected, start=1)
    ]
    assert largest_partition_share(numbered_df) < 0.25


def test_sort_stored_table_orders_rows_across_partitions(rows, values):
    numbered_df = sort_stored_table(rows, ["key", "value", "id"])
    expected = sorted(
        values, key=lambda row: (row[1] is not None, row[1] or "", row[2], row[0])
    )
    assert numbered_df.select("position", "id").collect() == [
        (position, row[0]) for position, row in enumerate(expected, start=1)
    ]
    assert largest_partition_share(numbered_df) < 0.25


def test_top_k_limits_rows_before_shuffle_for_large_k(rows, values):
    overall_df = top_k(rows, ["id"], k=1500)
    assert "TakeOrderedAndProject" in get_physical_plan(overall_df)
    assert [(row.id, row.rank) for row in overall_df.collect()] == [
        (n, n + 1) for n in range(1500)
    ]

    grouped_df = top_k(rows.repartition(3), ["id"], k=1500, within=["key"])
    assert "SPARK_PARTITION_ID" in get_physical_plan(grouped_df)
    actual = grouped_df.where("key = 'hot'").select("rank", "id").collect()
    assert actual == list(
        enumerate([row[0] for row in values if row[1] == "hot"][:1500], start=1)
    )


def test_top_k_limits_rows_before_shuffle(rows, values):
    overall_df = top_k(rows, [desc("value"), "id"], k=3)
    assert [row.value for row in overall_df.collect()] == sorted(
        row[2] for row in values
    )[:-4:-1]
    assert "TakeOrderedAndProject" in get_physical_plan(overall_df)
    assert "3, Partial" in get_physical_plan(
        top_k(rows, ["value"], k=3, within=["key"])
    )


@pytest.mark.parametrize(
    ("counts", "flagged"),
    [
        pytest.param([10, 10, 10, 10, 10, 100], [100], id="spike"),
        pytest.param([100, 100, 100, 100, 100, 10], [], id="dip"),
        pytest.param([10, 10, 10, 10, 40, 100], [], id="sample deviation"),
        pytest.param([1, 1, 2, 2, 2, 2, 4], [], id="exactly on the threshold"),
        pytest.param([10, 10, 10], [], id="equal"),
        pytest.param([10], [], id="single"),
    ],
)
def test_high_volume_flags(spark, counts, flagged):
    months = flag_high_volume(
        inline_table(spark, zip(counts), "num_records long")
    ).collect()
    assert [month.num_records for month in months if month.is_anomaly != 0] == flagged
