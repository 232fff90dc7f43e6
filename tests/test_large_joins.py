"""Test shuffled lookup joins on inputs too large for the session's shuffle partition count."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from spendlab.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from tests.support import get_physical_plan, setting


def test_join_partition_count_scales_with_row_count(spark, as_if_large):
    df = spark.range(3_000_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, id, NULL) AS key"
    )
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        unmatched_df = lookup_join(df, spark.range(300).toDF("key"), ["key"], "anti")
        partition_sizes = [
            size
            for _, size in unmatched_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3_000_000 - 200
    assert max(partition_sizes) < 750_000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    ("size", "method"), [(2, "ShuffledHashJoin"), (10**6, "SortMergeJoin")]
)
def test_repartitioning_preserves_results_without_extra_shuffle(
    spark, monkeypatch, how, size, method
):
    monkeypatch.setattr("spendlab.operators.joins._ROWS_PER_TASK", 400)
    join_keys = ["key", "code"]
    df = spark.range(3_000).selectExpr(
        "if(id % 3 > 0, id % 50, NULL) AS key",
        "nullif(string(id % 2), '0') AS code",
        "id",
    )
    lookup_df = spark.range(30).selectExpr(
        "nullif(id, 0) AS key", "nullif(string(id % 2), '0') AS code", "-id AS value"
    )
    df = df.union(df)
    lookup_df = lookup_df.union(lookup_df)
    expected_df = lookup_join(df, lookup_df, join_keys, how, size=0)
    with setting(spark, BROADCAST_LIMIT_SETTING, "1"):
        joined_df = lookup_join(df, lookup_df, join_keys, how, size)
    plan = get_physical_plan(joined_df)
    assert method in plan
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 2
    assert joined_df.dtypes == expected_df.dtypes
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())
