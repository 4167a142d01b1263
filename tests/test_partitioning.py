import pytest
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.operators.partitioning import (
    broadcast_join_if_small,
    skew_aware_join,
    with_row_number,
    split_by_size,
)
from steadyk.operators.runs import group_members


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has a third of the rows and every other key has at most two."""
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id DIV 3 + 1) AS key", "id"
    )


def test_skew_join_splits_hot_key_between_two_aggregations(skewed, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 10_000,
        }
    )
    joined_df = skew_aware_join(skewed, skewed.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(F.sum("count"), F.max("id"))
    assert min(totals_df.collect())[:2] == (0, 10_000**2)
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_groups_are_split_by_size(skewed, configure, broadcast_rows):
    configure({limits.BROADCAST_ROWS: broadcast_rows})
    small_df, large_df = split_by_size(skewed, ["key"], 2)
    assert (small_df.count(), large_df.count()) == (20_000, 10_000)
    assert split_by_size(skewed, ["key"], 10_000)[1] is None


@pytest.mark.parametrize("broadcast_rows", [2, 3])
def test_broadcast_join_respects_row_limit(
    spark, skewed, configure, capsys, broadcast_rows
):
    configure(
        {
            limits.BROADCAST_ROWS: broadcast_rows,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    joined_df = broadcast_join_if_small(skewed, spark.range(3).toDF("key"), ["key"])
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == (broadcast_rows == 3)
    assert joined_df.count() == 10_004


def test_row_number_distributes_large_group_across_partitions(skewed, configure):
    configure(
        {limits.TASK_ROWS: 100, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    numbered_df = with_row_number(skewed, ["key"], ["id"], "place")
    rows = (
        numbered_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("id")
    )
    assert (rows.place == rows.groupby("key").cumcount()).all()
    assert rows[rows.key == 0].task.nunique() > 1


def test_group_members_paginates_distinct_point_ids(spark):
    members_df = spark.range(10).selectExpr("0 AS h", "id % 5 AS point_id")
    pages = sorted(group_members(members_df, ["h"], page_size=2).collect())
    assert [page.point_ids for page in pages] == [[0, 1], [2, 3], [4]]
