"""Distributed connected components that never collect a whole component in one place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk.operators.partitioning import skew_aware_join
from steadyk.sources.workspace import write_temp_table


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges ``a``, ``b``, map each node ``a`` to the minimum node ``b`` of its component.

    The minimum node of a component never appears as ``a``. Each iteration rewires every node's
    smaller neighbours to the smallest of them, then applies pointer jumping to that node's own
    minimum (based on Kiveris et al., 2014), which halves path lengths. The edges of a high-degree
    node only pass through a partial aggregation and a join that Spark can split to handle skew.
    """
    edges = pairs.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    while True:
        min_neighbours = edges.groupBy("a").agg(F.min("b").alias("lowest"))
        rewired = skew_aware_join(edges, min_neighbours, ["a"]).selectExpr(
            "IF(b = lowest, a, b) AS a", "lowest AS b", "b != lowest AS moved"
        )
        with_parents = skew_aware_join(
            rewired, min_neighbours.withColumnRenamed("a", "b"), ["b"], "left"
        )
        edges = write_temp_table(
            with_parents.groupBy("a", F.coalesce("lowest", "b").alias("b")).agg(
                F.expr("bool_or(moved OR lowest IS NOT NULL) AS moved")
            ),
            "stars",
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
        edges = edges.drop("moved")
