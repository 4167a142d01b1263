"""A random forest trained with Spark ML and exported to NumPy arrays for inference during a scan."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.sources.workspace import new_output_path

# Spark's bootstrap samples depend on partitioning and row order, so fix both for reproducibility.
_TRAINING_PARTITIONS = 4


def train_forest(
    examples: DataFrame, n_trees: int, max_depth: int
) -> RandomForestClassificationModel:
    """Fit a binary ``label`` from ``features`` arrays, independent of partitioning and row order."""
    train_df = examples.repartition(_TRAINING_PARTITIONS, F.xxhash64("features"))
    train_df = train_df.sortWithinPartitions("features", "label")
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        maxMemoryInMB=32,
        seed=0,
    )
    return classifier.fit(train_df.withColumn("features", array_to_vector("features")))


@dataclass(frozen=True)
class Forest:
    """Flattened nodes of all trees. Leaves point to themselves; ``share`` is the label 1 fraction."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    share: np.ndarray

    @classmethod
    def of(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> "Forest":
        """Save the model and read its nodes back, as Spark exposes them publicly in no other form."""
        path = new_output_path(spark, "forest")
        model.save(path)
        nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        columns = nodes.selectExpr(
            "treeID",
            "id",
            "greatest(split.featureIndex, 0)",
            "zeroifnull(get(split.leftCategoriesOrThreshold, 0))",
            "IF(leftChild < 0, id, leftChild)",
            "IF(rightChild < 0, id, rightChild)",
            "impurityStats[1] / (impurityStats[0] + impurityStats[1])",
        ).toArrow()
        columns = columns.sort_by([("treeID", "ascending"), ("id", "ascending")])
        tree_id, node_id, feature, threshold, *children, probability = (
            c.to_numpy() for c in columns
        )
        roots = np.flatnonzero(node_id == 0)
        return cls(
            roots, feature, threshold, np.array(children) + roots[tree_id], probability
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature row, averaged over all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        while True:
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
            nodes, previous = self.children[goes_right.astype(int), nodes], nodes
            if (nodes == previous).all():
                return self.share[nodes].mean(axis=1)
