"""Diagnostics for cluster validity and the features that distinguish each cluster."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steadyk.functions.lloyd import StoppingCriteria
from steadyk.operators.assignment import assign_nearest
from steadyk.operators.centres import Centres
from steadyk.operators.ensembles import all_pairs_consensus
from steadyk.operators.kmeans import fit_centres
from steadyk.operators.partitioning import with_exclusive_running_sum
from steadyk.operators.runs import partition_agreement
from steadyk.sources.workspace import checkpoint, write_temp_table


def permute_coordinates(points: DataFrame, dim: int, n_points: int) -> DataFrame:
    """Permute each coordinate to break dependencies while preserving the marginal distributions.

    Points are ranked by id, and coordinate ``d`` is circularly shifted by ``d * (n_points // dim)``
    ranks. The output's ``point_id`` is the rank.
    """
    ranked = with_exclusive_running_sum(
        points.select("point_id", "features"), [], ["point_id"], F.lit(1), "rank"
    )
    target_id = F.expr(
        f"pmod(rank - dim * {n_points // dim}L, {max(n_points, 1)}L) AS point_id"
    )
    coordinates = (F.max(F.when(F.col("dim") == d, F.col("x"))) for d in range(dim))
    shifted = ranked.select("rank", F.posexplode("features").alias("dim", "x")).groupBy(
        target_id
    )
    return write_temp_table(
        shifted.agg(F.array(*coordinates).alias("features")), "scrambled"
    )


def cost_and_stability(
    points: DataFrame, initial_centres: Centres, rule: StoppingCriteria
) -> DataFrame:
    """Fit every ``(k, h)`` set and return the minimum ``sse`` and consensus scores for each K."""
    fit = fit_centres(points, initial_centres, rule)
    costs = fit.groupBy("k", "h").agg(F.sum("sse").alias("sse"))
    scores = all_pairs_consensus(
        points, Centres(fit, initial_centres.dim, initial_centres.keys)
    )
    min_costs = costs.groupBy("k").agg(F.min("sse").alias("sse"))
    return min_costs.join(scores.select("k", "mean_consensus", "ambiguity"), "k")


def structure_check(
    points: DataFrame, initial_centres: Centres, rule: StoppingCriteria
) -> DataFrame:
    """Run ``cost_and_stability`` on the original points and on a permuted baseline.

    The ``data`` column identifies the input. Data with real cluster structure scores clearly better
    than the baseline. The result is empty if there are fewer points than dimensions.
    """
    n_points = points.count()
    original = points if n_points >= initial_centres.dim else points.limit(0)
    original_scores, permuted_scores = (
        cost_and_stability(df, initial_centres, rule).select(
            F.lit(name).alias("data"), "*"
        )
        for name, df in (
            ("real", original),
            ("scrambled", permute_coordinates(original, initial_centres.dim, n_points)),
        )
    )
    return original_scores.union(permuted_scores)


def cluster_markers(labelled: DataFrame, min_spread: float = 1e-4) -> DataFrame:
    """Compute the one-vs-rest signal-to-noise ratio for each cluster and coordinate ``dim``.

    ``signal`` is ``mean_inside`` minus ``mean_outside``, divided by the sum of the two standard
    deviations (Golub et al., 1999). It is null if there are no other points or that sum is below
    ``min_spread``. Out-of-cluster statistics are pooled from the other clusters' moments, so the
    points are scanned only once.
    """
    moments = (
        labelled.select("cluster_no", F.posexplode("features").alias("dim", "x"))
        .groupBy("cluster_no", "dim")
        .agg(
            F.count("*").alias("size"),
            F.avg("x").alias("mean"),
            F.var_pop("x").alias("variance"),
        )
    )
    clusters = F.collect_list(F.struct("*")).over(Window.partitionBy("dim"))

    def build_outside_mean_sql(value_sql: str) -> str:
        """Build SQL for the size-weighted mean of ``value_sql`` over the other clusters."""
        weight = "IF(c.cluster_no = cluster_no, 0, c.size)"
        sum_template = f"aggregate(clusters, 0d, (total, c) -> total + {weight} * (%s))"
        return f"try_divide({sum_template % value_sql}, {sum_template % 1})"

    spread_sql = f"sqrt(variance) + sqrt({build_outside_mean_sql('c.variance + pow(c.mean - mean_outside, 2)')})"
    return (
        moments.withColumn("clusters", clusters)
        .withColumn("mean_outside", F.expr(build_outside_mean_sql("c.mean")))
        .withColumn("spread", F.expr(spread_sql))
        .selectExpr(
            "cluster_no",
            "dim",
            "size",
            "mean AS mean_inside",
            "mean_outside",
            f"IF(spread >= {min_spread}d, (mean - mean_outside) / spread, NULL) AS signal",
        )
    )


def class_agreement(points: DataFrame, centres: Centres, label_col: str) -> DataFrame:
    """Score each keyed set of centres against the ground-truth classes in ``label_col``.

    ``n_scored`` counts the points with a non-null class. ``purity`` is the fraction of those in
    their cluster's majority class, and ``agreement`` is the adjusted Rand index. Both are null if
    no point has a class. Only counts per cluster and class are shuffled.
    """
    labelled = points.select("features", F.col(label_col).alias("before")).dropna(
        subset="before"
    )
    contingency = (
        assign_nearest(labelled, centres, ["before"])
        .groupBy(*centres.names, "before")
        .count()
    )
    contingency = checkpoint(contingency.withColumnRenamed("cluster_no", "now"))
    keys = centres.keys
    majority_counts = contingency.groupBy(*keys, "now").agg(
        F.max("count").alias("most")
    )
    scores = partition_agreement(contingency, keys, "count").join(
        majority_counts.groupBy(*keys).agg(F.sum("most").alias("most")), keys
    )
    centre_sets = centres.table.select(keys).distinct()
    return centre_sets.join(scores, keys, "left").selectExpr(
        *keys,
        "zeroifnull(n_shared) AS n_scored",
        "most / n_shared AS purity",
        "agreement",
    )
