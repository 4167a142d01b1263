"""Queries that assign all points to stored centres and evaluate cluster quality."""

from pyspark.sql import DataFrame, SparkSession

from steadyk.operators import assignment, quality
from steadyk.operators.approximate import assign_approximately
from steadyk.operators.radii import approximate_radii
from steadyk.plans.incremental import LabelTable, split_into_time_batches
from steadyk.queries import inputs
from steadyk.queries import sql_parts as sql
from steadyk.sources.tables import read_table
from steadyk.sources.workspace import new_output_path

_CODEBOOK_COLUMN_RENAMES = {
    "cluster_no": "code_id",
    "second_cluster_no": "second_code_id",
}


def point_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean distance and its square from each point to each production centre."""
    points = inputs.points(spark, data_dir)
    centres = inputs.centre_set(spark, data_dir)
    return assignment.point_distances(points, centres, ["point_id"])


POINT_DISTANCES_SQL = f"""
WITH {sql.ASSIGNMENTS_CTE}
SELECT point_id, cluster_no, dist2, sqrt(dist2) AS dist FROM distances WHERE k = 6 AND h = 0
"""


def assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest centre in the production centre set."""
    return _assign_daily_labels(spark, data_dir, "point_id")


ASSIGN_NEAREST_SQL = (
    f"WITH {sql.ASSIGNMENTS_CTE} SELECT point_id, cluster_no, dist2 FROM daily"
)


def assign_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest code, including the second nearest to show the margin."""
    points = inputs.points(spark, data_dir)
    codebook = inputs.codebook(spark, data_dir)
    assignments = assignment.assign_nearest(
        points, codebook, ["point_id"], runner_up=True
    )
    return assignments.withColumnsRenamed(_CODEBOOK_COLUMN_RENAMES)


ASSIGN_CODEBOOK_SQL = f"""
WITH {sql.VALID_POINTS_CTE},
ranked AS (
  SELECT point_id, min({{dist2: {sql.dist2('features', 'centroid')}, id: code_id}}, 2) AS r
  FROM usable_points, (SELECT * FROM codebook WHERE {sql.usable('centroid')}) GROUP BY point_id
)
SELECT point_id, r[1].id AS code_id, r[1].dist2 AS dist2,
       r[2].id AS second_code_id, r[2].dist2 AS second_dist2
FROM ranked
"""


def approx_assign_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point a code by approximate nearest-neighbour search.

    Only part of the codebook is searched, so the result is occasionally not the nearest code.
    """
    points = inputs.points(spark, data_dir)
    codebook = inputs.codebook(spark, data_dir)
    return assign_approximately(points, codebook, ["point_id"]).withColumnsRenamed(
        _CODEBOOK_COLUMN_RENAMES
    )


def membership_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's cluster assignment for every centre set, in long format."""
    points = inputs.points(spark, data_dir)
    centres = inputs.load_centre_sets(spark, data_dir)
    assignments = assignment.assign_nearest(points, centres, ["point_id"])
    return assignments.select("k", "h", "point_id", "cluster_no")


MEMBERSHIP_TABLE_SQL = (
    f"WITH {sql.ASSIGNMENTS_CTE} SELECT k, h, point_id, cluster_no FROM assigned"
)


def assignments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all points' labels, upsert the change feed in three batches and return the table."""
    label_table = LabelTable(
        spark, new_output_path(spark, "labels"), inputs.centre_set(spark, data_dir)
    )
    label_table.load(read_table(spark, data_dir, "points"))
    change_feed = read_table(spark, data_dir, "point_feed")
    for batch_no, batch_df in enumerate(
        split_into_time_batches(change_feed, "arrived_at", 3), start=1
    ):
        label_table.merge(batch_no, batch_df)
    return label_table.read()


ASSIGNMENTS_UPSERT_SQL = f"""
WITH {sql.VALID_POINTS_CTE}, {sql.VALID_CENTROIDS_CTE},
winners AS (
  SELECT * FROM point_feed WHERE is_delete OR {sql.usable('features')}
  QUALIFY row_number() OVER (
    PARTITION BY point_id ORDER BY measured_at DESC NULLS LAST, feed_id DESC) = 1
),
remaining AS (
  SELECT point_id, features, feed_id FROM winners WHERE NOT is_delete
  UNION ALL
  SELECT point_id, features, NULL FROM usable_points ANTI JOIN winners USING (point_id)
)
SELECT point_id, cluster_no, {sql.dist2('features', 'centroid')} AS dist2, feed_id
FROM remaining, centres WHERE k = 6 AND h = 0
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY dist2, cluster_no) = 1
"""


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten points in each cluster that are closest to its centre."""
    exemplars = quality.find_exemplars(
        _assign_daily_labels(spark, data_dir, "point_id"), ["cluster_no"], 10
    )
    return exemplars.select("cluster_no", "place", "point_id", "dist2")


CLUSTER_EXEMPLARS_SQL = f"""
WITH {sql.ASSIGNMENTS_CTE}
SELECT cluster_no,
       row_number() OVER (PARTITION BY cluster_no ORDER BY dist2, point_id)::INT AS place,
       point_id, dist2
FROM daily QUALIFY place <= 10
"""


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points whose distance to their centre exceeds twice the cluster's RMS distance."""
    assignments = _assign_daily_labels(spark, data_dir, "point_id", "study_id")
    return quality.find_outliers(assignments, ["cluster_no"], 4).select(
        *assignments.columns, "mean_dist2"
    )


CLUSTER_OUTLIERS_SQL = f"""
WITH {sql.ASSIGNMENTS_CTE}
SELECT point_id, study_id, cluster_no, dist2,
       avg(dist2) OVER (PARTITION BY cluster_no) AS mean_dist2
FROM daily QUALIFY dist2 > 4 * mean_dist2
"""


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 distance to the centre for each cluster of every centre set."""
    points = inputs.points(spark, data_dir)
    centres = inputs.load_centre_sets(spark, data_dir)
    return approximate_radii(points, centres, [50, 90, 99])


def cluster_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute within- and between-cluster sums of squares and the variance ratio per centre set."""
    return quality.separation(
        inputs.points(spark, data_dir), inputs.load_centre_sets(spark, data_dir)
    )


CLUSTER_SEPARATION_SQL = f"""
WITH {sql.ASSIGNMENTS_CTE},
means AS (SELECT k, h, cluster_no, {sql.mean('features')} AS own FROM assigned GROUP BY ALL),
sums AS (
  SELECT k, h, count(DISTINCT cluster_no) AS n_clusters, count(*) AS n,
         sum({sql.dist2('features', 'own')}) AS inside, sum({sql.dist2('own', 'overall')}) AS apart
  FROM assigned JOIN means USING (k, h, cluster_no),
       (SELECT {sql.mean('features')} AS overall FROM usable_points)
  GROUP BY k, h
)
SELECT k, h, n_clusters, {sql.snap_to_zero('inside', 1e-6)} AS within_ss,
       {sql.snap_to_zero('apart', 1e-6)} AS between_ss,
       (between_ss / nullif(n_clusters - 1, 0)) / (nullif(within_ss, 0) / (n - n_clusters))
         AS variance_ratio
FROM sums
"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette score for each cluster of every centre set."""
    return quality.silhouette(
        inputs.points(spark, data_dir), inputs.load_centre_sets(spark, data_dir)
    )


CLUSTER_SILHOUETTE_SQL = f"""
WITH {sql.ASSIGNMENTS_CTE},
moments AS (
  SELECT k, h, cluster_no AS other, count(*) AS n, {sql.mean('features')} AS mean,
         {' + '.join(f'var_pop(features[{i + 1}])' for i in range(inputs.DIM))} AS spread
  FROM assigned GROUP BY ALL
),
reach AS (
  SELECT k, h, cluster_no, point_id, other, n, {sql.dist2('features', 'mean')} + spread AS to_all
  FROM assigned JOIN moments USING (k, h)
),
scored AS (
  SELECT k, h, cluster_no, point_id, min(to_all) FILTER (other != cluster_no) AS b,
         min(to_all * n / nullif(n - 1, 0)) FILTER (other = cluster_no) AS a
  FROM reach GROUP BY ALL
)
SELECT k, h, cluster_no, count(*) AS size,
       avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS mean_silhouette
FROM scored GROUP BY ALL
"""


def _assign_daily_labels(
    spark: SparkSession, data_dir: str, *keep_cols: str
) -> DataFrame:
    points = inputs.points(spark, data_dir)
    centres = inputs.centre_set(spark, data_dir)
    return assignment.assign_nearest(points, centres, keep_cols)
