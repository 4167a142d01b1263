"""Queries over logged clustering runs, per run or per pair of consecutive runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.functions.scores import zero_below
from steadyk.operators import centres, refitting, runs
from steadyk.operators.partitioning import skew_aware_join
from steadyk.queries import inputs
from steadyk.queries import sql_parts as sql
from steadyk.queries.inputs import DIM, MATRIX_KEYS, DEFAULT_STOP_RULE

_RUN_KEYS = [*MATRIX_KEYS, "h"]

_RUN_MEANS_CTE = f"""{sql.LABELS_CTE}, {sql.VALID_POINTS_CTE},
members AS (SELECT labelled.*, features FROM labelled JOIN usable_points USING (point_id)),
means AS (
  SELECT study_id, k, h, cluster_no, count(*) AS size, {sql.mean('features')} AS centroid
  FROM members GROUP BY ALL
)"""


def group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point IDs in each cluster of each run as a comma-separated list."""
    members = runs.group_members(
        inputs.load_logged_labels(spark, data_dir), [*_RUN_KEYS, "cluster_no"]
    )
    return members.withColumn("point_ids", F.array_join("point_ids", ","))


GROUP_MEMBERS_SQL = f"""
WITH {sql.LABELS_CTE}
SELECT study_id, k, h, cluster_no, count(*) AS size,
       string_agg(point_id::VARCHAR, ',' ORDER BY point_id) AS point_ids
FROM labelled GROUP BY ALL
"""


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's labels across its study's runs as ``h:cluster_no`` entries."""
    entries = F.expr(
        "transform(labels, label -> concat(label.h, ':', label.cluster_no))"
    )
    histories = runs.label_history(
        inputs.load_logged_labels(spark, data_dir), MATRIX_KEYS
    )
    return histories.withColumn("labels", F.array_join(entries, ","))


LABEL_HISTORY_SQL = f"""
WITH {sql.LABELS_CTE}
SELECT study_id, k, point_id, count(*) AS n_runs,
       string_agg(h || ':' || cluster_no, ',' ORDER BY h) AS labels
FROM labelled GROUP BY ALL
"""


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean vector of each cluster in each run."""
    vectors = inputs.points(spark, data_dir).select("point_id", "features")
    members = skew_aware_join(
        inputs.load_distinct_labels(spark, data_dir), vectors, ["point_id"]
    )
    means = centres.cluster_means(members, _RUN_KEYS, DIM)
    coords = inputs.by_coordinate(
        means, *_RUN_KEYS, "cluster_no", "dim", "size", "coord"
    )
    return coords.withColumn("coord", zero_below(F.col("coord")))


CLUSTER_MEANS_SQL = f"""
WITH {_RUN_MEANS_CTE}
SELECT study_id, k, h, cluster_no, dim, size, {sql.snap_to_zero('centroid[dim + 1]')} AS coord
FROM means, {sql.DIMS_SUBQUERY}
"""


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's convergence from the total squared centroid shift of one more iteration."""
    labels = inputs.load_logged_labels(spark, data_dir)
    points = inputs.points(spark, data_dir)
    shifts = refitting.remaining_shift(
        labels, points, MATRIX_KEYS, DIM, DEFAULT_STOP_RULE.converge_dist
    )
    return shifts.withColumn("shift", zero_below(F.col("shift")))


CENTROID_SHIFT_SQL = f"""
WITH {_RUN_MEANS_CTE},
relabelled AS (
  SELECT study_id, k, h, means.cluster_no, features FROM members JOIN means USING (study_id, k, h)
  QUALIFY row_number() OVER (PARTITION BY study_id, k, h, point_id
                             ORDER BY {sql.dist2('features', 'centroid')}, means.cluster_no) = 1
),
moves AS (
  SELECT study_id, k, h, {sql.dist2('target', 'centroid')} AS moved FROM means
  LEFT JOIN (SELECT study_id, k, h, cluster_no, {sql.mean('features')} AS target
             FROM relabelled GROUP BY ALL) USING (study_id, k, h, cluster_no)
)
SELECT study_id, k, h, count(*) AS n_centres, count(*) - count(moved) AS n_empty,
       {sql.snap_to_zero('sum(moved)')} AS shift, sum(moved) <= 0.01 AS converged
FROM moves GROUP BY study_id, k, h
"""


def holdout_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cost on each run's training points and on unseen points of the next run."""
    labels = inputs.load_logged_labels(spark, data_dir)
    points = inputs.points(spark, data_dir)
    return refitting.holdout_cost(labels, points, MATRIX_KEYS, DIM)


HOLDOUT_COST_SQL = f"""
WITH {_RUN_MEANS_CTE},
cases AS (
  SELECT study_id, k, h, point_id, features, true AS own FROM members
  UNION ALL
  SELECT *, false FROM (SELECT study_id, k, h - 1 AS h, point_id, features FROM members)
  ANTI JOIN members USING (study_id, k, h, point_id)
),
costs AS (
  SELECT study_id, k, h, point_id, own, min({sql.dist2('features', 'centroid')}) AS cost
  FROM cases JOIN means USING (study_id, k, h) GROUP BY ALL
)
SELECT study_id, k, count(*) FILTER (own) AS n_own, avg(cost) FILTER (own) AS own_cost,
       count(*) FILTER (NOT own) AS n_held_out, avg(cost) FILTER (NOT own) AS held_out_cost
FROM costs GROUP BY ALL
"""


def connectivity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nonzero entries of each run's connectivity matrix divided by its point count."""
    sizes = runs.cluster_sizes(
        inputs.load_distinct_labels(spark, data_dir), MATRIX_KEYS
    )
    return runs.connectivity_density(sizes, MATRIX_KEYS)


CONNECTIVITY_DENSITY_SQL = f"""
WITH {sql.LABELS_CTE}
SELECT study_id, k, h, count(DISTINCT a.point_id) AS n_points, count(*) AS connected_cells,
       connected_cells / n_points AS density
FROM labelled a JOIN labelled b USING (study_id, k, h, cluster_no) GROUP BY study_id, k, h
"""


def average_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of connected to co-sampled pairs, pooled over runs, per study and K."""
    sizes = runs.cluster_sizes(
        inputs.load_distinct_labels(spark, data_dir), MATRIX_KEYS
    )
    return runs.average_connectivity(sizes, MATRIX_KEYS)


AVERAGE_CONNECTIVITY_SQL = f"""
WITH {sql.PAIRS_CTE}, {sql.CONNECTIVITY_FROM_LABELS_CTE} SELECT * FROM connectivity
"""


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index between consecutive runs on their shared points."""
    return runs.run_agreement(inputs.load_logged_labels(spark, data_dir), MATRIX_KEYS)


RUN_AGREEMENT_SQL = f"""
WITH {sql.LABELS_CTE},
shared AS (
  SELECT study_id, k, a.h, point_id, a.cluster_no AS now, b.cluster_no AS earlier
  FROM labelled a JOIN labelled b USING (study_id, k, point_id) WHERE a.h = b.h::BIGINT + 1
),
counts AS (
  SELECT study_id, k, h, count(DISTINCT x.point_id) + 1 AS n_shared, count(*)::HUGEINT AS p,
         count(*) FILTER (x.earlier = y.earlier) AS a, count(*) FILTER (x.now = y.now) AS b,
         count(*) FILTER (x.earlier = y.earlier AND x.now = y.now) AS c
  FROM shared x JOIN shared y USING (study_id, k, h) WHERE x.point_id < y.point_id
  GROUP BY study_id, k, h
)
SELECT study_id, k, h, n_shared, a AS joined_before, b AS joined_now, c AS joined_both,
       coalesce(2 * (p * c - a * b) / nullif(p * (a + b) - 2 * a * b, 0), 1) AS agreement
FROM counts
"""
