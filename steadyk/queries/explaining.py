"""Queries that validate cluster structure and identify the features that distinguish clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.functions.scores import zero_below
from steadyk.operators import explaining
from steadyk.operators.assignment import assign_nearest
from steadyk.operators.centres import Centres
from steadyk.operators.kmeans import fit_centres, init_first_k_sets, init_first_k
from steadyk.queries import inputs
from steadyk.queries import sql_parts as sql
from steadyk.queries.inputs import (
    DIM,
    EMBEDDING_DIM,
    EMBEDDING_STOP_RULE,
    DEFAULT_STOP_RULE,
    WIDE_DIM,
)

_CLASS_KS = range(2, 13)


def structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each K's SSE and stability on all points with a baseline of permuted features."""
    points = inputs.points(spark, data_dir)
    initial_centres = inputs.load_centre_sets(spark, data_dir)
    scores = explaining.structure_check(points, initial_centres, DEFAULT_STOP_RULE)
    return scores.withColumn("ambiguity", zero_below(F.col("ambiguity")))


STRUCTURE_CHECK_SQL = f"""
WITH RECURSIVE {sql.VALID_POINTS_CTE}, {sql.VALID_CENTROIDS_CTE},
ranked AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY point_id) - 1 AS turn, count(*) OVER () AS n, features
  FROM usable_points QUALIFY n >= {DIM}
),
versions AS MATERIALIZED (
  SELECT 'real' AS data, turn, features FROM ranked
  UNION ALL
  SELECT 'scrambled', own, list(features[dim + 1] ORDER BY dim)
  FROM (SELECT turn AS own, dim, (turn + dim * (n // {DIM})) % n AS donor FROM ranked, {sql.DIMS_SUBQUERY})
  JOIN ranked ON turn = donor GROUP BY own
),
starts AS (
  SELECT {{data: data, k: k, h: h}} AS run, cluster_no, centroid
  FROM centres, (SELECT DISTINCT data FROM versions)
),
members AS MATERIALIZED (
  SELECT run, turn, features FROM versions JOIN (SELECT DISTINCT run FROM starts) ON run.data = data
),
{sql.lloyd_cte()},
cores AS MATERIALIZED (
  SELECT data, k, signature, count(*) AS n FROM (
    SELECT run.data, run.k, turn, list(cluster_no ORDER BY run.h) AS signature
    FROM nearest GROUP BY ALL
  ) GROUP BY ALL
),
scores AS (
  SELECT data, k, sum(pairs * m) / sum(pairs) AS u, sum(pairs * m * (1 - m)) / sum(pairs) AS doubt
  FROM (
    SELECT data, k, a.n * (b.n - (a.signature = b.signature)::INT) AS pairs,
           list_avg([(p[1] = p[2])::INT FOR p IN list_zip(a.signature, b.signature)]) AS m
    FROM cores a JOIN cores b USING (data, k)
  ) GROUP BY ALL
),
costs AS (SELECT run.data, run.k, run.h, sum(dist2) AS sse FROM nearest GROUP BY ALL)
SELECT data, k, min(sse) AS sse, u AS mean_consensus,
       {sql.snap_to_zero('doubt / nullif(u * (1 - u), 0)')} AS ambiguity
FROM costs JOIN scores USING (data, k) GROUP BY ALL
"""


def cluster_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three clusters to the wide points and score each feature as a marker of each cluster."""
    points = inputs.wide_points(spark, data_dir)
    fitted_centres = fit_centres(
        points, init_first_k(points, WIDE_DIM, 3), DEFAULT_STOP_RULE
    )
    assignments = assign_nearest(
        points, Centres(fitted_centres, WIDE_DIM), ["features"]
    )
    return explaining.cluster_markers(assignments).withColumns(
        {
            name: zero_below(F.col(name))
            for name in ("mean_inside", "mean_outside", "signal")
        }
    )


def class_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score k-means on the embeddings against their known classes, for each K from 2 to 12."""
    points = inputs.embeddings(spark, data_dir)
    fitted_centres = fit_centres(
        points, init_first_k_sets(points, EMBEDDING_DIM, _CLASS_KS), EMBEDDING_STOP_RULE
    )
    return explaining.class_agreement(
        points, Centres(fitted_centres, EMBEDDING_DIM, ["k"]), "label"
    )


CLASS_AGREEMENT_SQL = f"""
WITH RECURSIVE members AS MATERIALIZED (
  SELECT run, vec_id AS turn, embedding::DOUBLE[] AS features, label
  FROM embeddings, unnest({list(_CLASS_KS)}) AS t(run)
  WHERE {sql.usable('embedding', EMBEDDING_DIM)}
),
{sql.initial_centroids_cte('run')}, {sql.lloyd_cte(0.001, dim=EMBEDDING_DIM)},
scored AS MATERIALIZED (SELECT run, turn, cluster_no, label FROM nearest WHERE label IS NOT NULL),
pairs AS (
  SELECT run, count(*)::HUGEINT AS p, sum((x.cluster_no = y.cluster_no)::INT) AS a,
         sum((x.label = y.label)::INT) AS b,
         sum((x.cluster_no = y.cluster_no AND x.label = y.label)::INT) AS c
  FROM scored x JOIN scored y USING (run) WHERE x.turn < y.turn GROUP BY run
),
majorities AS (
  SELECT run, sum(n) AS n, max(n) AS most
  FROM (SELECT run, cluster_no, label, count(*) AS n FROM scored GROUP BY ALL)
  GROUP BY run, cluster_no
)
SELECT run AS k, coalesce(sum(n), 0)::BIGINT AS n_scored, sum(most) / sum(n) AS purity,
       CASE WHEN n_scored > 0 THEN
         coalesce(2 * (p * c - a * b) / nullif(p * (a + b) - 2 * a * b, 0), 1) END AS agreement
FROM (SELECT DISTINCT run FROM starts) LEFT JOIN majorities USING (run) LEFT JOIN pairs USING (run)
GROUP BY run, p, a, b, c
"""
