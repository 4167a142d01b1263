"""Consensus queries over the full points table, using each K's centre sets as the ensemble."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.functions.scores import zero_below
from steadyk.operators import ensembles
from steadyk.queries import sql_parts as sql
from steadyk.queries.inputs import load_centre_sets, points

_SIGNATURES_CTE = f"""{sql.ASSIGNMENTS_CTE},
signed AS (SELECT k, point_id, list(cluster_no ORDER BY h) AS signature FROM assigned GROUP BY ALL),
cores AS (
  SELECT k, signature, count(*) AS size, min(point_id) AS first_point_id FROM signed GROUP BY ALL
)"""

# Per signature, sum the consensus m and m * m between one of its points and all other points.
_CO_CLUSTERED_CTE = f"""{_SIGNATURES_CTE},
compared AS (
  SELECT k, a.signature, b.size - (a.signature = b.signature)::INT AS n_others,
         list_avg(list_transform(list_zip(a.signature, b.signature), lambda p: (p[1] = p[2])::INT))
           AS m
  FROM cores a JOIN cores b USING (k)
),
mates AS (
  SELECT k, signature, sum(n_others) AS m0, sum(n_others * m) AS m1, sum(n_others * m * m) AS m2
  FROM compared GROUP BY k, signature
)"""


def all_pairs_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean consensus and ambiguity over all point pairs for each K."""
    scores = ensembles.all_pairs_consensus(
        points(spark, data_dir), load_centre_sets(spark, data_dir)
    )
    return scores.withColumns(
        {
            "n_pairs": F.col("n_pairs").cast("bigint"),
            "ambiguity": zero_below(F.col("ambiguity")),
        }
    )


ALL_PAIRS_CONSENSUS_SQL = f"""
WITH {_CO_CLUSTERED_CTE},
means AS (
  SELECT k, len(any_value(signature)) AS n_sets, (sum(m0) // 2)::BIGINT AS n_pairs,
         sum(m1) / sum(m0) AS u, sum(m1 - m2) / sum(m0) AS doubt
  FROM signed JOIN mates USING (k, signature) GROUP BY k HAVING count(*) >= 2
)
SELECT k, n_sets, n_pairs, u AS mean_consensus,
       {sql.snap_to_zero('doubt / nullif(u * (1 - u), 0)')} AS ambiguity
FROM means
"""


def all_pairs_point_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how consistently each point is clustered with the same points across centre sets."""
    return ensembles.point_stability(
        points(spark, data_dir), load_centre_sets(spark, data_dir)
    )


ALL_PAIRS_POINT_STABILITY_SQL = f"""
WITH {_CO_CLUSTERED_CTE}
SELECT k, point_id, m1 AS mean_mates, m2 / nullif(m1, 0) AS stability
FROM signed JOIN mates USING (k, signature)
"""


def approx_consensus_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the CDF of consensus values over all point pairs for each K."""
    return ensembles.approximate_distribution(
        points(spark, data_dir), load_centre_sets(spark, data_dir)
    )


def core_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each K, the maximal groups of points that share a cluster in every centre set."""
    groups = ensembles.core_groups(
        points(spark, data_dir), load_centre_sets(spark, data_dir)
    )
    return groups.withColumn("signature", F.array_join("signature", ","))


CORE_GROUPS_SQL = f"""
WITH {_SIGNATURES_CTE}
SELECT k, array_to_string(signature, ',') AS signature, size, first_point_id,
       size / sum(size) OVER (PARTITION BY k) AS share
FROM cores
"""


def majority_vote_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one label per point and K by majority vote across the aligned centre sets."""
    return ensembles.majority_vote(
        points(spark, data_dir), load_centre_sets(spark, data_dir)
    )


MAJORITY_VOTE_LABELS_SQL = f"""
WITH {sql.ASSIGNMENTS_CTE},
anchors AS (
  SELECT k, cluster_no AS vote, centroid AS anchor FROM centres
  QUALIFY h = min(h) OVER (PARTITION BY k)
),
aligned AS (
  SELECT k, h, cluster_no, vote FROM centres JOIN anchors USING (k)
  QUALIFY row_number() OVER (PARTITION BY k, h, cluster_no
                             ORDER BY {sql.dist2('centroid', 'anchor')}, vote) = 1
)
SELECT k, point_id, vote AS cluster_no, count(*) AS votes,
       count(*) / sum(count(*)) OVER (PARTITION BY k, point_id) AS vote_share
FROM assigned JOIN aligned USING (k, h, cluster_no) GROUP BY k, point_id, vote
QUALIFY row_number() OVER (PARTITION BY k, point_id ORDER BY votes DESC, vote) = 1
"""


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points that move from each cluster at K to each cluster at K + 1."""
    return ensembles.cluster_transitions(
        points(spark, data_dir), load_centre_sets(spark, data_dir)
    )


CLUSTER_TRANSITIONS_SQL = f"""
WITH {sql.ASSIGNMENTS_CTE}
SELECT a.k, h, a.cluster_no AS from_cluster, b.cluster_no AS to_cluster, count(*) AS n_points,
       count(*) / sum(count(*)) OVER (PARTITION BY a.k, h, a.cluster_no) AS share
FROM assigned a JOIN assigned b USING (h, point_id) WHERE b.k = a.k + 1
GROUP BY a.k, h, a.cluster_no, b.cluster_no
"""
