"""Combine the very large logged runs, which have no stored feature vectors, into one labelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.operators.alignment import align_labels, cluster_recovery_scores
from steadyk.operators.spectral import spectral_partition
from steadyk.plans.spectral_choice import choose_partition
from steadyk.queries.inputs import MATRIX_KEYS, STUDY_KEYS
from steadyk.sources.tables import read_table

_ANCHORS_CTE = """labelled AS MATERIALIZED (
  SELECT DISTINCT study_id, k, h, point_id, cluster_no FROM large_memberships
  WHERE 0 <= cluster_no AND cluster_no < k
),
anchors AS (
  SELECT study_id, k, point_id, cluster_no AS anchor_no, h AS anchor_h FROM labelled
  QUALIFY h = min(h) OVER (PARTITION BY study_id, k)
)"""


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    memberships = read_table(spark, data_dir, "large_memberships")
    return memberships.filter("0 <= cluster_no AND cluster_no < k")


def spectral_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each study and K using the leading eigenvectors of its co-association matrix."""
    partition = spectral_partition(_labels(spark, data_dir), MATRIX_KEYS, F.col("k"))
    return partition.drop("position", "converged")


def spectral_k_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each study's points using the K whose runs best match their spectral partition."""
    return choose_partition(_labels(spark, data_dir), STUDY_KEYS).labels


def aligned_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each run's labels with the first run and add each point's majority-vote label."""
    return align_labels(_labels(spark, data_dir), MATRIX_KEYS)


ALIGNED_LABELS_SQL = f"""
WITH RECURSIVE {_ANCHORS_CTE},
cells AS (
  SELECT study_id, k, h, cluster_no, anchor_no, count(*) AS n
  FROM labelled LEFT JOIN anchors USING (study_id, k, point_id) GROUP BY ALL
),
permutations(k, mapping) AS (
  SELECT DISTINCT k, []::INT[] FROM labelled
  UNION ALL
  SELECT k, list_append(mapping, next::INT)
  FROM (SELECT *, unnest(range(k)) AS next FROM permutations) WHERE NOT list_contains(mapping, next)
),
best AS (
  SELECT study_id, k, h, mapping,
         coalesce(sum(n) FILTER (mapping[cluster_no + 1] = anchor_no), 0)::BIGINT AS n_matched
  FROM cells JOIN permutations USING (k) WHERE len(mapping) = k GROUP BY study_id, k, h, mapping
  QUALIFY row_number() OVER (PARTITION BY study_id, k, h ORDER BY n_matched DESC, mapping) = 1
),
aligned AS (
  SELECT study_id, k, h, point_id, mapping[cluster_no + 1] AS aligned_no, n_matched,
         count(*) OVER (PARTITION BY study_id, k, point_id, aligned_no) AS votes
  FROM labelled JOIN best USING (study_id, k, h)
)
SELECT * EXCLUDE (votes), first(aligned_no) OVER (
         PARTITION BY study_id, k, point_id ORDER BY votes DESC, aligned_no) AS voted_no
FROM aligned
"""


def cluster_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well and how often later runs recover each first-run cluster (Jaccard index)."""
    return cluster_recovery_scores(_labels(spark, data_dir), MATRIX_KEYS)


CLUSTER_RECOVERY_SQL = f"""
WITH {_ANCHORS_CTE},
shared AS (SELECT * FROM labelled JOIN anchors USING (study_id, k, point_id) WHERE h > anchor_h),
sought AS (SELECT study_id, k, h, anchor_no, list(point_id) AS a FROM shared GROUP BY ALL),
found AS (SELECT study_id, k, h, cluster_no, list(point_id) AS b FROM shared GROUP BY ALL),
matches AS (
  SELECT study_id, k, h, anchor_no,
         max(len(list_intersect(a, b)) / list_unique(list_concat(a, b))) AS jaccard
  FROM sought JOIN found USING (study_id, k, h) GROUP BY ALL
),
clusters AS (SELECT study_id, k, anchor_no, count(*) AS size FROM anchors GROUP BY ALL)
SELECT study_id, k, anchor_no AS cluster_no, size, count(jaccard) AS n_runs,
       avg(jaccard) AS mean_jaccard, min(jaccard) AS min_jaccard,
       count(*) FILTER (jaccard > 0.75) AS n_recovered,
       count(*) FILTER (jaccard <= 0.5) AS n_dissolved
FROM clusters LEFT JOIN matches USING (study_id, k, anchor_no) GROUP BY ALL
"""
