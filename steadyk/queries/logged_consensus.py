"""Pairwise consensus queries over the logged runs of each study and K."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.operators import anchored, components, consensus, hierarchy, pairs
from steadyk.operators.partitioning import filter_by_keys
from steadyk.operators.selection import choose_k
from steadyk.plans.incremental import PairCountTable, split_into_time_batches
from steadyk.queries import sql_parts as sql
from steadyk.queries.inputs import MATRIX_KEYS, STUDY_KEYS, load_logged_labels
from steadyk.sources.workspace import new_output_path

_PARTNERS = f"""{sql.PAIRS_CTE},
anchors AS (
  SELECT study_id, k, point_id, cluster_no FROM labelled
  QUALIFY h = min(h) OVER (PARTITION BY study_id, k)
),
partners AS (
  SELECT study_id, k, other, cluster_no, m
  FROM (SELECT study_id, k, unnest([point_i, point_j]) AS point_id,
               unnest([point_j, point_i]) AS other, m FROM pairs)
  JOIN anchors USING (study_id, k, point_id)
)"""


def connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's connectivity matrix, flagging the point pairs that share a cluster."""
    return pairs.connectivity(load_logged_labels(spark, data_dir), MATRIX_KEYS)


CONNECTIVITY_SQL = f"WITH {sql.PAIRS_CTE} SELECT * FROM meetings"


def consensus_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, for each point pair, the fraction of their shared runs that co-cluster them."""
    return pairs.consensus_matrix(load_logged_labels(spark, data_dir), MATRIX_KEYS)


CONSENSUS_MATRIX_SQL = (
    f"WITH {sql.PAIRS_CTE} SELECT * RENAME (m AS consensus) FROM pairs"
)


def consensus_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consensus matrix's mean and ambiguity (how far its entries are from 0 or 1)."""
    return consensus.measure(_build_pair_histogram(spark, data_dir), MATRIX_KEYS)


CONSENSUS_MEASURE_SQL = f"WITH {sql.PAIRS_CTE} SELECT * FROM measures"


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each study's best K by highest mean consensus and, separately, by lowest ambiguity."""
    candidates = consensus_measure(spark, data_dir).filter("ambiguity IS NOT NULL")
    return choose_k(candidates, STUDY_KEYS, ["max_mean", "ambiguity"], slack=1e-9)


SELECT_K_SQL = f"""
WITH {sql.PAIRS_CTE},
scores AS (
  SELECT study_id, k, unnest(['max_mean', 'ambiguity']) AS criterion,
         unnest([-mean_consensus, ambiguity]) AS cost
  FROM measures WHERE mean_consensus > 0 AND mean_consensus < 1
),
leaders AS (
  SELECT *, count(*) OVER rivals AS n_candidates FROM scores
  WINDOW rivals AS (PARTITION BY study_id, criterion) QUALIFY cost <= min(cost) OVER rivals + 1e-9
)
SELECT study_id, criterion, min(k) AS best_k, arg_min(abs(cost), k) AS score, n_candidates
FROM leaders GROUP BY ALL
"""


def consensus_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CDF of consensus values for each study and K."""
    return consensus.cumulative_distribution(
        _build_pair_histogram(spark, data_dir), MATRIX_KEYS
    )


CONSENSUS_CDF_SQL = f"""
WITH {sql.PAIRS_CTE}
SELECT study_id, k, range::INT AS tenth,
       count(*) FILTER (together * 10 <= cosampled * range) AS n_pairs, n_pairs / count(*) AS cdf
FROM pairs, range(11) WHERE cosampled >= 2 GROUP BY study_id, k, range
"""


def consensus_area_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative gain in area under the CDF between successive Ks, to find the elbow."""
    return consensus.area_gain(_build_pair_histogram(spark, data_dir), STUDY_KEYS)


CONSENSUS_AREA_GAIN_SQL = f"""
WITH {sql.PAIRS_CTE},
areas AS (
  SELECT study_id, k, 1 - avg(m) AS area,
         avg((together * 10 > cosampled AND together * 10 < cosampled * 9)::INT) AS unclear_share,
         lag(k) OVER by_k AS previous_k, lag(area) OVER by_k AS earlier
  FROM pairs WHERE cosampled >= 2 GROUP BY study_id, k
  WINDOW by_k AS (PARTITION BY study_id ORDER BY k)
)
SELECT * EXCLUDE (earlier),
       CASE WHEN previous_k IS NULL THEN area
            ELSE {sql.snap_to_zero('(area - earlier) / nullif(earlier, 0)')} END AS gain
FROM areas
"""


def consensus_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three batches of labels into a stored pair-count table and return its histogram."""
    counts_table = PairCountTable(spark, new_output_path(spark, "pair-counts"))
    for batch_no, batch_df in enumerate(
        split_into_time_batches(load_logged_labels(spark, data_dir), "logged_at", 3)
    ):
        counts_table.merge(batch_no, batch_df)
    return (
        counts_table.read()
        .groupBy(*MATRIX_KEYS, "cosampled", "together")
        .agg(F.count("*").alias("n_pairs"))
    )


CONSENSUS_COUNTS_MERGE_SQL = f"""
WITH {sql.PAIRS_CTE}
SELECT study_id, k, cosampled, together, count(*) AS n_pairs FROM pairs GROUP BY ALL
"""


def item_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's mean consensus with each cluster of its study's first run."""
    return anchored.item_consensus(load_logged_labels(spark, data_dir), MATRIX_KEYS)


ITEM_CONSENSUS_SQL = f"""
WITH {_PARTNERS}
SELECT study_id, k, other AS point_id, cluster_no, count(*) AS n_partners, avg(m) AS mean_consensus
FROM partners GROUP BY ALL
"""


def cluster_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and minimum consensus within each cluster of a study's first run."""
    return anchored.cluster_consensus(load_logged_labels(spark, data_dir), MATRIX_KEYS)


CLUSTER_CONSENSUS_SQL = f"""
WITH {_PARTNERS}
SELECT study_id, k, cluster_no, count(DISTINCT point_id) AS size,
       avg(m) AS mean_consensus, min(m) AS min_consensus
FROM anchors LEFT JOIN (SELECT * RENAME (other AS point_id) FROM partners)
  USING (study_id, k, cluster_no, point_id)
GROUP BY ALL
"""


def consensus_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of point pairs with consensus of at least 0.8."""
    return components.consensus_components(
        load_logged_labels(spark, data_dir), MATRIX_KEYS
    )


CONSENSUS_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.PAIRS_CTE},
links AS MATERIALIZED (
  SELECT study_id, k, unnest([point_i, point_j]) AS node, unnest([point_j, point_i]) AS other
  FROM pairs WHERE cosampled >= 2 AND together * 5 >= cosampled * 4
),
reached(study_id, k, point_id, node) AS (
  SELECT study_id, k, point_id, point_id FROM labelled
  UNION
  SELECT study_id, k, point_id, other FROM reached JOIN links USING (study_id, k, node)
)
SELECT study_id, k, point_id, min(node) AS component_id, count(*) AS component_size
FROM reached GROUP BY ALL
"""


def consensus_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dendrogram per consensus matrix, with a leaf order that shows clusters as blocks."""
    return hierarchy.consensus_hierarchy(
        load_logged_labels(spark, data_dir), MATRIX_KEYS
    )


def consensus_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build consensus heatmap grids for the studies with very large runs."""
    return hierarchy.heat_map(
        load_logged_labels(spark, data_dir, "large_memberships"), MATRIX_KEYS
    )


def consensus_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each study's consensus clusters from its logged labels, without feature vectors.

    The dendrogram of the K with the lowest ambiguity is cut where consensus falls below 0.5.
    """
    k_selection = choose_k(
        consensus_measure(spark, data_dir), STUDY_KEYS, ["ambiguity"]
    )
    best_k_df = k_selection.filter("n_candidates > 0").withColumnRenamed("best_k", "k")
    labels = filter_by_keys(load_logged_labels(spark, data_dir), best_k_df, MATRIX_KEYS)
    return hierarchy.cut_hierarchy(
        hierarchy.consensus_hierarchy(labels, MATRIX_KEYS), MATRIX_KEYS, 0.5
    )


def _build_pair_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.pair_histogram(
        load_logged_labels(spark, data_dir), MATRIX_KEYS, consensus.MIN_COSAMPLED
    )
