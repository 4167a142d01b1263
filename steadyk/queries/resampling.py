"""Queries that draw resamples and measure how well stored resamples cover their studies."""

import math

from pyspark.sql import DataFrame, SparkSession

from steadyk.operators import resamples, sampling
from steadyk.operators.partitioning import skew_aware_join
from steadyk.queries import inputs
from steadyk.queries import sql_parts as sql
from steadyk.queries.inputs import STORED_KS, STUDY_KEYS
from steadyk.sources.tables import read_table
from steadyk.sources.workspace import write_temp_table

_MEMBERS_CTE = "members AS (SELECT DISTINCT study_id, h, point_id FROM samples)"

_COSAMPLED_CTE = f"""{_MEMBERS_CTE},
met AS (
  SELECT study_id, a.point_id AS point_i, b.point_id AS point_j, count(*) AS cosampled
  FROM members a JOIN members b USING (study_id, h) WHERE a.point_id < b.point_id GROUP BY ALL
)"""


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 500 points uniformly without replacement, or all if there are fewer."""
    points = inputs.points(spark, data_dir).select("point_id", "study_id")
    return sampling.small_sample(points, 500)


def resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw ten independent subsamples, each with a fifth of the points (rounded up)."""
    point_ids = inputs.points(spark, data_dir).select("point_id")
    n_points = point_ids.count()
    return sampling.subsample(point_ids, n_points, math.ceil(n_points / 5), 10).select(
        "h", "point_id"
    )


def resample_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw five independent bootstrap samples (with replacement), each the size of the dataset."""
    point_ids = write_temp_table(
        inputs.points(spark, data_dir).select("point_id"), "usable-ids"
    )
    n_points = point_ids.count()
    return sampling.bootstrap(point_ids, n_points, n_points, 5)


def init_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample random initial centroids for each stored resample and candidate K."""
    point_ids = inputs.points(spark, data_dir).select("point_id")
    samples = read_table(spark, data_dir, "samples").drop("draw_no")
    members = skew_aware_join(samples, point_ids, ["point_id"], "left_semi").distinct()
    return sampling.sample_initial_centres(members, [*STUDY_KEYS, "h"], STORED_KS)


def union_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each study's stored resamples with the resamples used by its logged runs."""
    samples, runs = (
        read_table(spark, data_dir, name) for name in ("samples", "memberships")
    )
    return resamples.append_resamples(samples, runs, STUDY_KEYS, ["k", "h"]).selectExpr(
        "* EXCEPT (appended)", "IF(appended, 'memberships', 'samples') AS origin"
    )


UNION_SAMPLES_SQL = """
SELECT DISTINCT study_id, h, draw_no, point_id, 'samples' AS origin FROM samples
UNION ALL
SELECT study_id,
       (coalesce(last_h, -1) + dense_rank() OVER (PARTITION BY study_id ORDER BY k, h))::INT,
       (row_number() OVER (PARTITION BY study_id, k, h ORDER BY point_id) - 1)::INT,
       point_id, 'memberships'
FROM (SELECT DISTINCT study_id, k, h, point_id FROM memberships)
LEFT JOIN (SELECT study_id, max(h) AS last_h FROM samples GROUP BY ALL) USING (study_id)
"""


def inclusion_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's draw count divided by its study's number of resamples."""
    return resamples.inclusion_frequency(
        read_table(spark, data_dir, "samples"), STUDY_KEYS
    )


INCLUSION_FREQUENCY_SQL = """
SELECT study_id, point_id, count(*) AS draws, count(DISTINCT h) AS n_resamples,
       count(*) / any_value(total) AS frequency
FROM (SELECT DISTINCT * FROM samples)
JOIN (SELECT study_id, count(DISTINCT h) AS total FROM samples GROUP BY ALL) USING (study_id)
GROUP BY study_id, point_id
"""


def coverage_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's draws per resample divided by its number of point pairs."""
    samples = read_table(spark, data_dir, "samples")
    return resamples.coverage_score(samples, inputs.points(spark, data_dir), STUDY_KEYS)


COVERAGE_SCORE_SQL = f"""
WITH {sql.VALID_POINTS_CTE}
SELECT study_id, n_resamples, draws, coalesce(n, 0) AS n_points,
       CASE WHEN n >= 2 THEN draws / n_resamples / (n * (n - 1) / 2) END AS coverage
FROM (SELECT study_id, count(DISTINCT h) AS n_resamples, count(*) AS draws
      FROM (SELECT DISTINCT * FROM samples) GROUP BY ALL)
LEFT JOIN (SELECT study_id, count(*) AS n FROM usable_points GROUP BY ALL) USING (study_id)
"""


def resample_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each stored resample that also appears in the next one."""
    return resamples.resample_overlap(
        read_table(spark, data_dir, "samples"), STUDY_KEYS
    )


RESAMPLE_OVERLAP_SQL = f"""
WITH {_MEMBERS_CTE},
sets AS (SELECT study_id, h, list(point_id) AS ids FROM members GROUP BY ALL)
SELECT a.study_id, a.h, len(a.ids) AS n_points,
       CASE WHEN b.ids IS NOT NULL THEN len(list_intersect(a.ids, b.ids)) END AS shared,
       shared / len(b.ids) AS overlap
FROM sets a LEFT JOIN sets b
  ON a.study_id = b.study_id AND b.h = CASE WHEN a.h = 0 THEN 0 ELSE a.h::BIGINT - 1 END
"""


def cosample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each pair of points in a study, the resamples that contain both."""
    return resamples.cosample_counts(read_table(spark, data_dir, "samples"), STUDY_KEYS)


COSAMPLE_COUNTS_SQL = f"WITH {_COSAMPLED_CTE} SELECT * FROM met"


def pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of pair co-sample counts, to check that a study has enough resamples."""
    return resamples.pair_coverage(read_table(spark, data_dir, "samples"), STUDY_KEYS)


PAIR_COVERAGE_SQL = f"""
WITH {_COSAMPLED_CTE},
drawn AS (SELECT DISTINCT study_id, point_id FROM members),
every_pair AS (
  SELECT study_id, a.point_id AS point_i, b.point_id AS point_j
  FROM drawn a JOIN drawn b USING (study_id) WHERE a.point_id < b.point_id
)
SELECT study_id, coalesce(cosampled, 0) AS cosampled, count(*) AS n_pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY study_id) AS share
FROM every_pair LEFT JOIN met USING (study_id, point_i, point_j) GROUP BY 1, 2
"""
