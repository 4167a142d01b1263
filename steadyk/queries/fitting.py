"""Queries that fit k-means on full tables, per study and per stored resample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.functions.lloyd import StoppingCriteria
from steadyk.functions.scores import zero_below
from steadyk.operators.approximate import approximate_fit
from steadyk.operators.assignment import assign_nearest
from steadyk.operators.centres import Centres, move_centres
from steadyk.operators.grouped_kmeans import GroupFits, InitStrategy, fit_groups
from steadyk.operators.kmeans import (
    fit_centres,
    init_first_k,
    random_starts,
    summarise_restarts,
)
from steadyk.operators.passes import cluster_totals
from steadyk.operators.points import Scaling, usable
from steadyk.plans.resumable_fit import resumable_fit
from steadyk.plans.stored_resamples import fit_resamples
from steadyk.queries import inputs
from steadyk.queries import sql_parts as sql
from steadyk.queries.inputs import (
    DIM,
    DEFAULT_STOP_RULE,
    STORED_KS,
    STUDY_KEYS,
    by_coordinate,
)
from steadyk.sources.tables import read_table, write_table
from steadyk.sources.workspace import new_output_path

_DRAWS_CTE = f"""{sql.VALID_POINTS_CTE},
draws AS (
  SELECT DISTINCT samples.study_id, h, draw_no AS turn, point_id, features
  FROM samples JOIN usable_points USING (point_id)
)"""

FITTED_RESAMPLES_CTE = f"""{_DRAWS_CTE},
members AS (
  SELECT {{study_id: study_id, k: k, h: h}} AS run, turn, point_id, features
  FROM draws, unnest({list(STORED_KS)}) AS t(k)
),
{sql.initial_centroids_cte('run.k')}, {sql.lloyd_cte()},
labelled AS (SELECT DISTINCT run.*, point_id, cluster_no, n_passes, converged FROM nearest)"""


def _build_fitted_sets_cte(condition: str) -> str:
    return f"""{sql.VALID_POINTS_CTE}, {sql.VALID_CENTROIDS_CTE},
starts AS (SELECT {{k: k, h: h}} AS run, cluster_no, centroid FROM centres WHERE {condition}),
members AS (
  SELECT run, point_id AS turn, features FROM usable_points, (SELECT DISTINCT run FROM starts)
),
{sql.lloyd_cte()}"""


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one Lloyd iteration for every centre set; empty clusters keep their centres."""
    centres = inputs.load_centre_sets(spark, data_dir)
    cluster_stats = cluster_totals(inputs.points(spark, data_dir), centres)
    updated_centres = move_centres(centres.table, cluster_stats, centres.keys, DIM)
    return by_coordinate(
        updated_centres, "k", "h", "cluster_no", "dim", "size", "coord"
    )


UPDATE_CENTROIDS_SQL = f"""
WITH {sql.ASSIGNMENTS_CTE}
SELECT k, h, cluster_no, dim, count(point_id) AS size,
       coalesce(avg(features[dim + 1]), any_value(centres.centroid[dim + 1])) AS coord
FROM centres LEFT JOIN assigned USING (k, h, cluster_no), {sql.DIMS_SUBQUERY} GROUP BY k, h, cluster_no, dim
"""


def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on all points, initialised from the production centre set."""
    points = inputs.points(spark, data_dir)
    initial_centres = inputs.centre_set(spark, data_dir)
    fitted_centres = fit_centres(points, initial_centres, DEFAULT_STOP_RULE)
    return by_coordinate(
        fitted_centres, "cluster_no", "dim", "coord", "size", "n_passes", "converged"
    )


KMEANS_SQL = f"""
WITH RECURSIVE {_build_fitted_sets_cte('k = 6 AND h = 0')}
SELECT cluster_no, dim, centroid[dim + 1] AS coord, size, n_passes, converged
FROM clusters, {sql.DIMS_SUBQUERY}
"""


def kmeans_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means from every centre set and flag the best restart per K, giving the elbow curve."""
    points = inputs.points(spark, data_dir)
    initial_centres = inputs.load_centre_sets(spark, data_dir)
    return summarise_restarts(fit_centres(points, initial_centres, DEFAULT_STOP_RULE))


KMEANS_RESTARTS_SQL = f"""
WITH RECURSIVE {_build_fitted_sets_cte('true')},
costs AS (
  SELECT run.k, run.h, n_passes, converged, sum(dist2) AS sse,
         count(DISTINCT cluster_no) AS n_clusters
  FROM nearest GROUP BY ALL
)
SELECT * EXCLUDE (good), h = min(h) FILTER (good) OVER (PARTITION BY k) AS is_best
FROM (SELECT *, sse <= 1.001 * min(sse) OVER (PARTITION BY k) AS good FROM costs)
"""


def kmeans_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a fit after two iterations, resume from its checkpoint and return the iteration log."""
    points = inputs.points(spark, data_dir)
    initial_centres = inputs.centre_set(spark, data_dir, k=5)
    checkpoint_dir = new_output_path(spark, "fit")
    resumable_fit(
        points, initial_centres, DEFAULT_STOP_RULE, checkpoint_dir, stop_after=2
    )
    return resumable_fit(points, initial_centres, DEFAULT_STOP_RULE, checkpoint_dir)


KMEANS_RESUME_SQL = f"""
WITH RECURSIVE {_build_fitted_sets_cte('k = 5 AND h = 0')},
steps AS (
  SELECT n_passes + 1 AS pass_no, turn, cluster_no, {sql.dist2('features', 'centroid')} AS dist2
  FROM members JOIN passes USING (run)
  QUALIFY row_number() OVER (PARTITION BY n_passes, turn ORDER BY dist2, cluster_no) = 1
),
changes AS (
  SELECT *, cluster_no IS DISTINCT FROM lag(cluster_no) OVER (PARTITION BY turn ORDER BY pass_no)
            AS changed
  FROM steps
)
SELECT pass_no, sum(dist2) AS sse, count(*) FILTER (changed) AS n_changed, converged
FROM changes
JOIN (SELECT DISTINCT n_passes AS pass_no, shift <= 0.01 AS converged FROM passes) USING (pass_no)
GROUP BY ALL
"""


def kmeans_large_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the initial codebook with up to five Lloyd iterations over all points."""
    points = inputs.points(spark, data_dir)
    codebook = inputs.codebook(spark, data_dir)
    fitted_centres = fit_centres(points, codebook, StoppingCriteria(0.0, max_passes=5))
    fitted_centres = fitted_centres.withColumnRenamed("cluster_no", "code_id")
    return by_coordinate(fitted_centres, "code_id", "dim", "coord", "size", "sse")


def approx_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate a full k-means fit by training on a sample, then evaluate it on all points."""
    points = inputs.points(spark, data_dir)
    initial_centres = inputs.centre_set(spark, data_dir)
    n_rows = read_table(spark, data_dir, "points").count()
    fitted_centres = approximate_fit(points, n_rows, initial_centres, DEFAULT_STOP_RULE)
    return by_coordinate(fitted_centres, "cluster_no", "dim", "coord", "size", "sse")


def kmeans_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the embeddings to ten clusters, initialised from the first ten distinct vectors."""
    dim = inputs.EMBEDDING_DIM
    points = inputs.embeddings(spark, data_dir)
    fitted_centres = fit_centres(
        points, init_first_k(points, dim, 10), inputs.EMBEDDING_STOP_RULE
    )
    (n_passes,) = fitted_centres.select("n_passes").first() or [0]
    return assign_nearest(points, Centres(fitted_centres, dim), ["point_id"]).select(
        F.col("point_id").alias("vec_id"),
        "cluster_no",
        zero_below(F.col("dist2")).alias("dist2"),
        F.lit(n_passes).alias("n_passes"),
    )


KMEANS_EMBEDDINGS_SQL = f"""
WITH RECURSIVE members AS (
  SELECT 0 AS run, vec_id AS turn, embedding::DOUBLE[] AS features FROM embeddings
  WHERE {sql.usable('embedding', inputs.EMBEDDING_DIM)}
),
{sql.initial_centroids_cte('10')}, {sql.lloyd_cte(0.001, dim=inputs.EMBEDDING_DIM)}
SELECT turn AS vec_id, cluster_no, {sql.snap_to_zero('dist2')} AS dist2, n_passes FROM nearest
"""


def kmeans_scaled_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five clusters to the order line items after scaling their four numeric columns."""
    line_items = read_table(spark, data_dir, "lineitem")
    dim = len(line_items.columns)
    points = usable(
        line_items.select(F.array(*line_items.columns).alias("features")), dim
    )
    scaler = Scaling.fit(points, dim)
    scaled_points = points.select(scaler.apply("features").alias("features"))
    fitted_centres = fit_centres(
        scaled_points,
        random_starts(scaled_points, dim, 5),
        StoppingCriteria(0.01, settle=True),
    )
    return fitted_centres.select(
        "cluster_no",
        F.posexplode("centroid").alias("dim", "scaled_coord"),
        scaler.invert("centroid").alias("original"),
        "size",
    ).selectExpr("cluster_no", "dim", "scaled_coord", "original[dim] AS coord", "size")


def kmeans_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three clusters per study, write the centres and return each cluster's size and SSE."""
    points = inputs.points(spark, data_dir).filter("study_id IS NOT NULL")
    study_sizes = (
        read_table(spark, data_dir, "points")
        .dropna(subset=STUDY_KEYS)
        .groupBy(STUDY_KEYS)
        .count()
    )
    keyed_points = points.withColumn("turn", F.col("point_id"))
    fits = fit_groups(
        keyed_points,
        STUDY_KEYS,
        DIM,
        [3],
        DEFAULT_STOP_RULE,
        labels=False,
        sizes=study_sizes,
    )
    centres = write_table(fits.centres, new_output_path(spark, "study-centres"))
    sse = zero_below(F.col("sse")).alias("sse")
    return centres.select(
        "study_id", "cluster_no", "size", sse, "n_passes", "converged"
    )


KMEANS_PER_STUDY_SQL = f"""
WITH RECURSIVE {sql.VALID_POINTS_CTE},
members AS (
  SELECT study_id AS run, point_id AS turn, features FROM usable_points WHERE study_id IS NOT NULL
),
{sql.initial_centroids_cte('3')}, {sql.lloyd_cte()}
SELECT run AS study_id, cluster_no, size, {sql.snap_to_zero('sse')} AS sse, n_passes, converged
FROM clusters
"""


def kmeans_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each stored resample for every K, write the centres and labels, and return the labels."""
    samples = read_table(spark, data_dir, "samples")
    points = inputs.points(spark, data_dir)
    fits = fit_resamples(samples, points, DIM, STORED_KS, DEFAULT_STOP_RULE)
    labels = GroupFits(
        write_table(fits.table, new_output_path(spark, "ensemble"))
    ).labels
    return labels.select(
        "study_id", "k", "h", "point_id", "cluster_no", "n_passes", "converged"
    )


KMEANS_ENSEMBLE_SQL = f"WITH RECURSIVE {FITTED_RESAMPLES_CTE} SELECT * FROM labelled"


def kmeans_ensemble_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit K = 3 per stored resample, keeping the first attempt that converges in one iteration."""
    samples = read_table(spark, data_dir, "samples")
    points = inputs.points(spark, data_dir)
    stop_rule = StoppingCriteria(200.0, max_passes=1)
    init_strategy = InitStrategy(attempts=5, keep="first_converged")
    labels = fit_resamples(samples, points, DIM, [3], stop_rule, init_strategy).labels
    return labels.select(
        "study_id", "h", "point_id", "cluster_no", "attempt", "converged"
    )


KMEANS_ENSEMBLE_ONE_STEP_SQL = f"""
WITH RECURSIVE {_DRAWS_CTE},
listed AS (
  SELECT study_id, h, features,
         (row_number() OVER (PARTITION BY study_id, h ORDER BY min(turn)) - 1)::INT AS place
  FROM draws GROUP BY study_id, h, features
),
starts AS (
  SELECT {{study_id: study_id, h: h, attempt: place // 3}} AS run, place % 3 AS cluster_no,
         features AS centroid
  FROM listed WHERE place < 15 QUALIFY count(*) OVER (PARTITION BY run) = 3
),
members AS (
  SELECT run, turn, point_id, features FROM draws
  JOIN (SELECT DISTINCT run FROM starts) ON run.study_id = study_id AND run.h = h
),
{sql.lloyd_cte(200, max_passes=1)},
kept AS (
  SELECT min(run) AS run FROM (
    SELECT run FROM fitted WINDOW rivals AS (PARTITION BY run.study_id, run.h)
    QUALIFY converged OR (NOT bool_or(converged) OVER rivals
                          AND shift <= min(shift) OVER rivals + 1e-9)
  ) GROUP BY run.study_id, run.h
)
SELECT DISTINCT run.study_id, run.h, point_id, cluster_no, run.attempt, converged
FROM nearest SEMI JOIN kept USING (run)
"""
