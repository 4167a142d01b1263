"""Queries that parse and validate clustering input and write results to files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.functions.k_lists import find_invalid_tokens
from steadyk.operators import points as point_ops
from steadyk.operators.selection import validate_study_arguments
from steadyk.plans.jobs import split_valid_and_rejected, write_labelled_points
from steadyk.queries import inputs
from steadyk.queries import sql_parts as sql
from steadyk.queries.inputs import DIM, STUDY_KEYS
from steadyk.sources import vector_text
from steadyk.sources.tables import read_table, write_table
from steadyk.sources.workspace import new_output_path


def parse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text lines and return one row per coordinate of each valid vector."""
    parsed = vector_text.parse_lines(read_table(spark, data_dir, "point_lines"), DIM)
    return parsed.select("line_id", F.posexplode("features").alias("dim", "coord"))


PARSE_VECTORS_SQL = f"""
WITH {sql.PARSED_LINES_CTE}
SELECT line_id, dim, features[dim + 1] AS coord FROM lines, {sql.DIMS_SUBQUERY} WHERE reason IS NULL
"""


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid lines unchanged to a quarantine table and return their rejection reasons."""
    lines = vector_text.classify_lines(read_table(spark, data_dir, "point_lines"), DIM)
    rejected = lines.filter("reason IS NOT NULL").drop("features")
    written = write_table(rejected, new_output_path(spark, "quarantine"))
    return written.select("line_id", "file_name", "reason", "n_tokens")


QUARANTINE_LINES_SQL = f"""
WITH {sql.PARSED_LINES_CTE}
SELECT line_id, file_name, reason, n_tokens FROM lines WHERE reason IS NOT NULL
"""


def validate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected points to separate tables and return the rejected points."""
    points = read_table(spark, data_dir, "points")
    _, rejected = split_valid_and_rejected(
        points, new_output_path(spark, "validated"), DIM
    )
    return rejected.select("point_id", "study_id", "reason", "n_dims")


VALIDATE_POINTS_SQL = f"""
SELECT point_id, study_id,
  CASE WHEN features IS NULL THEN 'missing'
       WHEN len(features) = 0 THEN 'empty'
       WHEN len(features) != {DIM} THEN 'wrong_dimension'
       WHEN list_count(features) < {DIM} THEN 'null_coordinate'
       ELSE 'not_finite' END AS reason,
  len(features)::INT AS n_dims
FROM points WHERE NOT {sql.usable('features')}
"""


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, valid points and point pairs, which determine a consensus job's size."""
    return point_ops.dataset_size(read_table(spark, data_dir, "points"), DIM)


DATASET_SIZE_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER ({sql.usable('features')}) AS n_points,
       n_points * (n_points - 1) // 2 AS n_pairs
FROM points
"""


def repeated_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate vectors that appear under multiple point IDs."""
    duplicates = point_ops.find_duplicate_vectors(
        inputs.points(spark, data_dir), DIM, "study_id"
    )
    return duplicates.withColumnRenamed("n_sources", "n_studies")


REPEATED_VECTORS_SQL = f"""
WITH {sql.VALID_POINTS_CTE}
SELECT min(point_id) AS first_point_id, max(point_id) AS last_point_id, count(*) AS n_points,
       count(DISTINCT study_id) AS n_studies
FROM usable_points GROUP BY features HAVING count(*) >= 2
"""


def vector_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored points whose vector does not appear in the feed."""
    feed = point_ops.usable(read_table(spark, data_dir, "point_feed"), DIM)
    unmatched = point_ops.anti_join_vectors(inputs.points(spark, data_dir), feed, DIM)
    return unmatched.select("point_id", "study_id")


VECTOR_MINUS_SQL = f"""
WITH {sql.VALID_POINTS_CTE}
SELECT point_id, study_id FROM usable_points ANTI JOIN point_feed USING (features)
"""


def study_argument_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each study's arguments and return its status and, if valid, its expanded K list."""
    studies = read_table(spark, data_dir, "studies")
    return validate_study_arguments(
        studies, inputs.points(spark, data_dir), STUDY_KEYS
    ).selectExpr(
        "study_id",
        "n_points",
        "status",
        "array_join(CAST(ks AS array<string>), ',') AS k_list",
    )


STUDY_ARGUMENT_CHECK_SQL = f"""
WITH {sql.VALID_POINTS_CTE},
tokens AS (
  SELECT study_id, place, token,
         CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN try_cast(token AS INT) END AS k
  FROM studies, unnest(string_split(k_values, ',')) WITH ORDINALITY AS t(token, place)
),
spans AS (
  SELECT study_id, token, last_value(k IGNORE NULLS) OVER listed AS a,
         coalesce(k, lead(k) OVER listed) AS b
  FROM tokens WINDOW listed AS (PARTITION BY study_id ORDER BY place)
  QUALIFY k IS NOT NULL OR token = '...'
),
checked AS MATERIALIZED (
  SELECT study_id, coalesce(n, 0) AS n_points,
    CASE WHEN k_values IS NULL OR sample_size IS NULL OR converge_dist IS NULL
           OR n_resamples IS NULL THEN 'missing'
         WHEN unfilled THEN 'bad_range'
         WHEN coalesce(low, 0) < 1 THEN 'bad_k'
         WHEN n_resamples < 1 OR converge_dist < 0 OR NOT isfinite(converge_dist) THEN 'bad_limits'
         WHEN sample_size < high THEN 'small_sample'
         WHEN n_points < high THEN 'few_points'
         ELSE 'ok' END AS status
  FROM studies
  LEFT JOIN (SELECT study_id, count(*) AS n FROM usable_points GROUP BY ALL) USING (study_id)
  LEFT JOIN (SELECT study_id, min(b) AS low, max(b) AS high,
                    bool_or(a IS NULL OR b IS NULL) AS unfilled
             FROM spans GROUP BY ALL) USING (study_id)
),
ks AS (
  SELECT DISTINCT study_id, unnest(generate_series(least(a, b), greatest(a, b))) AS k
  FROM spans JOIN checked USING (study_id) WHERE status = 'ok'
)
SELECT study_id, n_points, status, string_agg(k::VARCHAR, ',' ORDER BY k) AS k_list
FROM checked LEFT JOIN ks USING (study_id) GROUP BY ALL
"""


def ignored_k_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of each submitted K list that are ignored or abort parsing."""
    return find_invalid_tokens(
        read_table(spark, data_dir, "studies"), STUDY_KEYS, "k_values"
    )


IGNORED_K_TOKENS_SQL = """
WITH tokens AS (
  SELECT study_id, (place - 1)::INT AS token_no, token,
         regexp_full_match(token, '[+-]?[0-9]+') AND try_cast(token AS INT) IS NOT NULL AS is_k
  FROM studies, unnest(string_split(k_values, ',')) WITH ORDINALITY AS t(token, place)
  QUALIFY k_values = '' OR bool_or(token != '') OVER (PARTITION BY study_id ORDER BY place DESC)
),
faults AS (
  SELECT study_id, token_no, token, IF(token = '...', 'bad_range', 'ignored') AS verdict
  FROM tokens WINDOW listed AS (PARTITION BY study_id ORDER BY token_no)
  QUALIFY NOT is_k
      AND NOT (token = '...' AND bool_or(is_k) OVER listed AND lead(is_k, 1, false) OVER listed)
)
SELECT * FROM faults QUALIFY token_no <= coalesce(
  min(token_no) FILTER (verdict = 'bad_range') OVER (PARTITION BY study_id), token_no)
"""


def centroid_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each centroid set to a text file in cluster order and read the files back."""
    centroids = inputs.load_centre_sets(spark, data_dir)
    path = new_output_path(spark, "centres")
    vector_text.write_centroids(centroids.table, path, centroids.keys)
    reloaded = vector_text.read_centroids(spark, path, DIM, centroids.keys)
    return inputs.by_coordinate(reloaded, "k", "h", "line_no", "dim", "coord")


CENTROID_SINK_SQL = f"""
WITH {sql.VALID_CENTROIDS_CTE}
SELECT k, h, (row_number() OVER (PARTITION BY k, h, dim ORDER BY cluster_no) - 1)::INT AS line_no,
       dim, centroid[dim + 1] AS coord
FROM centres, {sql.DIMS_SUBQUERY}
"""


def partition_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled points partitioned by cluster and summarise the written table."""
    points = inputs.points(spark, data_dir)
    centroids = inputs.centre_set(spark, data_dir)
    written = write_labelled_points(
        points, centroids, new_output_path(spark, "partition")
    )
    return written.groupBy("cluster_no").agg(
        F.count("*").alias("size"),
        F.countDistinct("study_id").alias("n_studies"),
        F.min("point_id").alias("min_point_id"),
        F.max("point_id").alias("max_point_id"),
        F.sum("dist2").alias("sse"),
    )


PARTITION_SINK_SQL = f"""
WITH {sql.ASSIGNMENTS_CTE}
SELECT cluster_no, count(*) AS size, count(DISTINCT study_id) AS n_studies,
       min(point_id) AS min_point_id, max(point_id) AS max_point_id, sum(dist2) AS sse
FROM daily GROUP BY cluster_no
"""
