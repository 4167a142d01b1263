"""DuckDB SQL fragments shared by the brute-force reference queries."""

from steadyk.queries.inputs import DIM


def usable(vector: str, dim: int = DIM) -> str:
    """Build a predicate that checks that the vector has exactly ``dim`` elements, all finite."""
    finite = f"list_filter({vector}, lambda x: isfinite(x))"
    return f"coalesce(len({vector}) = {dim} AND len({finite}) = {dim}, false)"


def dist2(left: str, right: str, dim: int = DIM) -> str:
    """Build an expression for the squared Euclidean distance between two vectors."""
    return (
        "("
        + " + ".join(f"({left}[{i}] - {right}[{i}]) ** 2" for i in range(1, dim + 1))
        + ")"
    )


def mean(vector: str, dim: int = DIM) -> str:
    """Build an aggregate expression for the element-wise mean of a vector column."""
    return "[" + ", ".join(f"avg({vector}[{i}])" for i in range(1, dim + 1)) + "]"


def snap_to_zero(value: str, tolerance: float = 1e-9) -> str:
    """Build an expression that replaces values within ``tolerance`` of zero with 0."""
    return f"CASE WHEN abs({value}) < {tolerance} THEN 0 ELSE {value} END"


DIMS_SUBQUERY = f"(SELECT range::INT AS dim FROM range({DIM}))"

VALID_POINTS_CTE = (
    f"usable_points AS MATERIALIZED (SELECT * FROM points WHERE {usable('features')})"
)

VALID_CENTROIDS_CTE = (
    f"centres AS MATERIALIZED (SELECT * FROM centroids WHERE {usable('centroid')})"
)

ASSIGNMENTS_CTE = f"""{VALID_POINTS_CTE}, {VALID_CENTROIDS_CTE},
distances AS (
  SELECT *, {dist2('features', 'centroid')} AS dist2 FROM usable_points, centres
),
assigned AS MATERIALIZED (
  SELECT * FROM distances
  QUALIFY row_number() OVER (PARTITION BY k, h, point_id ORDER BY dist2, cluster_no) = 1
),
daily AS (SELECT * FROM assigned WHERE k = 6 AND h = 0)"""

LABELS_CTE = """labelled AS (
  SELECT DISTINCT study_id, k, h, point_id, cluster_no FROM memberships
  WHERE cluster_no IS NOT NULL
)"""

PAIRS_FROM_LABELS_CTE = """meetings AS (
  SELECT study_id, k, h, a.point_id AS point_i, b.point_id AS point_j,
         a.cluster_no = b.cluster_no AS connected
  FROM labelled a JOIN labelled b USING (study_id, k, h) WHERE a.point_id < b.point_id
),
pairs AS (
  SELECT study_id, k, point_i, point_j, count(*) FILTER (connected) AS together,
         count(*) AS cosampled, together / cosampled AS m
  FROM meetings GROUP BY study_id, k, point_i, point_j
),
measures AS (
  SELECT study_id, k, count(m) AS n_pairs, avg(m) AS mean_consensus,
         avg(m * (1 - m)) / nullif(avg(m) * (1 - avg(m)), 0) AS ambiguity
  FROM (SELECT DISTINCT study_id, k FROM labelled)
  LEFT JOIN (SELECT * FROM pairs WHERE cosampled >= 2) USING (study_id, k)
  GROUP BY study_id, k
)"""

PAIRS_CTE = f"{LABELS_CTE}, {PAIRS_FROM_LABELS_CTE}"

CONNECTIVITY_FROM_LABELS_CTE = """connectivity AS (
  SELECT study_id, k, n_runs, count(*) FILTER (connected) AS connected_pairs,
         count(connected) AS cosampled_pairs,
         connected_pairs / nullif(cosampled_pairs, 0) AS avg_connectivity
  FROM (SELECT study_id, k, count(DISTINCT h) AS n_runs FROM labelled GROUP BY ALL)
  LEFT JOIN meetings USING (study_id, k) GROUP BY study_id, k, n_runs
)"""

PARSED_LINES_CTE = f"""tokenised AS (
  SELECT *, rtrim(line_text, ' ') AS text, string_split(text, ' ') AS tokens FROM point_lines
),
converted AS (
  SELECT *, list_transform(tokens, lambda t: try_cast(rtrim(t, 'fFdD') AS DOUBLE)) AS features
  FROM tokenised
),
lines AS MATERIALIZED (
  SELECT line_id, file_name, features,
    CASE WHEN text = '' THEN 0 ELSE len(tokens) END::INT AS n_tokens,
    CASE
      WHEN text = '' THEN 'empty'
      WHEN NOT list_bool_and(list_transform(tokens, lambda t: regexp_full_match(t,
        '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?|NaN|Infinity)')))
        THEN 'bad_token'
      WHEN len(list_filter(features, lambda x: isfinite(x))) < len(tokens) THEN 'not_finite'
      WHEN len(tokens) != {DIM} THEN 'wrong_dimension'
    END AS reason
  FROM converted
)"""


def initial_centroids_cte(n_centroids: str) -> str:
    """Build the ``starts`` CTE from each run's first ``n_centroids`` distinct vectors.

    Vectors come from ``members``, ordered by ``turn``. Runs with too few are excluded.
    """
    return f"""starts AS (
  SELECT run, features AS centroid,
         (row_number() OVER (PARTITION BY run ORDER BY min(turn)) - 1)::INT AS cluster_no
  FROM members GROUP BY run, features
  QUALIFY cluster_no < {n_centroids} AND count(*) OVER (PARTITION BY run) >= {n_centroids}
)"""


def lloyd_cte(converge_dist: float = 0.01, max_passes: int = 20, dim: int = DIM) -> str:
    """Build recursive CTEs that run k-means (Lloyd's algorithm) on ``members`` from ``starts``.

    ``turn`` must uniquely identify each member within a run. ``passes`` holds the centroids after
    each iteration, ``fitted`` the final centroids, ``nearest`` each member's nearest final
    centroid, and ``clusters`` the size and SSE of each cluster.
    """
    distance = dist2("features", "centroid", dim)
    is_nearest = f"row_number() OVER (PARTITION BY run, turn ORDER BY {distance}, cluster_no) = 1"
    return f"""passes(run, cluster_no, centroid, n_passes, shift) AS (
  SELECT run, cluster_no, centroid, 0, 'inf'::DOUBLE FROM starts
  UNION ALL (
    WITH moving AS (SELECT * FROM passes WHERE shift > {converge_dist} AND n_passes < {max_passes}),
    means AS (
      SELECT run, cluster_no, {mean('features', dim)} AS target
      FROM (SELECT * FROM members JOIN moving USING (run) QUALIFY {is_nearest})
      GROUP BY run, cluster_no
    )
    SELECT run, cluster_no, coalesce(target, centroid), n_passes + 1,
           sum(coalesce({dist2('target', 'centroid', dim)}, 0)) OVER (PARTITION BY run)
    FROM moving LEFT JOIN means USING (run, cluster_no)
  )
),
fitted AS MATERIALIZED (
  SELECT *, shift <= {converge_dist} AS converged FROM passes
  QUALIFY n_passes = max(n_passes) OVER (PARTITION BY run)
),
nearest AS (SELECT *, {distance} AS dist2 FROM members JOIN fitted USING (run) QUALIFY {is_nearest}),
clusters AS (
  SELECT fitted.*, count(dist2) AS size, coalesce(sum(dist2), 0) AS sse
  FROM fitted LEFT JOIN nearest USING (run, cluster_no) GROUP BY ALL
)"""
