"""Brute-force reference implementations and assertion helpers for comparing results."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from steadyk.sources.tables import SCHEMAS

LABEL_SCHEMA = "g int, h int, point_id bigint, cluster_no int"


def table(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, so no Python worker is needed."""
    names = [field.split()[0] for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in names]
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), names=names), schema
    )


def make_points_df(spark, vectors):
    rows = list(enumerate(np.asarray(vectors, dtype=float).tolist()))
    return table(spark, rows, "point_id bigint, features array<double>")


def make_centroids_df(spark, centroid_sets):
    """Create a centroids DataFrame from a mapping of ``(k, h)`` to a centroid matrix."""
    rows = [
        (*key, i, c)
        for key, matrix in centroid_sets.items()
        for i, c in enumerate(matrix.tolist())
    ]
    return table(spark, rows, "k int, h int, cluster_no int, centroid array<double>")


def make_blobs(n, dim=2, seed=0):
    """Generate three well-separated clusters; point ``i`` belongs to cluster ``i % 3``."""
    centroids = np.pad([[0.0, 0.0], [100.0, 0.0], [50.0, 87.0]], [(0, 0), (0, dim - 2)])
    return centroids[np.arange(n) % 3] + np.random.default_rng(seed).normal(
        size=(n, dim)
    )


def read_valid_vectors(data_dir, name="points", dim=8):
    """Read the finite vectors of length ``dim`` from a Parquet table, indexed by its first column."""
    pdf = pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()
    vectors = pdf.set_index(pdf.columns[0])[
        "centroid" if "centroid" in pdf else "features"
    ]
    valid = vectors[
        [v is not None and len(v) == dim and np.isfinite(v).all() for v in vectors]
    ]
    return pd.DataFrame(np.stack(valid).astype(float), index=valid.index).sort_index()


def squared_distances(points, centroids):
    return ((np.asarray(points)[:, None] - np.asarray(centroids)[None]) ** 2).sum(
        axis=2
    )


def lloyd_step(points, centroids):
    points, nearest = np.asarray(points), squared_distances(points, centroids).argmin(
        axis=1
    )
    clusters = (points[nearest == j] for j in range(len(centroids)))
    return np.array(
        [
            members.mean(axis=0) if len(members) else c
            for members, c in zip(clusters, centroids)
        ]
    )


def lloyd(points, centroids, converge_dist, max_iterations):
    """Run Lloyd's algorithm and return the final centroids and the iteration count."""
    for n_iterations in range(1, max_iterations + 1):
        centroids, previous = lloyd_step(points, centroids), centroids
        if ((centroids - previous) ** 2).sum() <= converge_dist:
            break
    return centroids, n_iterations


def pair_counts(labels):
    """Count the runs in which each pair of points is co-clustered and co-sampled.

    Takes ``(group, h, point, cluster)`` rows and returns ``(coclustered, cosampled)``
    counts keyed by ``(group, i, j)``.
    """
    runs = defaultdict(dict)
    coclustered = Counter()
    cosampled = Counter()
    for group, h, point, cluster in labels:
        runs[group, h][point] = cluster
    for (group, _), run in runs.items():
        for i, j in combinations(sorted(run), 2):
            cosampled[group, i, j] += 1
            coclustered[group, i, j] += run[i] == run[j]
    return {pair: (coclustered[pair], n) for pair, n in cosampled.items()}


def build_merge_tree(labels):
    """Build one group's merge tree by greedy agglomerative clustering.

    Returns ``(point, position, parent, consensus, size)`` rows.
    """
    edges = {pair[1:]: np.array(counts) for pair, counts in pair_counts(labels).items()}
    members, merges = {row[2]: [row[2]] for row in labels}, {}
    while any(coclustered for coclustered, _ in edges.values()):
        consensus, a, b = max(
            (Fraction(*counts.tolist()), *pair) for pair, counts in edges.items()
        )
        merges[b] = a, float(consensus), len(members[b])
        members[a] += members.pop(b)
        for other in members:
            counts = edges.pop((min(b, other), max(b, other)), None)
            if counts is not None and other != a:
                pair = min(a, other), max(a, other)
                edges[pair] = edges.get(pair, 0) + counts
    merges |= {root: (None, None, len(points)) for root, points in members.items()}
    leaf_order = (point for root in sorted(members) for point in members[root])
    return [
        (point, position, *merges[point]) for position, point in enumerate(leaf_order)
    ]


def reference_consensus_matrix(points, centroid_sets):
    """Compute the dense consensus matrix of all points across the given centroid sets."""
    labels = [
        squared_distances(points, centroids).argmin(axis=1)
        for centroids in centroid_sets
    ]
    return np.mean([label[:, None] == label[None] for label in labels], axis=0)


def ambiguity(values):
    return (values * (1 - values)).mean() / (values.mean() * (1 - values.mean()))


def to_centroid_matrix(pdf, index_col="cluster_no", value="coord"):
    """Pivot long-format centroids (one row per coordinate) into a matrix."""
    return pdf.pivot(index=index_col, columns="dim", values=value).to_numpy()


def assert_converged(points, centroids, sizes, converge_dist=0.01):
    """Assert that cluster sizes match, none is empty, and the next shift is within tolerance."""
    counts = np.bincount(
        squared_distances(points, centroids).argmin(axis=1), minlength=len(centroids)
    )
    assert list(counts) == list(sizes) and counts.all()
    assert (
        (lloyd_step(points, centroids) - centroids) ** 2
    ).sum() <= converge_dist + 1e-9


def assert_labels_converged(points, labels, converge_dist=0.01):
    """Assert convergence from the labels, without access to the centroids.

    A cluster's mean ``dist2`` exceeds its variance by the squared centroid shift that remains.
    """
    points, shift = np.asarray(points), 0.0
    for cluster_no in set(labels.cluster_no):
        in_cluster = (labels.cluster_no == cluster_no).to_numpy()
        shift += labels.dist2[in_cluster].mean() - points[in_cluster].var(axis=0).sum()
    assert -1e-8 <= shift <= converge_dist + 1e-8


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables are equal, ignoring row order."""
    frames = []
    for data in (actual, expected):
        data = data if isinstance(data, pa.Table) else data.toArrow()
        sort_keys = [f.name for f in data.schema if not pa.types.is_floating(f.type)]
        frame = data.sort_by([(key, "ascending") for key in sort_keys]).to_pandas()
        for name in frame.select_dtypes("datetimetz"):
            frame[name] = frame[name].dt.tz_convert("UTC")
        frames.append(frame)
    pd.testing.assert_frame_equal(*frames, rtol=1e-9, atol=1e-9)


def run_sql(statement, data_dir):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()
