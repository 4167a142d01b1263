"""Tests for queries on empty or near-empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from steadyk.queries import explaining

ROWS = {
    "points": {"point_id": 1, "features": [1.0] * 8},
    "centroids": {"k": 6, "h": 0, "cluster_no": 3, "centroid": [0.0] * 8},
    "wide_points": {"wide_id": 1, "features": [1.0] * 256},
    "large_memberships": {
        "study_id": 1,
        "k": 500,
        "h": 0,
        "point_id": 1,
        "cluster_no": 499,
    },
    "embeddings": {"vec_id": 1, "embedding": [1.0] * 64},
}


def write_tables(output_dir, schema_dir, tables):
    for name, rows in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(("label", "scores"), [(None, (0, None, None)), (4, (1, 1, 1))])
def test_class_agreement_with_at_most_one_labelled_row(
    spark, odd_dir, tmp_path, label, scores
):
    rows = [ROWS["embeddings"], {"vec_id": 2, "embedding": [2.0] * 64, "label": label}]
    input_dir = write_tables(tmp_path, odd_dir, {"embeddings": rows})
    assert explaining.class_agreement(spark, input_dir).collect() == [(2, *scores)]
