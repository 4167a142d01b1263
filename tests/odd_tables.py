"""Generate a small synthetic test dataset with malformed, duplicate and edge-case rows."""

from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from steadyk.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}
_START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
_SEVEN_COORDINATES = "1 2 3 4 5 6 7"
_LINES = [
    *(
        f"{_SEVEN_COORDINATES} {last}"
        for last in ("8", "8", "+.5e1F  ", "5.D", "1e-999", "-0.0", "0.1f")
    ),
    *(
        f"{_SEVEN_COORDINATES} {last}"
        for last in ("NaN", "+NaN", "-Infinity", "1e999", "nan", "inf", "NaNf")
    ),
    *(
        f"{_SEVEN_COORDINATES} {last}"
        for last in ("0x1p3", ".", "e5", "1e", "８", "8\n", "8\r", "8\t", " 8")
    ),
    *(
        "",
        "   ",
        "NaN",
        _SEVEN_COORDINATES,
        f" {_SEVEN_COORDINATES} 8",
        f"﻿{_SEVEN_COORDINATES} 8",
        f"{_SEVEN_COORDINATES} 8\n{_SEVEN_COORDINATES} 8",
    ),
    "1 " * 5000,
    "1" * 400 + " " + _SEVEN_COORDINATES,
]
_FILE_NAMES = ["a.txt", "_hidden", "two words+%20", "", "dir/ü.txt.gz"]
_K_LISTS = [
    *(
        "2,...,4",
        "6,...,4,x, 3,+2",
        "1",
        "3,x,...,5",
        "2,...,2",
        "000000000000002",
        "2\n,3",
    ),
    *(
        "",
        "...",
        "2,...",
        "...,2",
        "2,...,...,4",
        "2,...,99999999999",
        "0,2",
        "-0",
        "٣",
        None,
    ),
    *("1,...,2147483647", ",,", ",2,,..,…,x,x,,", "x,...,y,...", "2,...,,"),
]


def write_edge_case_tables(output_dir) -> str:
    rng = np.random.default_rng(5)
    for name, rows in _generate_tables(rng).items():
        fields = (field.split() for field in SCHEMAS[name].split(", "))
        schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
        shuffled = [
            dict(zip(schema.names, rows[i])) for i in rng.permutation(len(rows))
        ]
        pq.write_table(
            pa.Table.from_pylist(shuffled, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_vectors(rng, n, dim):
    """Return mostly valid vectors in three clusters, mixed with malformed and duplicate ones."""
    vectors = (rng.normal(size=(n, dim)) + 4 * rng.integers(3, size=(n, 1))).tolist()
    padding = [1.0] * (dim - 1)
    edge_cases = [
        None,
        [],
        padding,
        [*padding, 1.0, 1.0],
        [*padding, None],
        [nan, *padding],
        [-inf, *padding],
    ]
    edge_cases += [
        [nan, None, *padding[1:]],
        [0.0] * dim,
        [-0.0] * dim,
        [0.0] * dim,
        vectors[0],
        [2.0] * dim,
    ]
    vectors[1 : 3 * len(edge_cases) : 3] = edge_cases
    return vectors


def _generate_tables(rng):
    def random_timestamp():
        return _START_TIME + timedelta(hours=int(rng.integers(96)))

    def sample_point_ids(n, replace=False):
        return rng.choice(np.arange(-5, 45), n, replace=replace).tolist()

    vectors = _generate_vectors(rng, 90, 8)
    studies = [1] * 50 + [2] * 30 + [3] * 2 + [None] * 8
    runs = [(1, k, h) for k in (1, 2, 3) for h in (-1, 0, 1, 2, 4, 10)] + [
        (9, 2, 3),
        (9, 2, 4),
    ]
    memberships = [
        (
            (
                study,
                k,
                h,
                point,
                None if rng.random() < 0.05 else point % k * 3 - h % 2,
                random_timestamp(),
            )
            if rng.random() < 0.85
            else (study, k, h, point, 0, random_timestamp())
        )
        for study, k, h in runs
        for point in sample_point_ids(22)
    ]
    memberships += [
        (2, 2, 0, 50, 0, random_timestamp()),
        (3, 2, 0, 76, None, random_timestamp()),
    ]
    samples = [
        (study, h, draw_no, point)
        for study, h, n in [
            (1, 0, 30),
            (1, 1, 25),
            (1, 3, 28),
            (1, 4, 2),
            (2, 1, 30),
            (9, 0, 1),
        ]
        for draw_no, point in enumerate(sample_point_ids(n, replace=True))
    ]
    feed = [
        (
            i,
            int(rng.integers(-5, 100)) if i % 3 else 7,
            i % 5 == 0,
            vector,
            measured_at,
            arrived_at,
        )
        for i, vector in enumerate(_generate_vectors(rng, 60, 8) + vectors[50:60])
        for arrived_at in [random_timestamp()]
        for measured_at in [
            None if i % 7 == 0 else arrived_at - timedelta(hours=i % 4 - 1)
        ]
    ]
    centroids = [
        (k, h, 2 * cluster_idx + 1, (rng.normal(size=8) + 2 * cluster_idx).tolist())
        for k, h in [(2, 1), (2, 3), (3, 1), (3, 2), (3, 3), (5, 0), (6, 1)]
        for cluster_idx in range(k)
    ]
    daily_centres = [[0.0] * 8, [4.0] * 8, [4.0] * 8, [8.0] * 8, [400.0] * 8, [nan] * 8]
    centroids += [(6, 0, *centre) for centre in enumerate(daily_centres)]
    centroids += [(2, 0, 0, [1.0]), (1, 1, 0, [1.0] * 8)]
    boundary_params = [
        (1, 0.1, 2),
        (9, nan, 2),
        (9, inf, 2),
        (9, -1.0, 2),
        (9, -0.0, 0),
        (None, 0.1, 2),
    ]
    study_params = [(k_list, 20, 0.0, 4) for k_list in _K_LISTS] + [
        ("2", *params) for params in boundary_params
    ]
    return {
        "points": list(zip(range(-5, 85), studies, vectors)),
        "point_lines": [(i, _FILE_NAMES[i % 5], line) for i, line in enumerate(_LINES)],
        "point_feed": feed + feed[::4],
        "wide_points": list(enumerate(_generate_vectors(rng, 45, 256))),
        "studies": [
            (study, *params) for study, params in enumerate(study_params, start=1)
        ],
        "samples": samples + samples[::6],
        "memberships": memberships + memberships[::9],
        "large_memberships": memberships + memberships[::9],
        "shifting_feed": feed,
        "centroids": centroids,
        "codebook": [
            (2**40 - i, vector)
            for i, vector in enumerate(daily_centres + vectors[60:70])
        ],
        "embeddings": [
            (i, vector, None if i % 9 == 0 else i % 4 - 1)
            for i, vector in enumerate(_generate_vectors(rng, 60, 64))
        ],
        "lineitem": [
            (i % 7, 1e3 * (i % 11), 0.1, [0.0, 0.5, None, inf][i % 4])
            for i in range(80)
        ],
    }
