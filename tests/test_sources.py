from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from steadyk import limits
from steadyk.sources import vector_text
from steadyk.sources.journal import Journal
from steadyk.sources.merged_table import GroupIndexedTable, MergedTable, sum_by_keys
from steadyk.sources.workspace import get_checkpoint_dir
from tests.brute_force import make_centroids_df, table


def test_strict_parsing_fails_on_malformed_line(spark):
    lines = table(spark, [("1e3 1.0f  ",), ("1,2",)], "line_text string")
    assert [row.features for row in vector_text.parse_lines(lines, 2).collect()] == [
        [1000.0, 1.0]
    ]
    with pytest.raises(SparkRuntimeException, match=r"bad_token\): 1,2"):
        vector_text.parse_lines(lines, 2, strict=True).count()


def test_load_points_assigns_ids_and_quarantines_malformed_lines(spark, tmp_path):
    (tmp_path / "in/deeper").mkdir(parents=True)
    # The malformed lines are synthetic test data.
    (tmp_path / "in/a b+c.txt").write_text("1 2\n1 2\n\nx y\n")
    (tmp_path / "in/deeper/b.txt").write_text("3 4\r\n1 2 3\nNaN 1")
    assert (
        vector_text.infer_dimension(vector_text.read_lines(spark, f"{tmp_path}/in"))
        == 2
    )

    result = vector_text.load_points(spark, f"{tmp_path}/in", 2, f"{tmp_path}/table")
    points = dict(result.points.collect())
    assert sorted(points.values()) == [[1, 2], [1, 2], [3, 4]]
    assert (result.n_points, result.n_rejected) == (3, 4)
    assert sorted(
        (r.file_name.rsplit("/")[-1], *r[1:]) for r in result.rejected.collect()
    ) == [
        ("a b+c.txt", 3, "", "empty"),
        ("a b+c.txt", 4, "x y", "bad_token"),
        ("b.txt", 2, "1 2 3", "wrong_dimension"),
        ("b.txt", 3, "NaN 1", "not_finite"),
    ]


def test_write_centroids_round_trips_exactly_and_overwrites_existing_output(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    path = str(tmp_path / "centres")
    centres = rng.normal(size=(40, 3)) * 10.0 ** rng.integers(-300, 300, (40, 3))
    centres[0] = [-0.0, 5e-324, 1.7976931348623157e308]
    for centroid_sets in ({(9, 9): centres[:1]}, {(2, -1): centres}):
        vector_text.write_centroids(
            make_centroids_df(spark, centroid_sets).repartition(5), path, ["k", "h"]
        )

    assert len(list(tmp_path.glob("centres/*/*/*.txt"))) == 1
    rows = sorted(vector_text.read_centroids(spark, path, 3, ["k", "h"]).collect())
    assert [row[:3] for row in rows] == [(2, -1, line_no) for line_no in range(40)]
    assert np.array([row.centroid for row in rows]).tobytes() == centres.tobytes()


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_journal_rejects_changed_arguments_and_duplicate_commits(spark, tmp_path):
    journal = Journal(spark, str(tmp_path)).bind({"ks": (2, 3)})
    for step in (10, 2):
        journal.commit(step, {"value": step / 3})
    assert Journal(spark, str(tmp_path)).bind({"ks": [2, 3]}).latest() == (
        10,
        {"value": 10 / 3},
    )
    with pytest.raises(ValueError, match="other arguments: ks"):
        journal.bind({"ks": [2]})
    with pytest.raises(RuntimeError, match="another writer"):
        journal.commit(2, {})


@pytest.mark.parametrize(
    ("family", "broadcast_rows"), [((), 9), (["a"], 9), (["a"], 0)]
)
def test_merge_is_idempotent_and_atomic(
    spark, configure, tmp_path, family, broadcast_rows
):
    configure({limits.BROADCAST_ROWS: broadcast_rows})

    def open_table():
        args = spark, str(tmp_path), sum_by_keys(["a", "b"])
        return GroupIndexedTable(*args, family) if family else MergedTable(*args)

    with pytest.raises(LookupError):
        open_table().read()
    for batch_id in (1, 2, 2, 3, 1):
        batch = table(spark, [(0, 0, 1), (batch_id, 0, 5)], "a int, b int, n bigint")
        open_table().merge(batch_id, batch)
    failing_batch = spark.range(8).selectExpr(
        "0 AS a", "int(id) AS b", "IF(id = 7, raise_error('stopped midway'), id) AS n"
    )
    with pytest.raises(Exception, match="stopped midway"):
        open_table().merge(4, failing_batch)
    assert sorted(open_table().read().collect()) == [
        (0, 0, 3),
        (1, 0, 5),
        (2, 0, 5),
        (3, 0, 5),
    ]


def test_rejected_line_numbers_are_correct_across_file_splits(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": 300})
    (tmp_path / "in.txt").write_text(("1 2\n" * 99 + "x\n") * 3)
    result = vector_text.load_points(
        spark, f"{tmp_path}/in.txt", 2, f"{tmp_path}/table"
    )
    assert sorted(row.line_no for row in result.rejected.collect()) == [100, 200, 300]
    assert result.file_report().first()[1:] == (300, 3, 100)
