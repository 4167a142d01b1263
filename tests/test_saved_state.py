"""Tests for resuming interrupted jobs and handling replayed batches idempotently."""

from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from steadyk import limits
from steadyk.functions.lloyd import StoppingCriteria
from steadyk.operators.centres import Centres
from steadyk.plans.incremental import LabelTable, PairCountTable
from steadyk.plans.resumable_fit import resumable_fit
from steadyk.plans.stored_resamples import fit_resamples, resumable_sweep
from steadyk.sources.journal import Journal
from steadyk.sources.merged_table import GroupIndexedTable, sum_by_keys
from steadyk.sources.tables import SCHEMAS
from tests import brute_force
from tests.brute_force import assert_same_rows, make_blobs, make_points_df, table


def stop(*arguments):
    raise InterruptedError


def test_resumed_fit_matches_uninterrupted_fit(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(200, 2))
    criteria = StoppingCriteria(0.001, max_passes=5)
    points = make_points_df(spark, vectors)
    initial_centres = Centres.from_vectors(spark, vectors[:3])
    uninterrupted_df = resumable_fit(
        points, initial_centres, criteria, f"{tmp_path}/whole"
    )
    state_dir = str(tmp_path)

    assert (
        resumable_fit(
            points, initial_centres, criteria, state_dir, stop_after=2
        ).count()
        == 2
    )
    assert not (tmp_path / "centres").exists()
    # Simulate the partial record left by a crash during a write.
    (tmp_path / "_records/half-written.draft").write_text('{"pass_no": 3, "sse"')
    assert_same_rows(
        resumable_fit(points, initial_centres, criteria, state_dir), uninterrupted_df
    )
    expected = brute_force.lloyd(vectors, vectors[:3], 0.001, 5)[0]
    np.testing.assert_allclose(
        np.loadtxt(next(tmp_path.glob("centres/*.txt"))), expected
    )

    with pytest.raises(ValueError, match="other arguments: points"):
        resumable_fit(
            points.where("point_id > 0"), initial_centres, criteria, state_dir
        )
    with pytest.raises(ValueError, match="other arguments"):
        resumable_fit(points, initial_centres, StoppingCriteria(0.5), state_dir)


def test_resumed_sweep_reuses_only_committed_k_values(spark, tmp_path, monkeypatch):
    samples = spark.range(90).selectExpr(
        "1L AS study_id", "int(id % 2) AS h", "id AS draw_no", "id % 40 AS point_id"
    )
    sweep_args = (
        samples,
        make_points_df(spark, make_blobs(40)),
        2,
        [2, 3],
        StoppingCriteria(0.01),
    )
    first_run_files = resumable_sweep(
        *sweep_args, str(tmp_path), stop_after=1
    ).inputFiles()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "commit", stop)
        resumable_sweep(*sweep_args, str(tmp_path))

    labels = resumable_sweep(*sweep_args, str(tmp_path))
    assert set(first_run_files) < set(labels.inputFiles())
    assert [len(list(tmp_path.glob(f"labels-k{k}-*"))) for k in (2, 3)] == [1, 2]
    assert_same_rows(labels, fit_resamples(*sweep_args).labels.select(labels.columns))
    with pytest.raises(ValueError, match="other arguments: ks"):
        resumable_sweep(*sweep_args[:3], [2, 4], sweep_args[4], str(tmp_path))


def test_late_and_replayed_messages_do_not_overwrite_newer_ones(spark, tmp_path):
    def make_message(feed_id, point_id, x, day):
        timestamp = day and datetime(2025, 3, day, tzinfo=UTC)
        return feed_id, point_id, x is None, x and [x], timestamp, timestamp

    def open_table(second_centre=10.0):
        centres = Centres.from_vectors(spark, np.array([[0.0], [second_centre]]))
        return LabelTable(spark, str(tmp_path), centres)

    newer = [
        make_message(5, 0, None, 5),
        make_message(6, 1, 9.0, 5),
        make_message(7, 8, 1.0, 5),
    ]
    older = [
        make_message(8, 0, 1.0, 4),
        make_message(1, 1, 2.0, 5),
        make_message(2, 2, 8.0, None),
    ]
    no_ops = [make_message(3, 3, float("nan"), 9), make_message(4, 77, None, 9)]
    open_table().load(make_points_df(spark, [[0], [1], [2], [3]]))
    for batch_id, batch in [
        (1, newer),
        (2, older + no_ops),
        (2, older),
        (3, older + older),
    ]:
        open_table().merge(batch_id, table(spark, batch, SCHEMAS["point_feed"]))
    expected = [(1, 1, 1.0, 6), (2, 1, 4.0, 2), (3, 0, 9.0, None), (8, 0, 1.0, 7)]
    assert sorted(open_table().read().collect()) == expected
    with pytest.raises(ValueError, match="other arguments: centres"):
        open_table(second_centre=11.0)


@pytest.mark.parametrize("task_cells", [10**6, 0], ids=["whole", "tiled"])
def test_pair_counts_are_independent_of_batching(
    spark, configure, tmp_path, monkeypatch, task_cells
):
    configure({limits.TASK_CELLS: task_cells, limits.TILE_LABELS: 9})
    rng = np.random.default_rng(0)
    rows = [
        (g, h, i, int(rng.integers(2)))
        for i in range(8)
        for g in (1, 2)
        for h in range(3)
    ]
    schema = "study_id bigint, h int, point_id bigint, cluster_no int, k int"
    labels = [(*row, 2) for row in rows]
    first_batch = table(spark, labels[:29], schema)
    second_batch = table(spark, labels[20:], schema)

    PairCountTable(spark, str(tmp_path)).merge(0, first_batch)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(GroupIndexedTable, "merge", stop)
        PairCountTable(spark, str(tmp_path)).merge(1, second_batch)
    for batch_id, batch in [(1, second_batch), (1, second_batch), (2, first_batch)]:
        PairCountTable(spark, str(tmp_path)).merge(batch_id, batch)
    counts = PairCountTable(spark, str(tmp_path)).read().drop("k").collect()
    assert sorted(counts) == sorted(
        (*p, *n) for p, n in brute_force.pair_counts(rows).items()
    )


def test_partition_count_scales_with_stored_pairs(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": 2, limits.PARTITION_VALUES: 6000})
    rows = [(1, h, point, point % (2 + h)) for h in range(3) for point in range(100)]
    schema = "study_id bigint, h int, point_id bigint, cluster_no int, k int"
    labels = table(spark, [(*row, 2) for row in rows], schema)
    pair_table = PairCountTable(spark, str(tmp_path))
    for h in range(3):
        pair_table.merge(h, labels.where(f"h = {h}"))

    counts = (
        pair_table.read()
        .selectExpr("* EXCEPT (k)", "spark_partition_id() AS task")
        .collect()
    )
    expected = sorted((*pair, *n) for pair, n in brute_force.pair_counts(rows).items())
    assert sorted(row[:-1] for row in counts) == expected
    assert max(Counter(row.task for row in counts).values()) < 1000
    assert (
        max(
            len(pd.read_parquet(file))
            for file in tmp_path.glob("counts/part-1-*/part*")
        )
        < 1000
    )


def test_merge_rewrites_only_affected_groups(spark, tmp_path):
    totals = GroupIndexedTable(
        spark, str(tmp_path), sum_by_keys(["study", "pair"]), ["study"]
    )
    batches = [(1, 2, 3), (1,), (1, 4), (1, 2)]
    for batch_id, studies in enumerate(batches):
        batch_df = table(
            spark, [(study, 0, 1) for study in studies], "study int, pair int, n bigint"
        )
        totals.merge(batch_id, batch_df)
        (part_dir,) = tmp_path.glob(f"part-{batch_id}-*")
        assert sorted(pd.read_parquet(part_dir).study) == list(studies)
    assert sorted(totals.read().collect()) == [
        (1, 0, 4),
        (2, 0, 2),
        (3, 0, 1),
        (4, 0, 1),
    ]
