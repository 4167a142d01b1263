"""Tests for streaming jobs with uneven batch boundaries, redelivery and a crash before commit."""

from datetime import UTC, datetime, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from steadyk import limits
from steadyk.operators.centres import Centres
from steadyk.plans.sweep import SweepArguments
from steadyk.sources.tables import SCHEMAS
from steadyk.streaming.batches import new_vectors, read_table_stream
from steadyk.streaming.connectivity import ConnectivityScoreJob, new_labels
from steadyk.streaming.following import CentroidUpdateJob
from steadyk.streaming.labelling import WindowedClusterStatsJob, MessageLabellingJob
from steadyk.streaming.reselection import DriftRule, KReselectionJob
from steadyk.streaming.text_ingest import TextIngestJob, read_line_stream
from tests.brute_force import make_blobs, squared_distances, pair_counts, table

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
CENTROIDS = np.array([[0.0, 0.0], [100.0, 0.0], [900.0, 900.0]])

# One message per hour for six days. The third cluster appears on the third day.
VECTORS = make_blobs(144)
VECTORS[2:48:3] = VECTORS[0:48:3]
DELAYS = np.array([0, 1, 2, 0, 0, 200])[np.arange(144) % 6]
NEAREST_CLUSTERS = squared_distances(VECTORS, CENTROIDS).argmin(axis=1)
LATE_MESSAGE_IDS = (5, 23, *range(24, 48), 90)


def run_with_restarts(batches, write_batch, read_stream, create_job):
    """Restart the job after each batch. The second crashes after processing, before Spark commits it."""
    for index, input_batch in enumerate(batches):
        write_batch(index, input_batch)
        if index == 1:
            failing_job = create_job()

            def process_then_fail(batch, batch_id, process=failing_job.process):
                process(batch, batch_id)
                raise InterruptedError("lost before the commit")

            failing_job.process = process_then_fail
            with pytest.raises(StreamingQueryException, match="lost before the commit"):
                failing_job.catch_up(read_stream())
        else:
            create_job().catch_up(read_stream())
    return create_job()


def run_on_table(spark, base_dir, table_name, batches, transform, create_job):
    def write_batch(index, rows):
        table(spark, rows, SCHEMAS[table_name]).coalesce(1).write.parquet(
            f"{base_dir}/in/{index}"
        )

    def read_stream():
        return transform(read_table_stream(spark, f"{base_dir}/in", table_name))

    return run_with_restarts(batches, write_batch, read_stream, create_job)


@pytest.fixture
def run_on_feed(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": 2})
    rows = [
        (
            i,
            i % 50,
            False,
            vector,
            START_TIME + timedelta(hours=i - delay),
            START_TIME + timedelta(hours=i),
        )
        for i, (vector, delay) in enumerate(zip(VECTORS.tolist(), DELAYS.tolist()))
    ]
    ignored_rows = [
        (900, 1, True, [1.0, 1.0], START_TIME, START_TIME),
        (901, 1, False, [1.0], None, START_TIME),
    ]

    def run(job_type, *job_args, late=()):
        """Run the job, delaying the message IDs in ``late`` until the last batch, days out of order."""
        on_time_rows = [row for row in rows if row[0] not in late]
        last_batch = on_time_rows[100:] + [rows[i] for i in late] + rows[::7]
        batches = [
            on_time_rows[:30] + ignored_rows + on_time_rows[:3],
            on_time_rows[25:100],
            last_batch,
        ]

        def create_job():
            centres = Centres.from_vectors(spark, CENTROIDS)
            return job_type(spark, f"{tmp_path}/job", centres, *job_args)

        return run_on_table(
            spark,
            tmp_path,
            "point_feed",
            batches,
            lambda feed: new_vectors(feed, 2),
            create_job,
        )

    return run


def test_each_message_is_labelled_exactly_once(run_on_feed):
    labels = (
        run_on_feed(MessageLabellingJob, late=LATE_MESSAGE_IDS)
        .labels()
        .select("feed_id", "cluster_no")
    )
    assert sorted(labels.collect()) == list(enumerate(NEAREST_CLUSTERS))


def test_windows_count_late_messages_separately(run_on_feed):
    windows = run_on_feed(WindowedClusterStatsJob, late=LATE_MESSAGE_IDS).windows()
    rows = windows.selectExpr("*", "unix_seconds(window_start) AS second").collect()
    assert sum(row.n_timely + row.n_late for row in rows) == 144
    for row in rows:
        in_window = (np.arange(144) - DELAYS) // 6 == (
            row.second - START_TIME.timestamp()
        ) / 21_600
        in_cluster = in_window & (NEAREST_CLUSTERS == row.cluster_no)
        on_time = DELAYS <= 1
        assert (row.n_timely, row.n_late) == (
            sum(in_cluster & on_time),
            sum(in_cluster & ~on_time),
        )
        assert row.share == (
            row.n_timely / sum(in_window & on_time)
            if any(in_window & on_time)
            else None
        )
        min_dist2 = squared_distances(VECTORS[in_cluster & on_time], CENTROIDS).min(
            axis=1
        )
        assert row.mean_dist2 == (
            pytest.approx(min_dist2.mean()) if len(min_dist2) else None
        )


@pytest.mark.parametrize(
    ("late", "bounds"),
    [
        ((), {}),
        ((47,), {}),
        (LATE_MESSAGE_IDS, {}),
        ((47,), {limits.BROADCAST_VALUES: 0}),
    ],
    ids=["in order", "over midnight", "days late", "as tables"],
)
def test_centroids_are_updated_daily_with_decay(run_on_feed, configure, late, bounds):
    configure(bounds)
    centres, weights = CENTROIDS.copy(), np.zeros(3)
    for daily_vectors in np.split(VECTORS, 6):
        nearest = squared_distances(daily_vectors, centres).argmin(axis=1)
        weights = weights / 2
        for j in set(nearest):
            assigned = daily_vectors[nearest == j]
            centres[j] = (weights[j] * centres[j] + assigned.sum(axis=0)) / (
                weights[j] + len(assigned)
            )
            weights[j] += len(assigned)
    rows = (
        run_on_feed(CentroidUpdateJob, late=late)
        .centres()
        .toPandas()
        .sort_values("cluster_no")
    )
    np.testing.assert_allclose(np.stack(rows.centroid), centres)
    assert list(rows.weight) == list(weights) and rows.n_assigned.sum() == 144


def test_k_is_reselected_after_new_cluster_appears(run_on_feed, tmp_path):
    sweep_args = SweepArguments(
        [2, 3, 4], 20, converge_dist=0.0, n_resamples=10, n_starts=6
    )
    job = run_on_feed(
        KReselectionJob, sweep_args, DriftRule(tolerance=2.0, min_messages=20), late=[4]
    )
    labels = job.labels().toPandas().sort_values("feed_id")
    assert list(labels.feed_id) == list(range(144))
    assert list(labels.model_no) == [int(i == 4 or i >= 72) for i in range(144)]
    refit_labels = labels[labels.model_no == 1]
    assert (
        len(set(zip(refit_labels.cluster_no, refit_labels.feed_id % 3))) == 3
        and refit_labels.dist2.max() < 30
    )
    assert len(pd.read_parquet(tmp_path / "job/models/1/scores")) == 3


@pytest.mark.parametrize(
    ("job_type", "arguments", "others", "count"),
    [
        (MessageLabellingJob, [], [], lambda job: job.labels().count()),
        (
            WindowedClusterStatsJob,
            [],
            ["1 day"],
            lambda job: job.windows().toPandas().n_timely.sum(),
        ),
        (
            CentroidUpdateJob,
            [],
            [0.9],
            lambda job: job.centres().toPandas().n_assigned.sum(),
        ),
        (
            KReselectionJob,
            [SweepArguments([2], 9, 0.0, 2)],
            [DriftRule(1)],
            lambda job: job.labels().count(),
        ),
    ],
    ids=["labels", "windows", "following", "reselection"],
)
def test_jobs_keep_old_messages_and_reject_changed_arguments_on_restart(
    spark, configure, tmp_path, job_type, arguments, others, count
):
    configure({"spark.sql.shuffle.partitions": 2})
    timestamps = [
        START_TIME + timedelta(days=10),
        START_TIME,
        datetime(1970, 1, 1, tzinfo=UTC),
    ]
    batches = [
        [(i, i, False, [1.0, 2.0], ts, ts)] * 2 for i, ts in enumerate(timestamps)
    ]

    def create_job(centres=CENTROIDS, *extra_args):
        initial_centres = Centres.from_vectors(spark, centres)
        return job_type(
            spark, f"{tmp_path}/job", initial_centres, *arguments, *extra_args
        )

    transform = partial(new_vectors, dim=2)
    assert (
        count(
            run_on_table(spark, tmp_path, "point_feed", batches, transform, create_job)
        )
        == 3
    )
    for changed_args in [
        (CENTROIDS + 1,),
        *((CENTROIDS, extra_arg) for extra_arg in others),
    ]:
        with pytest.raises(ValueError, match="other arguments"):
            create_job(*changed_args)


def test_connectivity_scores_are_correct_when_runs_span_batches(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": 2})
    labels = [
        (k, h, i, (i * i + h) % k) for i in range(9) for k in (2, 3) for h in range(3)
    ]
    rows = [
        (1, *label, START_TIME + timedelta(hours=n)) for n, label in enumerate(labels)
    ]
    edge_case_rows = [(1, 2, 0, 77, None, START_TIME), (2, 2, 0, 5, 0, START_TIME)]
    job = run_on_table(
        spark,
        tmp_path,
        "memberships",
        [rows[:20] + edge_case_rows, rows[15:40], rows[40:] + rows[:5]],
        new_labels,
        lambda: ConnectivityScoreJob(spark, f"{tmp_path}/job"),
    )
    counts = pair_counts(labels)
    co_clustered = {
        k: sum(n[0] for pair, n in counts.items() if pair[0] == k) for k in (2, 3)
    }
    expected = [
        (1, k, n, 108, n / 108, n == max(co_clustered.values()))
        for k, n in co_clustered.items()
    ]
    assert sorted(job.scores().collect()) == [*expected, (2, 2, 0, 0, None, False)]


def test_text_files_are_ingested_exactly_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    job = run_with_restarts(
        # The malformed lines are synthetic test data.
        ["1 2\n1 2\n\n", "x y\n", "3 4\n1 2 3\n"],
        lambda index, text: (tmp_path / f"in/{index}.txt").write_text(text),
        lambda: read_line_stream(spark, f"{tmp_path}/in", max_files=1),
        lambda: TextIngestJob(spark, f"{tmp_path}/job", 2),
    )
    report = sorted(
        (row.file_name[-5:], *row[1:]) for row in job.file_report().collect()
    )
    assert report == [
        ("0.txt", 2, 1, 10.0),
        ("1.txt", 0, 1, 0.0),
        ("2.txt", 1, 1, 25.0),
    ]
    assert sorted(row.line_text for row in job.quarantine().collect()) == [
        "",
        "1 2 3",
        "x y",
    ]
    assert TextIngestJob(spark, f"{tmp_path}/unused", 2).file_report().isEmpty()
