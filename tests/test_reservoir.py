from datetime import timedelta

from steadyk.operators.sampling import subsample
from steadyk.sources.journal import Journal
from steadyk.streaming.reservoir import ReservoirSamplingJob, get_latest_messages
from tests.brute_force import table
from tests.test_streaming import START_TIME, run_on_table


def make_message(feed_id, point_id, hour, vector=(1.0, 2.0)):
    event_time = None if hour is None else START_TIME + timedelta(hours=hour)
    return (
        feed_id,
        point_id,
        vector is None,
        vector and list(vector),
        event_time,
        START_TIME,
    )


def run(spark, configure, base_dir, batches):
    configure({"spark.sql.shuffle.partitions": 2})
    return run_on_table(
        spark,
        base_dir,
        "point_feed",
        batches,
        lambda feed_df: get_latest_messages(feed_df, 2),
        lambda: ReservoirSamplingJob(
            spark, f"{base_dir}/state", size=20, n_resamples=3
        ),
    )


def test_resamples_match_batch_sample_after_deletes_and_crash_recovery(
    spark, configure, tmp_path
):
    inserts = [make_message(i, i, 5) for i in range(2000)]
    deletes = [make_message(2000 + i, i, 6, None) for i in range(2000) if i % 10]
    # Stale upserts and deletes (ignored), an invalid vector, redeliveries, and valid upserts.
    last_batch = [
        make_message(4000 + i, i, (4, None)[i % 2], (0, 0) if i % 5 else None)
        for i in range(99)
    ]
    last_batch += [
        make_message(5000, 1, 9, (1.0,)),
        *inserts[:50],
        make_message(5001, 3000, None),
    ]
    last_batch += [
        make_message(6000 + i, i, 5, (float(i), 0.0)) for i in range(0, 2000, 20)
    ]
    job = run(spark, configure, tmp_path, [inserts, deletes, last_batch])

    expected_live = [(i, i if i % 20 else 6000 + i) for i in range(0, 2000, 10)] + [
        (3000, 5001)
    ]
    assert (
        sorted(job.live_points().select("point_id", "feed_id").collect())
        == expected_live
    )
    sample_df = subsample(
        table(spark, expected_live, "point_id bigint, feed_id bigint"),
        len(expected_live),
        20,
        3,
    )
    expected = sorted(sample_df.select("h", "point_id", "feed_id").collect())
    rows = sorted(job.resamples().collect())
    assert [row[:4] for row in rows] == [
        (h, i % 20, *ids) for i, (h, *ids) in enumerate(expected)
    ]
    assert all(row.features[0] == row.point_id for row in rows if row.feed_id >= 6000)
    sample_fractions = [
        Journal(spark, f"{tmp_path}/state").read(batch_id)["share"]
        for batch_id in range(3)
    ]
    assert sample_fractions[0] < 0.1 < sample_fractions[1] == sample_fractions[2]


def test_resamples_contain_all_live_points_when_below_sample_size(
    spark, configure, tmp_path
):
    job = run(
        spark,
        configure,
        tmp_path,
        [[make_message(0, 7, 1), make_message(1, 8, 1, None)]],
    )
    assert sorted(row[:4] for row in job.resamples().collect()) == [
        (h, 0, 7, 0) for h in range(3)
    ]
