import numpy as np
import pandas as pd
import pytest

from steadyk import limits
from steadyk.operators.support import assortativity, point_support
from steadyk.plans.spectral_choice import choose_partition
from tests.brute_force import LABEL_SCHEMA, table


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["broadcast", "joined"])
def test_support_and_assortativity_match_dense_reference(
    spark, configure, broadcast_rows
):
    configure({limits.BROADCAST_ROWS: broadcast_rows})
    rng = np.random.default_rng(0)
    samples = [
        (h, int(point)) for h in range(6) for point in rng.choice(60, 45, replace=False)
    ]
    rows = [
        (0, h, point, int(point + h + (rng.random() < 0.2)) % 3) for h, point in samples
    ]
    labels = table(spark, rows * 2 + [(0, 9, 1, None), (0, 0, 99, 0)], LABEL_SCHEMA)
    clusters = [(0, point, point % 3) for point in range(70)]
    partition = table(spark, clusters, "g int, point_id bigint, cluster_id bigint")
    support = point_support(labels, partition, ["g"])

    labels_pdf = pd.DataFrame(rows, columns=labels.columns)
    membership = pd.crosstab(labels_pdf.point_id, [labels_pdf.h, labels_pdf.cluster_no])
    affinity = membership.to_numpy() @ membership.to_numpy().T
    one_hot = np.eye(3)[membership.index % 3]
    actual = support.toPandas().sort_values("point_id")
    assert list(actual.point_id) == list(membership.index)
    np.testing.assert_allclose(
        actual.support, (affinity @ one_hot * one_hot).sum(1) / affinity.sum(1)
    )

    mixing_matrix = one_hot.T @ affinity @ one_hot / affinity.sum()
    chance_agreement = (mixing_matrix @ mixing_matrix).sum()
    expected = pytest.approx(
        (np.trace(mixing_matrix) - chance_agreement) / (1 - chance_agreement)
    )
    assert assortativity(support, ["g"]).collect() == [(0, 3, expected)]


def test_selects_most_stable_k_and_gives_unstable_point_low_support(spark):
    rng = np.random.default_rng(0)
    rows = [
        (1, 1, 0, 5, 0),
        (2, 2, 0, 0, 0),
        (2, 2, 0, 1, 1),
        (2, 3, 0, 0, 0),
        (2, 3, 0, 1, 2),
    ]
    for h in range(6):
        for point in range(91):
            cluster = (point + h if point == 90 else point) % 3
            is_target_cluster = cluster == h % 3
            split_label = 3 if is_target_cluster and rng.random() < 0.5 else cluster
            labels = [0, int(is_target_cluster), (cluster + h) % 3, split_label]
            rows += [(0, k, h, point, label) for k, label in enumerate(labels, 1)]
    schema = "study int, k int, h int, point_id bigint, cluster_no int"
    result = choose_partition(table(spark, rows, schema), ["study"])

    actual = sorted(result.labels.collect())
    assert [row.cluster_id for row in actual[:90]] == [point % 3 for point in range(90)]
    assert min(row.support for row in actual[:90]) > 0.95 and actual[90].support < 0.4
    assert {row.study: row.best_k for row in actual} == {0: 3, 1: 1, 2: 2}
    assert actual[91] == (1, 5, 5, 1.0, 1, None) and result.scores.count() == 7
