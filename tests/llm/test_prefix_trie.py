"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.llm.prefix_trie import build_prefix_trie, with_end_digests, with_turns
from tests.brute_force import table
from tests.llm.corpus import get_physical_plan

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COLLIDING_COLUMNS = (
    "depth node_id parent_id tokens slot count place storey n_leaves hash_0".split()
)


def reference_trie(rows, empty_conv_ids=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in empty_conv_ids})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    conversations = {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in conversations.items()
    }
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = [
            conv_id for conv_id in conv_ids if conversations[conv_id] == prefix
        ]
        yield (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(conv_ids),
            parents.count(prefix),
            len(set(subtree) - set(parents)),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
                for node in subtree
                if node
            ),
            len(terminal_ids),
            hashlib.sha256(",".join(map(str, terminal_ids)).encode()).hexdigest(),
        )


def make_edge_case_turns():
    rng = random.Random(0)
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], rng.choice(["yes", "nö 😀"]))
        for conv_id in range(-20, 60)
        for turn in range(rng.randint(1, 6))
    ]
    rows += [(conv_id, 0, "user", "the same again") for conv_id in range(900, 1400)]
    for conv_id, length, branch_depth in [
        (70, 31, 31),
        (71, 31, 16),
        (72, 16, 16),
        (73, 20, 15),
    ]:
        rows += [
            (conv_id, i, "user", "on" if i < branch_depth else str(conv_id))
            for i in range(length)
        ]
    long_text = "x" * 500_000
    rows += [
        (80, 0, "user", long_text),
        (81, 0, "user", long_text),
        (82, 0, "user", f"{long_text}y"),
    ]
    rows += [
        (83, 0, None, None),
        (84, 7, "", ""),
        (85, 0, "ab", "c"),
        (86, 0, "a", "bc"),
    ]
    rows += [
        (87, 1, "user", "b"),
        (87, 1, "user", "a"),
        (87, None, "user", "z"),
        (87, 1, "", "c"),
    ]
    rows += [
        (88, i, *message)
        for i, message in enumerate([("user", "z"), ("", "c"), ("user", "a")])
    ]
    rows += [(89, 0, "user", "twice")] * 2 + [
        (90, 0, "user", "twice"),
        (None, 0, "user", "yes"),
    ]
    rows += [
        (91, 0, "user", "p"),
        (91, 1, "user", "q"),
        (92, 0, "user", "q"),
        (92, 1, "user", "p"),
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize(
    "bounds",
    [{}, {limits.TASK_ROWS: 20, limits.BROADCAST_ROWS: 0}],
    ids=["whole", "split"],
)
def test_nodes_match_reference_trie(spark, configure, bounds):
    configure({"spark.sql.shuffle.partitions": 3, **bounds})
    rows = make_edge_case_turns()
    turns_df = table(spark, rows, TURN_SCHEMA).withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, F.lit("extra"))
    )
    conv_ids_df = table(spark, [(-99,), (5000,), (70,), (None,)], "conv_id bigint")
    nodes_df = with_end_digests(
        build_prefix_trie(turns_df.coalesce(2), conv_ids_df)
    ).drop("node_id", "parent_id")
    assert sorted(nodes_df.collect()) == sorted(reference_trie(rows, [-99, 5000]))


def test_paths_and_turns_match_nodes_with_custom_token_counts(spark):
    rows = [
        (conv_id, i, "user", texts[i])
        for conv_id, texts in enumerate(["abc", "abd"])
        for i in range(3)
    ]
    trie = build_prefix_trie(
        table(spark, rows, TURN_SCHEMA), tokens=10 * F.col("turn") + 1
    )
    assert get_physical_plan(trie.nodes).count("REPARTITION_BY_COL") == 1
    nodes_by_id = {bytes(node.node_id): node for node in trie.nodes.collect()}
    path = sorted(trie.paths.filter("conv_id = 1").collect())
    assert [step.is_end for step in path] == [False, False, False, True]
    path_nodes = [nodes_by_id[bytes(step.node_id)] for step in path]
    assert [node.parent_id for node in path_nodes] == [
        None,
        *(step.node_id for step in path[:-1]),
    ]
    assert [node.saved_tokens for node in path_nodes] == [12, 12, 11, 0]
    node_turns_df = with_turns(trie, table(spark, rows, TURN_SCHEMA)).select(
        "depth", "text", "n_convs"
    )
    assert sorted(node_turns_df.collect()) == [
        (1, "a", 2),
        (2, "b", 2),
        (3, "c", 1),
        (3, "d", 1),
    ]


def test_empty_input_yields_no_nodes(spark):
    assert (
        with_end_digests(build_prefix_trie(table(spark, [], TURN_SCHEMA))).collect()
        == []
    )
