import random

import pandas as pd
import pytest

from steadyk.llm import quality, queries
from steadyk.llm.statements import BASE_MEASURES_SQL
from tests.brute_force import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    generate_text,
    run_sql,
    write_documents,
)

CLEAN_TEXT = generate_text(0, 80)
LINES = [generate_text(line, 10) for line in range(8)]

# Synthetic low-quality texts, keyed by the rule each one is designed to fail.
FAILING_TEXTS = {
    "too_short": "just four short words",
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "symbols": CLEAN_TEXT.replace(" ", " | ", 20),
    "repeated_lines": "\n".join(LINES + LINES[:5]),
    "short_words": " ".join(CLEAN_TEXT),
    "long_words": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_lines": "\n".join(f" • {line}" for line in LINES),
    "ellipsis_lines": "... \r\n".join(LINES),
    "broken_encoding": CLEAN_TEXT.replace("a", "�"),
    "filler_text": f"Lorem ipsum {CLEAN_TEXT}",
    "few_distinct_words": "yes no " * 40,
    "too_long": " ".join(f"word{i}" for i in range(100_001)),
    "under_50_words": generate_text(1, 49),
}


@pytest.fixture(scope="module")
def ledger(spark):
    evaluated_df = quality.evaluate_rules(
        documents(spark, [CLEAN_TEXT, None, *FAILING_TEXTS.values()])
    )
    assert not any(
        operator in get_physical_plan(evaluated_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    return spark.createDataFrame(evaluated_df.toArrow())


def test_metrics_match_sql_on_edge_case_and_repetitive_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "\n", "#<é ", " \r\n"]
    texts = ["".join(rng.choices(fragments[: 3 + n % 5], k=n)) for n in range(150)]
    input_dir = write_documents(
        tmp_path, [*EDGE_CASE_TEXTS, *texts, *("w " * n for n in (7, 8, 9, 20))]
    )
    expected = run_sql(BASE_MEASURES_SQL, input_dir)
    assert_same_rows(
        queries.quality_rules(spark, input_dir).select(expected.column_names), expected
    )


def test_filters_only_low_quality_documents_in_sample_data(spark, data_dir):
    result_df = queries.quality_rules(spark, data_dir)
    expected = run_sql(BASE_MEASURES_SQL, data_dir)
    assert_same_rows(result_df.select(expected.column_names), expected)
    pdf = result_df.toPandas().merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    assert not pdf.kept[pdf.base_failed].any()
    assert (pdf.kept == (pdf.quality == 1))[~pdf.base_failed].mean() > 0.97


def test_each_rule_sets_its_failure_bit(ledger):
    clean_row, null_row, *failing_rows = collect_sorted_by_id(
        quality.apply_policy(ledger, quality.STRICT)
    )
    assert clean_row.kept and clean_row.failed_bits == 0
    assert null_row.failed_rules == "too_short,under_50_words" and null_row.n_words == 0
    assert list(FAILING_TEXTS) == list(quality.RULES)
    for bit, (rule, row) in enumerate(zip(FAILING_TEXTS, failing_rows)):
        assert (
            row.failed_bits >> bit & 1
            and rule in row.failed_rules.split(",")
            and not row.kept
        )


def test_ablations_match_leave_one_out_reference(ledger):
    pdf, policy = ledger.toPandas(), quality.STANDARD
    ablations = {
        row.rule: row for row in quality.compute_ablations(ledger, policy).collect()
    }
    assert set(ablations) == set(policy.rules)
    for rule, row in ablations.items():
        rule_mask = quality.Policy("alone", (rule,)).mask
        other_failures = pdf.failed_bits & policy.mask & ~rule_mask
        fails_rule = pdf.failed_bits & rule_mask > 0
        assert (row.n_failed, row.n_kept_without) == (
            fails_rule.sum(),
            (other_failures == 0).sum(),
        )
        assert (
            row.rescued_words == pdf.n_words[fails_rule & (other_failures == 0)].sum()
        )
        assert all(
            bits & row.always_with == row.always_with
            for bits in other_failures[fails_rule]
        )
        assert all(
            bits | row.ever_with == row.ever_with for bits in other_failures[fails_rule]
        )


def test_handles_duplicate_rows_long_repetition_and_empty_input(spark):
    docs = documents(spark, ["w " * 150_000, "a", "a"], ids=[None, 1, 1])
    assert [
        row.n_repeat_words for row in collect_sorted_by_id(quality.evaluate_rules(docs))
    ] == [150_000, 0, 0]
    assert quality.compute_ablations(
        quality.evaluate_rules(documents(spark, []))
    ).isEmpty()


def test_ablations_match_per_document_failures_on_sample_data(spark, data_dir):
    failures = [
        row.failed_rules for row in queries.quality_rules(spark, data_dir).collect()
    ]
    rows = (
        queries.quality_ablations(spark, data_dir)
        .where("policy = 'standard-1'")
        .collect()
    )
    assert len(rows) == 13
    for row in rows:
        assert row.n_failed == sum(
            row.rule in failed_rules.split(",") for failed_rules in failures
        )
        assert row.n_kept_without == failures.count("") + failures.count(row.rule)
