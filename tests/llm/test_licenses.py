import re

import pytest

from steadyk.llm import queries
from steadyk.llm.license_rules import MAX_RULE_WORDS, RULES, Rule
from steadyk.llm.licenses import scan_licenses
from steadyk.llm.statements import BASE_PHRASES_SQL
from tests.brute_force import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    run_sql,
    write_documents,
)

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc-sa-4.0",
    "the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "GNU Lesser General Public Licence v2.1": "lgpl-2.1",
    "// SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "see https://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa",
    "Copyright (c) 2021 Someone. ALL\n# RIGHTS_RESERVED": "copyright,reserved",
    "Tous droits réservés.": "reserved",
    "Er kommt mit dem Apache, all rights are equal": "",
    "acc by, cc byé, cc\xa0by, general public licenses": "",
    "cc cc by cc by all all rights reserved": "cc-by,reserved",
}


def minimal_matching_text(pattern):
    """Build a string matching the regex by dropping optional parts and taking first alternatives."""
    text = re.sub(r"\[(.)[^]]*]", r"\1", pattern)
    while "(" in text:
        text = re.sub(
            r"\(([^()|]*)[^()]*\)(\?|\{0,\d+})?",
            lambda match: "" if match[2] else match[1],
            text,
        )
    return re.sub(r".\?", "", text)


def test_base_phrases_match_sql_and_specific_rules_take_precedence(
    spark, tmp_path, data_dir
):
    edge_case_dir = write_documents(tmp_path, [*NOTICES, *EDGE_CASE_TEXTS])
    for input_dir in (data_dir, edge_case_dir):
        scanned_df, expected = queries.license_scan(spark, input_dir), run_sql(
            BASE_PHRASES_SQL, input_dir
        )
        assert_same_rows(scanned_df.select(expected.column_names), expected)
    rows = collect_sorted_by_id(scanned_df)
    assert [row.labels for row in rows] == [
        *NOTICES.values(),
        *[""] * len(EDGE_CASE_TEXTS),
    ]
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in rows
    )
    assert not any(
        operator in get_physical_plan(scanned_df)
        for operator in ("EvalPython", "Arrow", "Exchange")
    )


def test_detections_match_regex_search_for_every_rule(spark):
    texts = [minimal_matching_text(rule.pattern) for rule in RULES]
    assert len(set(RULES)) == len(RULES) > 250
    assert max(len(text.split()) for text in texts) <= MAX_RULE_WORDS
    regexes = [
        re.compile(rf"(?<![^ ])(?=(?:{rule.pattern})(?![^ ]))") for rule in RULES
    ]
    for row, text in zip(
        collect_sorted_by_id(scan_licenses(documents(spark, texts))), texts
    ):
        expected = {
            (rule_no, text.count(" ", 0, match.start()))
            for rule_no, regex in enumerate(regexes)
            for match in regex.finditer(text)
        }
        assert {
            (detection.rule_no, detection.start) for detection in row.detections
        } == expected
        assert (row.doc_id, 0) in expected


def test_containment_takes_precedence_over_rule_priority(spark):
    patterns = ["b", "b c", "a b", "c d e", "x y", "x [y]"]
    rules = [Rule(pattern, pattern, 1.0) for pattern in patterns]
    row = scan_licenses(documents(spark, ["a b c x y c d e"]), rules).first()
    assert len(row.detections) == len(rules)
    unsuppressed = [
        detection.label for detection in row.detections if not detection.suppressed
    ]
    assert unsuppressed == ["b c", "x y", "c d e"]


def test_handles_long_text_duplicate_rows_and_empty_input(spark):
    long_text = "word " * 200_000 + "cc by " * 3_000
    rows = collect_sorted_by_id(
        scan_licenses(documents(spark, [long_text, "cc by", "cc by"], ids=[None, 1, 1]))
    )
    assert [len(row.detections) for row in rows] == [3_000, 1, 1]
    assert rows[0].detections[-1].stop == rows[0].n_words == 206_000
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rule_without_keyword_raises(spark):
    with pytest.raises(ValueError, match="keyword"):
        scan_licenses(documents(spark, []), [Rule("any", "[a-z]+ license", 1.0)])
