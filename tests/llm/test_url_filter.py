"""All URLs in these tests are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from steadyk.llm import queries
from steadyk.llm.prefix_join import prefix_join
from steadyk.llm.statements import URL_VERDICTS_SQL
from steadyk.llm.url_filter import (
    ALLOW,
    BLOCK,
    filter_urls,
    normalize_url,
    create_rules_table,
)
from tests.brute_force import assert_same_rows, table
from tests.llm.corpus import run_sql

PAGE_SCHEMA = "page_id bigint, url string"
LONG_PATH = "/" + "a" * 200_000
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "x:///en/",
        "http://com",
        "http://com/",
        "http://.com/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/A?b/c#d",
        "http://www.example.com/EN/",
        "http://example.com?/en/",
    ),
    *("http://notexample.com/en/", "http://example.com.evil/en/", "http://a.comics/"),
    *("http://example.com:80/en/", "http://ÄB.net/es/é\n", "see\nhttp://a.net/fr/"),
    *("a://b#c://d", "http://net/es"),
    *(
        f"http://a.com{LONG_PATH}b",
        f"http://a.com{LONG_PATH}c",
        f"http://{'a.' * 50_000}net/fr/",
    ),
]


def reference_url_verdict(url, rules, default=ALLOW):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default if host else BLOCK, None))
    return host, path, rule, verdict


def verdicts(spark, urls, rules, **options):
    pages = table(spark, [*enumerate(urls)], PAGE_SCHEMA)
    pages = pages.withColumns(
        dict.fromkeys(["host", "Rule", "key", "kept", "winner"], F.lit(0))
    )
    result = filter_urls(
        pages, create_rules_table(spark, rules), keep=["page_id", "Rule"], **options
    )
    return [row[1:] for row in sorted(result.collect())]


def test_edge_case_urls_match_brute_force(spark):
    rules = [*queries.URL_RULES, (BLOCK, "a.com", f"{LONG_PATH}b")]
    assert verdicts(spark, EDGE_CASE_URLS * 2, rules) == [
        reference_url_verdict(url, rules) for url in EDGE_CASE_URLS * 2
    ]


@pytest.mark.parametrize("n_ranges", [1, 13])
def test_nested_tied_and_conflicting_rules_across_range_partitions(
    spark, configure, n_ranges
):
    configure({"spark.sql.shuffle.partitions": n_ranges})
    rng = random.Random(0)

    def random_host_and_path():
        labels = rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(0, 3))
        path = "/" + "".join(rng.choices("ab/.", k=rng.randint(0, 4)))
        return ".".join(labels), path if rng.random() < 0.9 else ""

    rules = [(rng.choice([ALLOW, BLOCK]), *random_host_and_path()) for _ in range(500)]
    rules = [rule for rule in rules if len(rule[1] + rule[2]) > 2]
    urls = ["https://" + "".join(random_host_and_path()) for _ in range(1500)]
    expected = [reference_url_verdict(url, rules, BLOCK) for url in urls]
    assert 0 < sum(rule is None for _, _, rule, _ in expected) < 1000
    assert verdicts(spark, urls, rules, default=BLOCK) == expected


def test_prefix_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 > 0, 'hot', string(id)) AS key"
    )
    prefixes = table(
        spark, [*enumerate(["", "ho", "hot", "hotter"])], "match int, key string"
    )
    joined = (
        prefix_join(skewed_df, prefixes)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert dict(joined.matches.map(tuple).value_counts()) == {
        (0, 1, 2): 2000,
        (0,): 1000,
    }
    assert joined.task.value_counts().max() < 750


def test_empty_tables_null_rule_fields_and_invalid_verdicts(spark):
    assert verdicts(spark, [], []) == []
    rules = [(BLOCK, None, "/private"), (BLOCK, "A.ORG", None)]
    result = verdicts(spark, ["x://b/private/1", "x://a.org", "x://b/"], rules)
    assert [row[2:] for row in result] == [
        ("/private", BLOCK),
        ("a.org", BLOCK),
        (None, ALLOW),
    ]
    with pytest.raises(Exception, match="verdict maybe"):
        verdicts(spark, ["x://a"], [("maybe", "a", "/")])


def test_normalize_url_strips_userinfo_port_and_trailing_dot(spark):
    cases = {
        "http://me@a.com:8080/x:1@y": "http://a.com/x:1@y",
        "http://a.com.?q": "http://a.com/?q",
        "http://[::1]:80": "http://[::1]/",
        "no address": "no address",
        None: None,
    }
    pages = table(spark, [*enumerate(cases)], PAGE_SCHEMA)
    assert dict(pages.select("url", normalize_url(F.col("url"))).collect()) == cases


def test_url_verdicts_match_reference_sql(spark, data_dir):
    expected = run_sql(URL_VERDICTS_SQL, data_dir, "pages")
    assert_same_rows(queries.url_verdicts(spark, data_dir), expected)
