"""URL filtering by host and path, for allowlists and blocklists of any size.

With its labels reversed, a host is a prefix of all its subdomains, and a rule's path is a prefix by
definition. Matching therefore takes two ``prefix_join`` passes: the first finds the URL's host and
parent domains that have rules, and the second finds the longest matching path under each of them.
Each distinct (host, path) pair is evaluated once, and the cost scales with the number of URLs plus
the number of rules, never with their product.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.llm.columns import pack_columns, unpack_columns
from steadyk.llm.prefix_join import prefix_join
from steadyk.operators.partitioning import skew_aware_join
from steadyk.sources.workspace import write_temp_table

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULE_KEYS = ["host", "path"]


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return the ``host``, ``path``, matching ``rule`` and ``verdict`` for each row's ``url``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path continues up to ``?`` or ``#``. ``rules`` has a ``host``, a ``path`` and a ``verdict`` of
    ``allow`` or ``block``. A rule matches its host and all subdomains (or every host if its host is
    empty) when its path is a prefix of the URL's path. The longest matching rule takes precedence
    and is reported as its host and path concatenated. Ties go to the longer host, then ``block``.

    A URL with no matching rule gets a null rule and the ``default`` verdict, or is blocked if it
    has no host. This includes URLs that are null, empty or missing ``://``, whose host and path are
    both empty. URLs are never truncated, duplicate rows are preserved, and empty input gives an
    empty result. In a rule, a null host or path is treated as empty, and any other verdict raises
    an error.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}: {default}")
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    parsed = pages.select(
        pack_columns(keep), _ascii_lower(host).alias("host"), path.alias("path")
    )
    distinct_urls = write_temp_table(parsed.select(_RULE_KEYS).distinct(), "places")
    rules = write_temp_table(_deduplicate_rules(rules), "url-rules")

    rule_hosts = rules.select(
        _reversed_host_key().alias("key"), F.col("host").alias("match")
    ).distinct()
    host_matches = prefix_join(
        distinct_urls.withColumn("key", _reversed_host_key()), rule_hosts
    )
    host_matches = write_temp_table(host_matches, "places").select(
        *_RULE_KEYS, F.explode("matches").alias("above")
    )
    rule_paths = rules.select(
        _path_key("host").alias("key"), _rule_priority().alias("match")
    )
    path_matches = prefix_join(
        host_matches.select(*_RULE_KEYS, _path_key("above").alias("key")), rule_paths
    )
    best_matches = path_matches.groupBy(_RULE_KEYS).agg(
        F.max(F.element_at("matches", -1)).alias("winner")
    )

    fallback_verdict = F.when(F.col("host") == "", BLOCK).otherwise(default)
    return unpack_columns(
        skew_aware_join(parsed, best_matches, _RULE_KEYS, "left"),
        *_RULE_KEYS,
        F.col("winner.rule"),
        F.coalesce("winner.verdict", fallback_verdict).alias("verdict"),
    )


def create_rules_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame for ``filter_urls`` from a short list of ``(verdict, host, path)``."""
    names = ["verdict", *_RULE_KEYS]
    columns = (
        pa.array([rule[i] for rule in rules], pa.string()) for i in range(len(names))
    )
    return spark.createDataFrame(pa.table([*columns], names=names))


def normalize_url(url: Column) -> Column:
    """Strip the userinfo, port and trailing host dot, which could be used to bypass a rule.

    An empty path becomes ``/``. Nulls and strings without ``://`` are returned unchanged.
    """
    pattern = r"(?s)^(.*?://)(?:[^/?#]*@)?([^/?#]*?)\.?(?::[0-9]*+)?(?:/|(?=[?#])|\z)"
    return F.regexp_replace(url, pattern, "$1$2/")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host, path = (F.coalesce(name, F.lit("")) for name in _RULE_KEYS)
    verdict_error = F.raise_error(
        F.format_string("a rule has the verdict %s", "verdict")
    )
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        verdict_error
    )
    grouped = rules.groupBy(_ascii_lower(host).alias("host"), path.alias("path"))
    return grouped.agg(F.bool_or(verdict == BLOCK).alias("blocks"))


def _reversed_host_key() -> Column:
    """Reverse the host's labels, so that ``www.example.com`` becomes ``com.example.www.``.

    The trailing dot prevents ``com`` from matching ``comics``.
    """
    labels = F.array_append(F.reverse(F.split("host", r"\.")), "")
    return F.when(F.col("host") == "", "").otherwise(F.array_join(labels, "."))


def _path_key(host_col: str) -> Column:
    """Build the join key from a rule host and a path. A URL's host and path never contain ``#``."""
    return F.concat_ws("#", host_col, "path")


def _rule_priority() -> Column:
    """Build a sortable struct whose maximum is the highest-priority rule."""
    rule = F.concat(*_RULE_KEYS)
    return F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        rule.alias("rule"),
        F.when(F.col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
    )
