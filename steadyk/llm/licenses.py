"""Finding licence statements with ordered signature rules, in one scan of built-in functions.

Every rule begins with a keyword. A text without any keyword costs one set lookup per word. In the
others, a rule is tried only where its keyword stands and only on the words that follow, so the
work is linear in the text however many rules there are and however often they match.
"""

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyk.llm.columns import bind, pack_columns, positions, unpack_columns
from steadyk.llm.license_rules import MAX_RULE_WORDS, RULES, Rule

# ASCII letters, digits and everything beyond ASCII.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RULE_INDEX_SCHEMA = """map<string, array<struct<
    rule_no: int, label: string, pattern: string, confidence: double, is_base: boolean>>>"""


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Give each row its ``n_words`` and all its ``detections``, in the order of their starts.

    Words are separated by ASCII characters other than letters and digits, and A-Z match a-z. A
    detection has its rule's ``label``, ``confidence``, ``is_base`` and ``rule_no``, and covers the
    words from ``start`` (counted from 0) up to ``stop``. It is ``suppressed`` if it lies inside a
    longer one, or if it overlaps one by an earlier rule that does not lie inside it.

    Null and empty texts have no words and no detections, and a long text is scanned whole. Repeated
    rows are scanned once each, and an empty table gives an empty result.
    """
    by_keyword = _index_by_keyword(rules)
    keywords = F.from_json(F.lit(json.dumps(list(by_keyword))), "array<string>")
    table = F.from_json(F.lit(json.dumps(by_keyword)), _RULE_INDEX_SCHEMA)

    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN), 0)
    rows = bind(docs.select(pack_columns(keep), "text"), words=words)
    rows = bind(rows, lowered=F.transform("words", lambda word: F.lower(word)))
    anchors = F.filter(
        positions(F.size("words")), lambda i: F.col("lowered")[i].isin(*by_keyword)
    )
    rows = bind(rows, anchors=F.when(F.arrays_overlap("lowered", keywords), anchors))
    matches = F.transform("anchors", lambda start: _matches_at(start, table))
    rows = bind(rows, by_start=F.filter(matches, lambda found: F.size(found) > 0))
    detections = F.coalesce(_resolve_overlaps(F.col("by_start")), F.array())
    rows = bind(rows, n_words=F.size("words").cast("long"), detections=detections)
    return unpack_columns(rows, "n_words", "detections")


def filter_reported(detections: Column) -> Column:
    """The detections that count: those not suppressed, and those of base phrases in any case."""
    return F.filter(detections, lambda found: found.is_base | ~found.suppressed)


def format_labels(detections: Column) -> Column:
    """The distinct labels of some detections, sorted and joined by commas."""
    return F.array_join(F.sort_array(F.array_distinct(detections.label)), ",")


def _index_by_keyword(rules: Sequence[Rule]) -> dict[str, list[dict]]:
    by_keyword: dict[str, list[dict]] = {}
    for rule_no, rule in enumerate(rules):
        entry = vars(rule) | {
            "rule_no": rule_no,
            "pattern": f"^(?:{rule.pattern})(?![^ ])",
        }
        for keyword in rule.keywords:
            by_keyword.setdefault(keyword, []).append(entry)
    return by_keyword


def _matches_at(start: Column, table: Column) -> Column:
    """The detections of the rules whose keyword is word number ``start``."""
    last = F.least(start + MAX_RULE_WORDS, F.size("words")) - 1
    passage = F.array_join(
        F.transform(F.sequence(start, last), lambda i: F.col("words")[i]), " "
    )

    def attempt(rule: Column, text: Column) -> Column:
        matched = F.regexp_substr(text, rule.pattern)
        stop = start + F.array_size(F.split(matched, " "))
        facts = (
            rule[name].alias(name)
            for name in ("label", "confidence", "is_base", "rule_no")
        )
        return F.struct(start.alias("start"), stop.alias("stop"), *facts)

    attempts = F.transform(
        F.array(F.translate(passage, ascii_uppercase, ascii_lowercase)),
        lambda text: F.transform(
            table[F.col("lowered")[start]], lambda rule: attempt(rule, text)
        ),
    )
    return F.filter(attempts[0], lambda found: found.stop.isNotNull())


def _resolve_overlaps(by_start: Column) -> Column:
    """Flatten the detections and mark those that lose; only nearby starts can overlap."""

    def beats(rival: Column, own: Column) -> Column:
        covers = (rival.start <= own.start) & (own.stop <= rival.stop)
        covered = (own.start <= rival.start) & (rival.stop <= own.stop)
        overlaps = (rival.start < own.stop) & (own.start < rival.stop)
        return F.when(covers != covered, covers).otherwise(
            overlaps & (rival.rule_no < own.rule_no)
        )

    def judge(own: Column, place: Column) -> Column:
        nearby = F.sequence(
            F.greatest(place - MAX_RULE_WORDS, F.lit(0)),
            F.least(place + (own.stop - own.start), F.size(by_start)) - 1,
        )
        lost = F.exists(
            nearby, lambda i: F.exists(by_start[i], lambda rival: beats(rival, own))
        )
        return own.withField("suppressed", lost)

    judged = F.transform(
        by_start, lambda found, i: F.transform(found, lambda own: judge(own, i))
    )
    return F.flatten(judged)
