"""Feature extraction for classifying candidate secrets."""

import math
import re
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise

from steadyk.llm.secret_candidates import (
    KNOWN_FORMAT_RE,
    KEY_NAME_PATTERN,
    cue_of,
    normalize_name,
)

_MIN_WORD_LENGTH = 4
_UNSEEN_BIGRAM_BITS = 10

_PRECEDING_NAME_RE = re.compile(
    KEY_NAME_PATTERN + r"""(?:[bru\\]?["'`])?\Z""", re.VERBOSE
)
_NAMING_KINDS = ["argument", "assignment", "field", "tag", "mention"]

# Words in a key name that indicate credential metadata, or a key or token that is not a secret.
_DESCRIPTIVE_NAME_RE = re.compile(
    r"""\b(algorithm|cache|code|column|count|dir|endpoint|env|error|expir\w+|field|file|foreign
    |format|header|hint|id|idempotency|label|length|max|message|method|min|mode|name|object
    |partition|path|pattern|placeholder|policy|prefix|primary|prompt|public|regex|routing|row|size
    |sort|timeout|title|ttl|type|ur[il]|version)\b""",
    re.VERBOSE,
)
_HARMLESS_WORD_RE = re.compile(
    r"\b(checksum|commit|digest|etag|hash|id|image|integrity|md|public|revision|sha|uuid|version)\b"
)
_LOGIN_PREFIX_RE = re.compile(
    r"""(?i)(-u(ser)?[ =]\S+:| -p ?["']?|(bearer|basic) |identified by '|private-lines: \d+\s+)\Z"""
)

# Patterns for values that are placeholders for a credential, or that refer to or describe one.
_VALUE_PATTERNS = [
    r"(?i)example|your|change.?me|redacted|dummy|sample|placeholder|todo|xxxx|\*\*\*|\.\.\.",
    r"^(\$[{(]|\$[A-Za-z_]+$|<[^<]*>$|\{\{|\{\w*\}$|%[\w(]\w*[%)]|\[\w+\]$|--?[a-z-]+$)",
    r"^[A-Za-z_]++((\.|->|::)[A-Za-z_]++)*+([(\[]|\)*$(?<=\)))|^[A-Za-z_]++(\.[A-Za-z_]++)++$",
    r"%s\b|\{[\w\[\].]*\}",
    r"^(https?://|[.~]{0,2}/[\w.-]+/|[A-Z]:\\)|\.(pem|key|json|txt|ya?ml|crt|p12)$",
    r"^[-+$]?[\d.,:/-]++[a-z%]{0,2}$",
    r"^([a-z]++\d{0,4}|[A-Z]++\d{0,4})([_.:/-]([a-z]++\d{0,4}|[A-Z]++\d{0,4}|\d++))++$",
    r"^[a-z]++([A-Z][a-z]{2,}+)++\d?$",
    r"(?i)(^|\s)(a|at|be|enter|forgot|in|invalid|is|must|not|of|please|required|the|to)(\s|$)",
]
_PATH_PATTERNS = [
    r"test|example|sample|fixture|mock|docs?/|readme|\.md$",
    r"\.env|config|settings|credential|secret|deploy|\.(ya?ml|ini|pem)$",
    r"lock|\.sum$|\.min\.|vendor|\.svg$|changelog",
]


class SecretFeatureExtractor:
    """Extracts features from candidate secrets using a dictionary of lowercase words."""

    def __init__(self, dictionary: Iterable[str]):
        self.dictionary = frozenset(dictionary)
        self._longest = max(map(len, self.dictionary))
        bigram_counts = Counter(
            bigram for word in self.dictionary for bigram in pairwise(word)
        )
        prefix_counts = Counter(
            letter for word in self.dictionary for letter in word[:-1]
        )
        self._pair_bits = {
            bigram: min(math.log2(prefix_counts[bigram[0]] / n), _UNSEEN_BIGRAM_BITS)
            for bigram, n in bigram_counts.items()
        }

    def of(self, value: str, before: str, after: str, path: str) -> dict[str, float]:
        """Return length, character transition, dictionary coverage, path and context features."""
        value_matches = {
            f"shape_{i}": re.search(pattern, value)
            for i, pattern in enumerate(_VALUE_PATTERNS)
        }
        path_matches = {
            f"path_{i}": re.search(pattern, path.lower())
            for i, pattern in enumerate(_PATH_PATTERNS)
        }
        flags = (
            value_matches
            | path_matches
            | {"known_format": KNOWN_FORMAT_RE.fullmatch(value)}
        )
        numeric_features = self._characters(value) | _extract_context_features(
            before, after
        )
        return {name: float(bool(flag)) for name, flag in flags.items()} | {
            name: float(feature) for name, feature in numeric_features.items()
        }

    def _characters(self, value: str) -> dict[str, float]:
        lowered = value.lower()
        length = max(len(value), 1)
        char_classes = [
            char.islower() + 2 * char.isupper() + 3 * char.isdigit() for char in value
        ]
        bigram_bits = (
            self._pair_bits.get(bigram, _UNSEEN_BIGRAM_BITS)
            for bigram in pairwise(lowered)
        )
        totals = {
            **dict(
                zip(
                    ("symbols", "lower", "upper", "digits"),
                    map(char_classes.count, range(4)),
                )
            ),
            "blanks": value.count(" "),
            "hexadecimal": sum(map(lowered.count, "0123456789abcdef")),
            "entropy": sum(n * math.log2(length / n) for n in Counter(value).values()),
            "class_changes": sum(a != b for a, b in pairwise(char_classes)),
            "runs": sum(abs(ord(a) - ord(b)) <= 1 for a, b in pairwise(value)),
            "pair_bits": sum(bigram_bits),
            "coverage": self._covered(lowered),
        }
        return {
            "length": len(value),
            "is_word": lowered in self.dictionary,
            "own_cue": cue_of(value) if len(value) <= 80 else 0,
            **{name: total / length for name, total in totals.items()},
        }

    def _covered(self, text: str) -> int:
        """Count characters covered by dictionary words long enough not to match by chance."""
        n_covered = covered_end = 0
        for start in range(len(text)):
            min_stop = max(start + _MIN_WORD_LENGTH, covered_end + 1)
            for stop in range(min(start + self._longest, len(text)), min_stop - 1, -1):
                if text[start:stop] in self.dictionary:
                    n_covered = n_covered + stop - max(start, covered_end)
                    covered_end = stop
                    break
        return n_covered


def _extract_context_features(before: str, after: str) -> dict[str, float]:
    name_match = _PRECEDING_NAME_RE.search(before)
    name, naming_kind = (
        (name_match["name"], name_match.lastgroup) if name_match else ("", None)
    )
    words_before, words_after = (
        normalize_name(context).split() for context in (before, after)
    )
    context_windows = {
        "last": words_before[-1:],
        "earlier": words_before[-3:],
        "later": words_after[:2],
    }
    context_windows = {
        position: " ".join(words) for position, words in context_windows.items()
    }
    return {
        "name_cue": cue_of(name),
        "name_describes": bool(_DESCRIPTIVE_NAME_RE.search(normalize_name(name))),
        "name_is_code": not (name.isalpha() and name[1:].islower()),
        "name_is_everyday": name.lower() in ("pass", "secret"),
        "name_is_flag": name.startswith("-"),
        **{f"by_{kind}": naming_kind == kind for kind in _NAMING_KINDS},
        "quoted": before.endswith(("'", '"', "`")) and before[-1] in after[:2],
        "in_login": bool(_LOGIN_PREFIX_RE.search(before))
        or before[-1:] + after[:1] == ":@",
        "is_expression": before.endswith(" = "),
        "ends_line": after[:1] in ("", "\r", "\n"),
        **{
            f"{position}_cue": cue_of(text)
            for position, text in context_windows.items()
        },
        **{
            f"{position}_harmless": bool(_HARMLESS_WORD_RE.search(text))
            for position, text in context_windows.items()
        },
    }
