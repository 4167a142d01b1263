"""Extract candidate secrets from text. The patterns favor recall and all run in linear time."""

import re
from collections.abc import Iterator
from enum import IntEnum
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARS = 96

# Credential formats documented by their providers.
SECRET_FORMATS = {
    "aws_access_key": r"(?:AKIA|ASIA)[0-9A-Z]{16}",
    "github_token": r"gh[pousr]_[0-9A-Za-z]{30,}|github_pat_\w{40,}",
    "gitlab_token": r"glpat-[\w-]{20,}",
    "slack_token": r"xox[abprs]-[0-9A-Za-z-]{12,}",
    "stripe_key": r"[sr]k_live_[0-9A-Za-z]{16,}",
    "google_api_key": r"AIza[\w-]{35}",
    "npm_token": r"npm_[0-9A-Za-z]{36}",
    "pypi_token": r"pypi-AgE[\w-]{50,}",
    "sendgrid_key": r"SG\.[\w-]{22}\.[\w-]{43}",
    "slack_webhook": r"com/services/T[0-9A-Z]{8,}/B[0-9A-Z]{8,}/[0-9A-Za-z]{24}",
    "telegram_bot_token": r"[0-9]{8,10}:AA[\w-]{33}",
    "prefixed_token": r"(?:sk-[a-z0-9-]{0,12}|hf_|shp[a-z]{2}_|dop_v1_)[0-9A-Za-z]{20}[\w-]{10,}",
    "json_web_token": r"eyJ[\w-]+\.[\w-]+\.[\w-]+",
    "private_key": r"-{4,5} ?BEGIN[\s\S]*?[A-Za-z0-9+/]{40}[\s\S]*",
}
KNOWN_FORMAT_RE = re.compile(
    "|".join(f"(?P<{name}>{pattern})" for name, pattern in SECRET_FORMATS.items())
)

# Matches a key name followed by the separator that introduces its value.
KEY_NAME_PATTERN = r"""(?<![\w.-])(?P<name>[\w.-]{2,80}+)(?:
      (?P<argument>\(\s?|["'],\s?|["']\ value=)(?=["'])
    | ["'\]*\\]{0,2}[\ \t]{0,16}+(?::\ ?[Ss]tr\w*+\ ?)?(?P<assignment>=>|:=|={1,3})[\ \t]{0,16}+
    | ["'*\\]{0,2}\ ?(?P<field>:)(?!//|:)\*{0,2}(?:\r?\n(?=\ ))?[\ \t]{0,16}+
    | (?P<tag>>)
    | (?P<mention>\t|\ (?:is:?\ |was\ |to\ )?)
)"""


class CueStrength(IntEnum):
    """How strongly a key name indicates that its value is a credential."""

    NONE = 0
    GENERIC = 1
    QUALIFIED = 2
    PASSWORD = 3


class Candidate(NamedTuple):
    """A candidate secret with its zero-based character offsets and surrounding context."""

    start: int
    stop: int
    kind: str
    value: str
    before: str
    after: str


Span = tuple[int, int, str]

_QUALIFIER_PATTERN = "access|account|api|app|auth|bearer|client|encryption|master|private|refresh|signing"
_PASSWORD_PATTERN = (
    r"\w*(pass(word|wd|phrase|code)|secret(key)?)|(db|admin|require)?(pass|pwd?)"
)
_NON_ENGLISH_PASSWORD_PATTERN = (
    "passwort|kennwort|contraseña|senha|wachtwoord|пароль|密码"
)
_CUE_PATTERNS = {
    CueStrength.PASSWORD: f"{_PASSWORD_PATTERN}|{_NON_ENGLISH_PASSWORD_PATTERN}",
    CueStrength.QUALIFIED: rf"({_QUALIFIER_PATTERN}) ?(key|token)|credentials?",
    CueStrength.GENERIC: r"key|token|auth|sig|\w*sess(ion)?id",
}
_CUE_PREFILTER_RE = re.compile(
    rf"(?i)pass|pw|secret|token|key|credential|auth|sess|\bsig\b|{_NON_ENGLISH_PASSWORD_PATTERN}"
)
_KEY_NAME_RE = re.compile(KEY_NAME_PATTERN, re.VERBOSE)
_VALUE_RE = re.compile(
    r"""[bru]?(?:"((?:[^"\\\n]|\\.)*+)"|'([^'\n]*+)'|`([^`\n]*+)`|\\"([^"\\\n]*+)\\")
      | (?P<bare>(?:(?![&;,][\w\ ]{1,32}=|</)[^\s"'`])++)""",
    re.VERBOSE,
)
_TAG_CONTENT_RE = re.compile(r"([^<>\n]++)</")
_LETTERS_AND_DIGITS_RE = re.compile(r"(?=\D*+\d)[\W\d]*+\w")

_KEY_MARKER_TEMPLATE = r"-{4,5}\ ?%s[A-Z0-9\ ]{0,40}PRIVATE\ KEY(?:\ BLOCK)?\ ?-{4,5}"
_KEY_BLOCK_RE = re.compile(
    rf"""(?P<private_key>{_KEY_MARKER_TEMPLATE % "BEGIN"}(?:
          (?:[^-]++|-(?!-{{3,4}}\ ?(?:BEGIN|END)))*+{_KEY_MARKER_TEMPLATE % "END"}
        | (?:(?:\s|\\[rn])*+(?:[A-Za-z-]++:\ [^\r\n\\]*+|[A-Za-z0-9+/=]{{16,}}+))*+
    ))""",
    re.VERBOSE,
)
_CREDENTIAL_SYNTAX_RE = re.compile(
    r"""://[^\s/:@]{0,64}:(?P<url_password>[^\s/]{3,256})@
      | (?:\ -u|--user)[\ =]["']?[^\s:"']{1,64}:(?P<login>[^\s"']{4,})
      | \b(?:mysql\w{0,8}|sshpass)(?:\ [^\n]{0,80}?)?\ -p\ ?["']?(?P<short_flag>[^\s"']{4,})
      | \b(?P<bot_token>[0-9]{8,10}:AA[\w-]{33})
      | Private-Lines:\ [0-9]++\s++(?P<private_key>[A-Za-z0-9+/=]{16,}+(?:\s++[\w+/=]++(?!-))*+)
      | \b(?:Bearer|Basic)\ (?P<authorization>[\w.~+/-]{12,}+={0,2})
      | (?i:identified\ by)\ '(?P<sql_password>[^'\n]{4,}+)'""",
    re.VERBOSE,
)
_BARE_TOKEN_RE = re.compile(
    r"""(?<![\w+/-])(?=(?:SG\.)?[A-Za-z0-9+/_-]{16})
        (?=SG\.|[A-Za-z+/_-]*?(?:[0-9]|[a-z][A-Z]|[A-Z]{16}))
        (?P<bare_token>[A-Za-z0-9+/_-]++(?:\.[\w-]{10,}+){0,2}={0,2})""",
    re.VERBOSE,
)


def normalize_name(text: str) -> str:
    """Convert ``dbPassword``, ``DB_PASSWORD`` or a sentence to space-separated lowercase words."""
    return " ".join(
        re.findall(r"[A-Z]+(?![^\W\d_A-Z])|[A-Z]?[^\W\d_A-Z]+", text)
    ).lower()


def cue_of(name: str) -> CueStrength:
    """Return the strongest whole-word cue in a name; ``keyboard`` and ``passengers`` have none."""
    if not _CUE_PREFILTER_RE.search(name):
        return CueStrength.NONE
    normalized = normalize_name(name)
    matched_cues = (
        cue
        for cue, pattern in _CUE_PATTERNS.items()
        if re.search(rf"\b({pattern})\b", normalized)
    )
    return max(matched_cues, default=CueStrength.NONE)


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, Candidate]]:
    """Yield ``(row index, candidate)`` pairs, ordered by row and offset. Spans may overlap.

    Candidates are private key blocks, passwords in URLs and commands, values assigned to
    credential-like names, and long random-looking tokens. Arrow's much faster regex matcher
    prefilters the texts, so each finder runs only on those it could match.
    """
    prefilter_masks = [
        pc.match_substring_regex(texts, prefilter).fill_null(False)
        for prefilter in _FINDERS
    ]
    prefilter_hits = np.array(
        [mask.to_numpy(zero_copy_only=False) for mask in prefilter_masks]
    ).T
    for row in np.flatnonzero(prefilter_hits.any(axis=1)).tolist():
        text, kind_by_span = texts[row].as_py(), {}
        for finder, should_scan in zip(_FINDERS.values(), prefilter_hits[row]):
            for start, stop, kind in finder(text) if should_scan else ():
                kind_by_span.setdefault((start, stop), kind)
        for (start, stop), kind in sorted(kind_by_span.items()):
            value = text[start:stop]
            format_match = KNOWN_FORMAT_RE.fullmatch(value)
            context = (
                text[max(start - CONTEXT_CHARS, 0) : start],
                text[stop : stop + CONTEXT_CHARS],
            )
            yield row, Candidate(
                start,
                stop,
                format_match.lastgroup if format_match else kind,
                value,
                *context,
            )


def _find_pattern_spans(pattern: re.Pattern, text: str) -> Iterator[Span]:
    return (
        (*match.span(match.lastgroup), match.lastgroup)
        for match in pattern.finditer(text)
    )


def _find_named_values(text: str) -> Iterator[Span]:
    consumed_end = 0
    for name_match in _KEY_NAME_RE.finditer(text):
        if name_match.end() < consumed_end or not cue_of(name_match["name"]):
            continue
        kind = name_match.lastgroup
        if kind == "mention" and name_match["name"].startswith("-"):
            kind = "flag"
        value_match = (_TAG_CONTENT_RE if kind == "tag" else _VALUE_RE).match(
            text, name_match.end()
        )
        if value_match is None:
            continue
        start, stop = value_match.span(value_match.lastindex)
        if value_match.lastgroup == "bare":
            consumed_end = 0 if kind == "mention" else stop
            if (
                value_match["bare"].endswith(":")
                or kind == "mention"
                and not _LETTERS_AND_DIGITS_RE.match(value_match["bare"])
            ):
                continue
            stop = start + len(value_match["bare"].rstrip(".,;"))
        if stop - start >= 4:
            yield start, stop, kind


_FINDERS = {
    "PRIVATE KEY": partial(_find_pattern_spans, _KEY_BLOCK_RE),
    "://|-u|-p|:AA|Private-Lines|Bearer |Basic |(?i:identified by)": partial(
        _find_pattern_spans, _CREDENTIAL_SYNTAX_RE
    ),
    _CUE_PREFILTER_RE.pattern: _find_named_values,
    "[A-Za-z0-9+/_-]{16}": partial(_find_pattern_spans, _BARE_TOKEN_RE),
}
