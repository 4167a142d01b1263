"""Synthetic labeled findings to bootstrap the classifier until a corpus has reviewed findings.

All values are randomly generated to resemble credentials or common false positives.
None is or ever was a real credential.
"""

import random
import uuid
from collections.abc import Iterator, Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# Common source code and config terms that a natural-language dictionary may lack.
CODE_WORDS = """
access account address admin api application array auth buffer build cache callback change class
client code config connection context controller create data database default delete enter error
event example factory field file format function get handler header here host index input insert
item key list load local manager message method model name network none null number object option
output password path private process provider public query read replace request required response
result secret server service session set setting source state storage string system table test text
this time token type update user value view window with write your
""".split()

_HEX = digits + "abcdef"
_BASE62 = ascii_letters + digits
_BASE64 = _BASE62 + "+/"
_URL_SAFE = _BASE62 + "_-"

_PASSWORD_NAMES = (
    "password password db_password passwd pwd pass secret passphrase".split()
)
_KEY_NAMES = (
    "api_key access_token auth_token client_secret secret_key credentials".split()
)
_GENERIC_NAMES = "key token token auth service_key deploy_token".split()
_DESCRIPTIVE_NAMES = """
primary_key sort_key cache_key key_name key_id token_type token_url max_tokens password_file
password_field password_hint secret_name auth_method public_key idempotency_key api_key_header
""".split()
_HARMLESS_NAMES = (
    "commit sha1 sha256 md5 hash checksum digest etag id uuid revision".split()
)

# Key-value templates, as (prefix, suffix) pairs that surround the value.
_QUOTED_TEMPLATES = [
    ('%s = "', '"'),
    ("%s='", "'"),
    ('"%s": "', '",'),
    ("%s: '", "'"),
    ("'%s' => '", "',"),
    ("<%s>", "</value>"),
    ('%s("', '")'),
    ("set('%s', '", "');"),
]
_UNQUOTED_TEMPLATES = [
    ("%s=", ""),
    ("%s=", ";"),
    ("%s = ", ""),
    ("%s: ", ""),
    ("--%s ", ""),
    ("--%s=", ""),
]
_PROSE_TEMPLATES = [("%s ", ""), ("%s is ", ""), ('%s is "', '"'), ("%s '", "'")]

_SETTINGS_PATHS = [
    ".env",
    "config/production.yml",
    "deploy/settings.py",
    "src/client.js",
]
_HARMLESS_PATHS = [
    "README.md",
    "docs/setup.rst",
    "tests/test_login.py",
    "yarn.lock",
    "go.sum",
]

# A (before, value, after) tuple: a value and its surrounding context.
Example = tuple[str, str, str]


def generate_synthetic_findings(
    dictionary: Sequence[str], repeats: int = 100, seed: int = 0
) -> Iterator[tuple[str, str, str, str, bool]]:
    """Yield ``(value, before, after, path, is_secret)`` rows padded with ``dictionary`` words."""
    sampler = _ExampleSampler(dictionary, seed)
    for _ in range(repeats):
        for is_secret, examples in (
            (True, _generate_positives(sampler)),
            (False, _generate_hard_negatives(sampler)),
        ):
            likely_paths = _SETTINGS_PATHS if is_secret else _HARMLESS_PATHS
            for before, value, after in examples:
                path = sampler.choice(
                    [""] * 9 + likely_paths + _SETTINGS_PATHS + _HARMLESS_PATHS
                )
                left_padding = " ".join(sampler.words(4)) + sampler.choice(" \n")
                right_padding = sampler.choice(" \n") + " ".join(sampler.words(3))
                yield value, left_padding + before, after + right_padding, path, is_secret


class _ExampleSampler(random.Random):
    def __init__(self, dictionary: Sequence[str], seed: int):
        super().__init__(seed)
        self._dictionary = [word for word in dictionary if word.isascii()]

    def chars(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.choices(alphabet, k=self.choice(lengths)))

    def words(self, count: int) -> list[str]:
        """Sample known words, mixing in pseudo-words to mimic real out-of-vocabulary terms."""
        known_words = self.choices(
            self.choice([self._dictionary] * 3 + [CODE_WORDS]), k=count
        )
        return [
            word if self.random() < 0.8 else self._invented() for word in known_words
        ]

    def named(
        self, value: str, names: Sequence[str], templates: Sequence = ()
    ) -> Example:
        templates = templates or _QUOTED_TEMPLATES + _UNQUOTED_TEMPLATES * (
            " " not in value
        )
        prefix, suffix = self.choice(templates)
        name = self.choice(names)
        camel_case = name[0] + name.title().replace("_", "")[1:]
        name_variant = self.choice([name, name, name.upper(), name.title(), camel_case])
        return prefix % name_variant, value, suffix

    def token(self) -> str:
        alphabets = [
            _HEX,
            _HEX.upper(),
            _BASE62,
            _BASE64,
            _URL_SAFE,
            ascii_lowercase + digits,
        ]
        return self.chars(self.choice(alphabets), *range(12, 65), *range(72, 200, 16))

    def password(self) -> str:
        """Generate a password typical of a person or a password manager."""
        first, second = self.words(2)
        suffix = self.chars(digits, 1, 2, 4) + self.chars("!#$@", 0, 1)
        return self.choice(
            [
                self.choice([first, first.title()]) + suffix,
                first.title() + self.chars("-_&!@", 0, 1) + second.title() + suffix,
                (first.title() + second).translate(str.maketrans("aeos", "@30$")),
                self.chars(_BASE62, 1)
                + self.chars(_BASE62 + "!@#$%^&*", *range(7, 20)),
                self.chars(self.choice([_BASE62, ascii_letters, _HEX]), *range(8, 20)),
            ]
        )

    def identifier(self) -> str:
        words = self.words(self.randint(2, 4))
        number = self.chars(digits, 0, 0, 1, 2, 4)
        return self.choice(
            [
                self.choice("__-.:/").join(words) + number,
                self.choice("_-:/").join([*words, self.chars(digits, 1, 4, 8)]),
                words[0] + "".join(map(str.title, words[1:])) + number[:1],
                "_".join(words).upper(),
            ]
        )

    def _invented(self) -> str:
        syllables = range(self.randint(2, 4))
        return "".join(
            self.chars("bdghlmnrstv", 1, 1, 2) + self.choice("aeiou") for _ in syllables
        )


def _generate_positives(sampler: _ExampleSampler) -> Iterator[Example]:
    chars = sampler.chars
    provider_tokens = [
        "AKIA" + chars(ascii_uppercase + digits, 16),
        "AKIA" + chars(ascii_uppercase, 16),
        "ghp_" + chars(_BASE62, 36),
        "glpat-" + chars(_URL_SAFE, 20),
        f"xoxb-{chars(digits, 12)}-{chars(_BASE62, 24)}",
        "sk_live_" + chars(_BASE62, 24),
        "AIza" + chars(_URL_SAFE, 35),
        sampler.choice(["sk-", "hf_", f"{chars(digits, 9)}:AA"]) + chars(_BASE62, 33),
        ".".join(
            ["eyJ" + chars(_BASE62, 33), chars(_BASE62, 60, 120), chars(_URL_SAFE, 43)]
        ),
    ]
    for value in provider_tokens:
        yield sampler.choice(
            [("", value, ""), ("", value, ""), sampler.named(value, _DESCRIPTIVE_NAMES)]
        )
    for _ in range(2):
        lines = [
            "Proc-Type: 4,ENCRYPTED",
            f"DEK-Info: AES,{chars(_HEX, 32)}",
        ] * sampler.randrange(2)
        lines += [chars(_BASE64, 64) for _ in range(sampler.choice([1, 3, 12]))]
        yield "", _generate_key_block(
            sampler, sampler.choice(["\n", "\\n", " "]).join(lines)
        ), ""

    for names in (_PASSWORD_NAMES, _KEY_NAMES, _KEY_NAMES, *[_GENERIC_NAMES] * 3):
        yield sampler.named(sampler.token(), names)
    yield sampler.named(str(uuid.UUID(int=sampler.getrandbits(128))), _KEY_NAMES)
    yield sampler.named(
        sampler.token(), _PASSWORD_NAMES + _KEY_NAMES + _GENERIC_NAMES, _PROSE_TEMPLATES
    )
    for _ in range(6):
        yield sampler.named(sampler.password(), _PASSWORD_NAMES * 3 + _KEY_NAMES)
    for templates in (_PROSE_TEMPLATES, _PROSE_TEMPLATES[1:3]):
        yield sampler.named(sampler.password(), _PASSWORD_NAMES, templates)
    for count in (1, 2, 3):
        yield sampler.named(
            "".join(sampler.words(count)), _PASSWORD_NAMES, _QUOTED_TEMPLATES[:6]
        )
    (word,) = sampler.words(1)
    for weak_password in (
        "".join(sampler.words(2)),
        word + sampler.choice(["secret", "pass", "me", "in"]),
    ):
        yield sampler.named(
            weak_password, ["db_password", "admin_pass"], _UNQUOTED_TEMPLATES[3:]
        )
        yield sampler.named(weak_password, _PASSWORD_NAMES, _UNQUOTED_TEMPLATES[:2])
    yield sampler.named(chars(digits, 6, 8, 10), _PASSWORD_NAMES[:5])
    yield sampler.named("1234567890"[: sampler.randint(5, 10)], _PASSWORD_NAMES[:5])
    passphrase_words = [word.title() + chars(digits, 0, 1) for word in sampler.words(3)]
    for words in (
        passphrase_words,
        sampler.words(4),
        [sampler.password(), word, chars(digits, 1, 2)],
    ):
        yield sampler.named(" ".join(words), _PASSWORD_NAMES, _QUOTED_TEMPLATES[:6])

    yield f"Authorization: {sampler.choice(['Bearer', 'Basic'])} ", sampler.token(), ""
    for value in (sampler.password(), word):
        yield "postgres://app:", value, "@db.example.com"
    for prefix, suffix in (
        ("curl -u app:", ""),
        ("mysql -p", ""),
        ("IDENTIFIED BY '", "'"),
    ):
        yield prefix, sampler.password(), suffix
    yield "Private-Lines: 2\n", f"{chars(_BASE64, 64)}\n{chars(_BASE64, 20, 64)}", ""


def _generate_hard_negatives(sampler: _ExampleSampler) -> Iterator[Example]:
    yield from _generate_bare_negatives(sampler)
    chars = sampler.chars
    credential_names = _PASSWORD_NAMES + _KEY_NAMES + _GENERIC_NAMES
    name, (word, other) = sampler.choice(credential_names), sampler.words(2)
    placeholders = [
        sampler.choice(
            ["your_%s_here", "<%s>", "${%s}", "{{%s}}", "example-%s", "$%s", "%s"]
        )
        % name,
        sampler.choice(["${%s}", "$%s", "%%%s%%", "<%s>", "YOUR_%s", "[%s]"])
        % name.upper(),
        sampler.choice(
            [
                "changeme",
                "REDACTED",
                "TODO",
                sampler.choice("xX*0.") * sampler.randint(6, 32),
            ]
        ),
        sampler.choice(
            [f"Enter {word} {other}", f"The {word} is not {other}.", f"{word} password"]
        ),
        " ".join(
            sampler.sample([name, "must", "be", word, other, chars(digits, 1, 2)], 5)
        ),
        sampler.choice(["%s:%s", "{0}:{1}", f"{word} {{{other}[0]}}"]),
        sampler.choice(
            [f"/etc/{word}/{other}", f"./{word}.pem", f"https://{word}.org/{other}/v2"]
        ),
    ]
    yield from (sampler.named(value, credential_names) for value in placeholders)
    code_snippets = [
        f"{word}.{other}[",
        f"{word}.get(",
        f"{word}_{other}()",
        f"{word}.{name}",
    ]
    for value in (
        sampler.choice(code_snippets),
        sampler.choice([word, word.title()]),
        f"{word}_{name}",
    ):
        yield sampler.named(value, credential_names, _UNQUOTED_TEMPLATES)
    for value in (
        sampler.identifier().rstrip(digits),
        sampler.choice(_PASSWORD_NAMES),
        word,
    ):
        yield sampler.named(
            value, credential_names, [("%s = ", ""), ("self.%s = ", ""), ("%s: ", ",")]
        )
    yield sampler.named(
        sampler.choice([word, f"{word} {other}"]),
        credential_names,
        _PROSE_TEMPLATES[2:],
    )

    number = chars(digits, 2, 3)
    benign_values = [
        sampler.identifier(),
        sampler.choice([word, word.title(), word.upper(), f"{word.title()} {other}"]),
        sampler.choice(
            [f"{sampler.randrange(10**7):,}", chars(digits, 4, 6), f"20{number}-03"]
        ),
        f"{sampler.choice([word.title(), word[:4].upper()])}-{chars('KMX', 0, 1)}{number}",
    ]
    for value in benign_values:
        yield sampler.named(value, _GENERIC_NAMES)
        yield sampler.named(value, _DESCRIPTIVE_NAMES)
    yield sampler.named(
        sampler.choice(benign_values[2:]), credential_names, _PROSE_TEMPLATES[:2]
    )
    yield sampler.named(sampler.token(), _DESCRIPTIVE_NAMES)
    for value in (
        sampler.choice(benign_values),
        chars(ascii_uppercase, 2) + chars(digits, 3, 4),
    ):
        yield sampler.choice(["pass: ", "Pass: ", "secret: "]), value, ""
    yield "mysql -p ", sampler.choice([word, sampler.identifier()]), ""
    yield "postgres://user:", sampler.choice(
        ["password", "pass", "secret", *placeholders[:3]]
    ), "@host"
    yield "Authorization: Bearer ", sampler.choice(
        [*placeholders[:2], word + other]
    ), ""
    yield "", _generate_key_block(
        sampler, sampler.choice(["...", "", " ".join(sampler.words(9))])
    ), ""


def _generate_bare_negatives(sampler: _ExampleSampler) -> Iterator[Example]:
    chars = sampler.chars
    digest = chars(sampler.choice([_HEX, _HEX, _HEX.upper()]), 32, 40, 64)
    for value in (
        digest,
        str(uuid.UUID(int=sampler.getrandbits(128))),
        chars(digits, 16, 16, 19, 24),
    ):
        yield "", value, ""
        yield sampler.named(value, _HARMLESS_NAMES + sampler.words(3))
    yield f"{sampler.choice(_HARMLESS_NAMES)} ", digest, ""
    yield "integrity ", f"sha512-{chars(_BASE64, 86)}==", ""
    yield sampler.choice(["data:image/png;base64,", "ssh-rsa ", ""]), chars(
        _BASE64, 64, 100, 400
    ), ""
    yield "https://example.", f"com/{sampler.words(1)[0]}/{chars(_URL_SAFE, 11, 22)}", ""
    example_key = f"AKIA{chars(ascii_uppercase + digits, 9)}EXAMPLE"
    yield sampler.choice(
        [("", example_key, ""), sampler.named(example_key, _KEY_NAMES)]
    )
    for count in (3, 4):
        yield "", "".join(sampler.words(count)).upper(), sampler.choice(["", "!!", "."])
    yield "", "".join(map(str.title, sampler.words(4))) + chars(digits, 0, 1, 2), ""
    yield "", sampler.identifier(), ""


def _generate_key_block(sampler: _ExampleSampler, body: str) -> str:
    label = sampler.choice(["PRIVATE KEY", "RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"])
    return f"-----BEGIN {label}-----\n{body}" + sampler.choice(
        [f"\n-----END {label}-----", ""]
    )
