"""Synthetic labelled findings that bootstrap the secret scanner until a team has its own triaged findings.

Every value comes from a seeded random generator and mimics either a common credential format or a
common false positive. None is a real secret.
"""

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorebook.llm.secret_scan import DICTIONARY
from scorebook.llm.tables import arrow_to_dataframe

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_SECRET_NAMES = [
    "password",
    "passwd",
    "db_password",
    "secret",
    "client_secret",
    "token",
    "auth_token",
    "api_key",
]
_NON_SECRET_NAMES = [
    "sha256",
    "md5",
    "checksum",
    "commit",
    "etag",
    "request_id",
    "version",
    "file",
    "name",
    "title",
    "see",
]
_PRODUCTION_PATHS = [
    "",
    "",
    "",
    "crawl",
    "src/client.py",
    ".env",
    "config/settings.yml",
    "deploy/credentials.ini",
]
_SAMPLE_PATHS = [
    "README.md",
    "docs/setup.rst",
    "tests/fixtures/user.json",
    "examples/quickstart.py",
    "package.lock",
]


def generate_synthetic_findings(
    spark: SparkSession, draws: int = 200, seed: int = 0
) -> DataFrame:
    """Generate ``draws`` findings of each type, in the schema that ``train_forest`` expects."""
    generator = _FindingGenerator(seed)
    findings = [
        finding
        for _ in range(draws)
        for finding in (*generator.secrets(), *generator.false_alarms())
    ]
    return arrow_to_dataframe(spark, pa.Table.from_pylist(findings))


class _FindingGenerator(Random):
    """Random generator that produces one synthetic finding per type of secret or false positive."""

    def secrets(self) -> list[dict]:
        pem = f"-----BEGIN PRIVATE KEY-----\n{self.chars(_ALPHANUMERIC + '+/', 60, 400)}\n-----END PRIVATE KEY-----"
        examples = [
            (self.prose(), self.service_key()),
            (self.prose(), self.service_key()),
            (self.assignment(_SECRET_NAMES + _NON_SECRET_NAMES), self.service_key()),
            (self.prose(), pem),
            (self.assignment(_SECRET_NAMES), self.digest()),
            (
                self.assignment(_SECRET_NAMES),
                self.cased(self.chars(_HEX, 10, 30)) + self.chars("!#$%*.", 0, 3),
            ),
            (
                self.assignment(_SECRET_NAMES),
                self.chars(_ALPHANUMERIC + self.choice(["", "+/", "_-"]), 12, 64),
            ),
            (
                self.assignment(_SECRET_NAMES),
                self.word().title() + self.chars(string.digits + "!#@", 2, 5),
            ),
            (
                self.prose() + "Authorization: Bearer ",
                self.chars(_ALPHANUMERIC, 20, 60),
            ),
            (
                f"{self.prose()}postgres://{self.word()}:",
                f"{self.chars(_ALPHANUMERIC, 8, 20)}@{self.host()}",
            ),
        ]
        return [
            self.finding(before, value, _PRODUCTION_PATHS * 3 + _SAMPLE_PATHS, True)
            for before, value in examples
        ]

    def false_alarms(self) -> list[dict]:
        name = self.choice("_-").join(self.sample(DICTIONARY, self.randint(1, 4)))
        masked_value = self.choice("x*") * self.randint(8, 40)
        placeholder = self.choice(
            [f"<{name}>", f"${{{name.upper()}}}", masked_value, "[SECRET]"]
        )
        benign_values = [
            self.digest(),
            "-".join(self.chars(_HEX, length, length) for length in (8, 4, 4, 4, 12)),
            self.chars(string.digits, 6, 24),
            self.host(),
            self.word()
            + self.word()
            + self.choice("._-")
            + self.chars(string.digits, 1, 4),
            "".join(word.title() for word in self.sample(DICTIONARY, 4))
            + self.chars(string.digits, 1, 2),
            "/".join(self.sample(DICTIONARY, 3))
            + f"/v{self.randint(1, 9)}/{self.word()}.txt",
            f"{self.cased(self.word())}-{self.randint(0, 20)}.{self.randint(0, 9)}{self.choice(['', '.1', '-only'])}",
            self.cased(self.word()),
            self.choice(["sk_", "ghp_"]) + "_".join(self.sample(DICTIONARY, 3)),
        ]
        examples = [
            *[
                (self.choice([self.prose(), self.assignment(_NON_SECRET_NAMES)]), value)
                for value in benign_values
            ],
            (self.assignment(_SECRET_NAMES), self.cased(name)),
            (self.assignment(_SECRET_NAMES), placeholder),
            (
                self.assignment(_SECRET_NAMES),
                ".".join(self.sample(DICTIONARY, 2))
                + self.choice(["", "(", "()", "["]),
            ),
        ]
        docs_example = self.finding(
            f"for example {self.choice(_SECRET_NAMES)}=",
            f"{name}123",
            _SAMPLE_PATHS,
            False,
        )
        return [
            docs_example,
            *[
                self.finding(before, value, _PRODUCTION_PATHS + _SAMPLE_PATHS, False)
                for before, value in examples
            ],
        ]

    def finding(
        self, before: str, value: str, paths: list[str], is_secret: bool
    ) -> dict:
        after = f" {self.prose()}"
        return {
            "value": value,
            "before": before,
            "after": after,
            "path": self.choice(paths),
            "is_secret": is_secret,
        }

    def service_key(self) -> str:
        key_formats = [
            ("AKIA", string.ascii_uppercase + string.digits, 16),
            ("ASIA", string.ascii_uppercase + "234567", 16),
            ("ghp_", _ALPHANUMERIC, 36),
            ("xoxb-", _ALPHANUMERIC + string.digits + "--", 50),
            ("sk_live_", _ALPHANUMERIC, 24),
            ("AIza", _ALPHANUMERIC + "_-", 35),
            ("eyJ", _ALPHANUMERIC + "._-", 150),
        ]
        prefix, alphabet, length = self.choice(key_formats)
        return prefix + self.chars(alphabet, length, length)

    def assignment(self, names: list[str]) -> str:
        return (
            self.prose()
            + self.cased(self.choice(names))
            + self.choice(["=", " = ", ": ", '="', ' = "', '": "'])
        )

    def prose(self) -> str:
        return "".join(
            f"{self.choice([self.word(), self.choice(DICTIONARY)])} "
            for _ in range(self.randint(0, 6))
        )

    def digest(self) -> str:
        length = self.choice([16, 20, 32, 40, 64])
        return self.cased(self.chars(_HEX, length, length))

    def host(self) -> str:
        return f"{self.choice(DICTIONARY)}{self.randint(1, 99)}.{self.choice([self.word(), 'example'])}.test"

    def word(self) -> str:
        return "".join(
            self.chars("bcdfghklmnprst", 1, 2) + self.choice("aeiou")
            for _ in range(self.randint(1, 4))
        )

    def chars(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def cased(self, text: str) -> str:
        return text.upper() if self.random() < 0.3 else text
