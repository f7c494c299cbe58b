"""Generate labelled findings to bootstrap the secret scanner until reviewed ones are available.

All values are randomly generated. None is, or ever was, a working credential.
"""

import string
import uuid
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from gaugeyard.llm.expressions import nested_literal
from gaugeyard.llm.secret_scan import (
    DICTIONARY,
    HARMLESS_WORDS,
    SECRET_WORDS,
    TOKEN_PREFIXES,
)

FINDINGS_TYPE = "array<struct<before string, value string, after string, path string, is_secret boolean>>"
HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits
LIVE_PATHS = (
    "",
    "web",
    "src/app.py",
    "lib/client.js",
    ".env",
    "config/prod.yaml",
    "deploy/run.sh",
)
SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "package-lock.json",
)


def generate_synthetic_findings(
    spark: SparkSession, per_kind: int = 80, seed: int = 0
) -> DataFrame:
    """Generate ``per_kind`` findings for each common kind of secret and false positive."""
    rng = Random(seed)
    findings = [
        finding for _ in range(per_kind) for finding in _generate_finding_per_kind(rng)
    ]
    return spark.range(1).select(inline(nested_literal(findings, FINDINGS_TYPE)))


def _generate_finding_per_kind(rng: Random) -> list[dict]:
    choice = rng.choice

    def make_string(alphabet: str, min_length: int, max_length: int = 0) -> str:
        return "".join(
            rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
        )

    def make_digest() -> str:
        return make_string(HEX, choice([32, 40, 64]))

    def make_identifier() -> str:
        words = rng.sample(DICTIONARY.split(), rng.randint(3, 5))
        words[-1] = choice(
            [
                words[-1],
                words[-1],
                make_string(string.ascii_lowercase, 3, 7),
                "v2",
                "2024",
            ]
        )
        joined = choice("__-/").join(words)
        return choice(
            [joined, joined.upper(), words[0] + "".join(map(str.title, words[1:]))]
        )

    def make_password() -> str:
        return (
            make_string(BASE62 + "!#%&*", 8, 18)
            + choice(string.digits)
            + choice(string.ascii_uppercase)
        )

    def make_assignment_prefix(keywords: str) -> str:
        name = choice(["", "", "api_", "my_"]) + choice(keywords.split())
        return choice([name, name.upper()]) + choice(
            [' = "', "='", "=", ": ", '": "', " "]
        )

    def make_filler_text() -> str:
        words = choice([DICTIONARY] * 4 + [HARMLESS_WORDS, SECRET_WORDS])
        return f" {choice(words.split())} {make_string(string.ascii_lowercase, 3, 9)} "

    def make_finding(
        is_secret: bool, left_context: str, value: str, paths: tuple[str, ...] = ()
    ) -> dict:
        context = {
            "before": make_filler_text() + left_context,
            "after": make_filler_text(),
        }
        path = choice(paths or LIVE_PATHS + SAMPLE_PATHS)
        return context | {"value": value, "path": path, "is_secret": is_secret}

    secret_context = make_assignment_prefix(SECRET_WORDS)
    harmless_context = make_assignment_prefix(HARMLESS_WORDS)
    any_context = choice(["", "", secret_context, harmless_context])
    token_prefix = choice(TOKEN_PREFIXES.split())
    key_block = f"-----BEGIN PRIVATE KEY-----\n{make_string(BASE62 + '+/', 60, 200)}\n"
    placeholder = choice("xX0*") * rng.randint(16, 36)
    return [
        make_finding(
            True,
            any_context,
            "AKIA" + make_string(string.ascii_uppercase + string.digits, 16),
        ),
        make_finding(
            True, any_context, "ASIA" + make_string(string.ascii_uppercase + "27", 16)
        ),
        make_finding(True, any_context, token_prefix + make_string(BASE62, 20, 48)),
        make_finding(
            True,
            any_context,
            choice([key_block, "eyJ" + ".".join([make_string(BASE62, 20, 40)] * 3)]),
        ),
        make_finding(True, secret_context, make_digest()),
        make_finding(True, secret_context, make_string(HEX, 12, 31)),
        make_finding(
            True,
            secret_context,
            make_string(choice([BASE62, BASE62 + "+/", BASE62 + "-_"]), 20, 64),
        ),
        make_finding(True, "", make_string(BASE62, 32, 48), LIVE_PATHS),
        make_finding(
            True,
            choice([secret_context, "postgres://app:"]),
            make_password(),
            LIVE_PATHS,
        ),
        make_finding(False, secret_context, make_password(), SAMPLE_PATHS),
        make_finding(False, "", make_string(BASE62 + "+/", 32, 88), SAMPLE_PATHS),
        make_finding(False, "", make_string(BASE62, 16, 24)),
        make_finding(False, harmless_context, make_string(BASE62 + "+/", 20, 88)),
        make_finding(False, choice(["", harmless_context]), make_digest()),
        make_finding(
            False,
            choice(["", harmless_context]),
            str(uuid.UUID(int=rng.getrandbits(128))),
        ),
        make_finding(
            False, choice(["", harmless_context]), make_string(string.digits, 16, 20)
        ),
        make_finding(False, any_context, make_identifier()),
        make_finding(
            False,
            secret_context,
            choice(
                [
                    make_identifier(),
                    placeholder,
                    make_string(string.ascii_lowercase, 6, 12),
                ]
            ),
        ),
        make_finding(
            False, any_context, token_prefix + choice([placeholder, make_identifier()])
        ),
        make_finding(
            False,
            "",
            make_string(string.ascii_lowercase, 8, 20)
            + make_string("etaoin", 8, 20).title(),
        ),
    ]
