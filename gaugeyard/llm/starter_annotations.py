"""Generate synthetic annotations to bootstrap the PII model until real ones are available.

Phrases with fake names, addresses and accounts are inserted into passages sampled from the corpus,
so the model learns to distinguish PII from that corpus's ordinary text.
"""

import re
import string
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, pmod, substring

from gaugeyard.llm.expressions import sanitize_text
from gaugeyard.llm.pii import GIVEN_NAMES, MODEL_KINDS, SPANS_TYPE, Span
from gaugeyard.llm.sampling import hash_sample
from gaugeyard.operators.bounded import create_local_df

PASSAGE_CHARS = 250
# Street address templates in four languages.
STREETS = (
    "{number} {word} Street|{number} {word} Road|{number} {word} Avenue|{number} {word} Lane"
    "|{number} rue {word}|{number} avenue {word}|{word} Straße {number}|Calle {word} {number}"
).split("|")
# Templates with context cues that mark the slot value as PII.
INTRODUCTIONS = (
    "Mr. <surname>|Mrs. <surname>|Ms. <surname>|Dr. <surname>|Dr. <name>|Mr. <name>|Herr <surname>"
    "|Frau <surname>|Monsieur <surname>|Madame <surname>|Señor <surname>|Señora <surname>"
    "|Dear <name>,|my name is <name>|Name: <name>|contact <name>|signed <name>.|Regards, <name>"
    "|written by <name>|ich heiße <name>|je m'appelle <name>|me llamo <name>|<known>|<known>"
    "|<known>|<known>|<known>,|<known>,|<known>.|<known>.|<known> said|then. <known>"
).split("|")
DETAILS = (
    "lives at <address>|Address: <address>|<address>|<address>,|<address>.|account <account>"
    "|passport <account>|account number <account>|SSN: <account>|IBAN <account>"
    "|customer number <account>.|licence <account>"
).split("|")
# Templates with no context cues, so the label can only be inferred from the word's other mentions.
MENTIONS = ("{}", "{}", "{},", "{}.", "{}'s", "and {} was", "then. {}")
# Non-PII templates with the same word shapes as PII phrases but different words.
HARD_NEGATIVES = (
    "<short>. <thing>|<short>. <thing>.|<short> <thing>|<short>: <thing>|<figure> <thing>"
    "|<thing> <figure>|<thing>, version <figure>.|<figure> <figure>|+<figure> (<figure>) <figure>"
    "|<stutter>"
).split("|")
KINDS = {kind: kind for kind in MODEL_KINDS} | {"surname": "name", "known": "name"}


def generate_synthetic_annotations(
    docs: DataFrame, n_passages: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate ``n_passages`` (``text``, ``spans``) rows from hash-sampled passages of ``docs``."""
    text = sanitize_text()
    start = pmod(
        F.hash(lit(seed), text), greatest(length(text) - PASSAGE_CHARS, lit(1))
    )
    passages_df = docs.select(
        substring(text, start + 1, PASSAGE_CHARS).alias("passage")
    )
    sample_df = hash_sample(passages_df, n_passages, "passage")
    base_passages = [row.passage for row in sample_df.collect()] or [""]
    rng = Random(seed)
    rows = [
        _generate_annotated_passage(base_passages[i % len(base_passages)], rng)
        for i in range(n_passages)
    ]
    return create_local_df(docs.sparkSession, rows, f"text string, spans {SPANS_TYPE}")


def _generate_annotated_passage(
    base_passage: str, rng: Random
) -> tuple[str, list[Span]]:
    choice = rng.choice

    def make_word() -> str:
        syllables = (
            choice("bdfghklmnprstvwz") + choice("aeiou")
            for _ in range(rng.randint(3, 4))
        )
        return "".join(syllables).title()

    def make_mentions(slot: str, min_count: int, max_count: int) -> list[str]:
        return [
            choice(MENTIONS).format(f"<{slot}>")
            for _ in range(rng.randint(min_count, max_count))
        ]

    def make_account_number() -> str:
        pattern = choice(
            ["999-99-9999", "99999999", "A9999999", "AA99999999999999", "AA-999999"]
        )
        alphabets = {"9": string.digits, "A": string.ascii_uppercase, "-": "-"}
        return "".join(choice(alphabets[char]) for char in pattern)

    surname = make_word()
    slot_values = {
        "surname": surname,
        "name": f"{choice([make_word(), choice(GIVEN_NAMES)])} {surname}",
        "known": f"{choice(GIVEN_NAMES)} {surname}",
        "address": choice(STREETS).format(number=rng.randint(1, 999), word=make_word()),
        "account": make_account_number(),
        "thing": choice(
            [
                make_word(),
                make_word(),
                f"{make_word()} {make_word()}",
                f"{make_word()} {make_word()} {make_word()}",
            ]
        ),
        "short": make_word()[: rng.randint(2, 5)],
        "stutter": f"{make_word()}{choice(['', '', ',', '.'])} " * rng.randint(2, 6),
        "figure": choice([make_account_number(), str(rng.randint(1, 2999))]),
    }
    phrases = [
        *make_mentions("thing", 0, 2),
        *make_mentions("figure", 0, 1),
        *rng.sample(HARD_NEGATIVES, 2),
    ]
    if rng.random() < 0.7:
        phrases += [choice(INTRODUCTIONS), *make_mentions("surname", 0, 3)]
    if rng.random() < 0.6:
        phrases.append(choice(DETAILS))
    words = base_passage.split()
    positions = rng.sample(range(max(len(words) + 1, len(phrases))), len(phrases))
    for position, phrase in sorted(zip(positions, phrases, strict=True), reverse=True):
        words.insert(position, phrase)

    text, spans = "", []
    for index, part in enumerate(
        re.split(f"<({'|'.join(slot_values)})>", " ".join(words))
    ):
        is_slot = index % 2 == 1
        if is_slot and part in KINDS:
            spans.append(
                Span(KINDS[part], len(text), len(text) + len(slot_values[part]))
            )
        text += slot_values[part] if is_slot else part
    return text, spans
