"""Small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.builders import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, label int"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in on ul".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    bag best bucket buckets class_id col copies count digest draw end group host id ids kept key
    label leaf n_words part pos row rule score script shard signatures size spans start taken
    target terms value verdict weight
""".split()


def prose(seed: object, n_words: int = 80) -> str:
    """Generate sentences of pseudo-words in which short words recur frequently."""
    random = Random(str(seed))
    words = [
        "".join(random.choices(SYLLABLES, k=random.randint(1, 3)))
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def insert_random_words(text: str, seed: object, *extra_words: str) -> str:
    """Insert the given words into the text at random positions."""
    random, words = Random(str(seed)), text.split()
    for word in extra_words:
        words.insert(random.randint(0, len(words)), word)
    return " ".join(words)


def documents(*texts: str | None, lang: str = "en", source: str = "web") -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    rows = [(i, text, lang, source, len(text or "")) for i, text in enumerate(texts)]
    return create_dataframe(rows, DOCUMENTS_SCHEMA)


def labels(*values: int | None) -> DataFrame:
    """Create a labels DataFrame with sequential document IDs starting at 0."""
    return create_dataframe(list(enumerate(values)), LABELS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


LONG_TEXT = prose("long", 450_000)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, " \t\n", "en", "web", 3),
    (4, prose("twice"), "en", "web", None),
    (4, prose("twice"), "en", "web", None),
    (None, prose("nameless"), None, "books", 0),
    (-(2**63), "İ ß 中文 🙂 e\u0301 \x00 \u00a0", "xx", None, 1),
    (2**63 - 1, LONG_TEXT, "en", "books", len(LONG_TEXT)),
]


def create_edge_case_documents() -> DataFrame:
    """Create documents that cover edge cases.

    Includes nulls in every column, blank and very long texts, a duplicate row and conflicting
    column names.
    """
    return with_conflicting_columns(create_dataframe(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA))
