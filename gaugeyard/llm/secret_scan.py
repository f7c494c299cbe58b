"""Find and redact credentials, with built-in functions only.

One generous pattern proposes candidates. A random forest then removes the false positives, such as
commit hashes, identifiers and placeholders, by each candidate's length, character transitions,
dictionary coverage, path and neighbouring words. All of that happens within the row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    left,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gaugeyard.functions.columns import bind
from gaugeyard.llm.expressions import sanitize_text
from gaugeyard.llm.forest import Forest, fit_forest
from gaugeyard.llm.sampling import hash_sample
from gaugeyard.operators.reuse import cached

# How the access tokens of widely used services begin.
TOKEN_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- xoxb- xoxp- sk_live_ sk- npm_"
)
# Words that announce a credential, and words that announce a harmless random-looking string.
SECRET_WORDS = (
    "key apikey token secret password passwd pwd credential credentials bearer auth"
)
HARMLESS_WORDS = (
    "commit revision checksum digest hash sha md uuid id etag integrity image order"
)
# Parts of the paths of files that seldom hold live credentials, and of those that often do.
HARMLESS_PATHS = "test example sample fixture mock docs readme lock vendor"
SENSITIVE_PATHS = "env config settings secret credential deploy prod"
# Words that identifiers and placeholders are commonly made of.
DICTIONARY = """
    access account add admin api app auth base build cache change check class client code config
    connection content context count create data default delete demo dummy enter environ error
    event example factory fake field file find format get group handler here host index info insert
    item key list load local login main manager message model name new node number object page pass
    path placeholder private provider public query read redacted replace request response result
    sample secret server service session set size source state status store string table test text
    the this time token type update user value version view with word write your
"""

_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_ASSIGNMENT = "[=:] ?[\"']?"
_PLAIN_WORD = f"(?:[A-Z]?[a-z/-]++|[A-Z-]++)(?!{_TOKEN_CHAR})"
_COMPLETE_KEY = r"(?:[^-]++|-(?!----))*+-----END [A-Z ]+-----"
# A key without its closing line reaches only as far as its encoded lines do.
_TRUNCATED_KEY = r"(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=_-]{16,}+)++"
_SECRET_PATTERNS = (
    rf"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})",
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
    r"A[KS]IA[A-Z0-9]{16}\b",
    rf"(?<={_ASSIGNMENT})(?<=(?i:{'|'.join(SECRET_WORDS.split())})[\"']? ?{_ASSIGNMENT})[^\s\"']{{6,}}+",
    r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]++(?=@)",
    rf"(?={_TOKEN_CHAR}{{16}})(?<![+/-])(?!{_PLAIN_WORD}){_TOKEN_CHAR}++={{0,2}}",
)
CANDIDATE_PATTERN = rf"(?<!\w)(?:{'|'.join(_SECRET_PATTERNS)})"
CHARS_BEFORE, CHARS_AFTER = 40, 20
MASK = "[SECRET]"


def train_secret_forest(
    findings: DataFrame,
    max_examples: int = 20_000,
    trees: int = 21,
    depth: int = 9,
    seed: int = 0,
) -> Forest:
    """Fit the forest to at most ``max_examples`` labelled findings, chosen by hash.

    A finding has the strings value, before, after and path, and the boolean is_secret. Repeated
    rows count once and unlabelled ones not at all. Without any, every candidate is a secret.
    """
    parts = ["value", "before", "after", "path"]
    filled = findings.select(
        *(sanitize_text(part).alias(part) for part in parts), "is_secret"
    )
    sample = hash_sample(filled.dropna(), max_examples, *parts)
    label = col("is_secret").cast("int").alias("label")
    with cached(
        sample.select(_extract_features(*map(col, parts)).alias("features"), label)
    ) as examples:
        return fit_forest(examples, trees, depth, seed)


def scan_secrets(
    docs: DataFrame, forest: Forest, path: str = "path", threshold: float = 0.5
) -> DataFrame:
    """Each candidate in (``doc_id``, ``text``): doc_id, start, end, digest, score and is_secret.

    ``path`` names the column that says where a text comes from. Positions are in code points, the
    end excluded. The value itself is not repeated, only its SHA-256. ``score`` is the share of
    trees that take it for a secret, which it is from the threshold up. Texts are scanned whole.
    Null and empty ones have no candidates, a null path is an empty one, and the candidates of a
    repeated row are listed once.
    """
    text = sanitize_text()
    location = sanitize_text(path)
    found = _score_candidates(text, location, forest)
    pieces = (
        docs.select("doc_id", xxhash64(text, location).alias("row"), posexplode(found))
        .where(col("col.value").isNotNull())
        .select(
            "doc_id",
            "row",
            "pos",
            F.length("col.gap").alias("gap"),
            F.length("col.value").alias("length"),
            sha2("col.value", 256).alias("digest"),
            "col.score",
        )
        .distinct()
    )
    in_order = Window.partitionBy("doc_id", "row").orderBy("pos")
    return pieces.withColumn(
        "end", F.sum(col("gap") + col("length")).over(in_order)
    ).select(
        "doc_id",
        (col("end") - col("length")).alias("start"),
        "end",
        "digest",
        "score",
        (col("score") >= threshold).alias("is_secret"),
    )


def redact_secrets(
    docs: DataFrame, forest: Forest, path: str = "path", threshold: float = 0.5
) -> DataFrame:
    """All rows and columns, with each secret in ``text`` replaced by a mask. Null stays null."""

    def redacted(piece: Column) -> Column:
        shown = when(piece.score >= threshold, MASK).otherwise(piece.value)
        return concat_ws("", piece.gap, shown)

    pieces = _score_candidates(sanitize_text(), sanitize_text(path), forest)
    masked = array_join(transform(pieces, redacted), "")
    return docs.withColumn("text", coalesce(masked, "text"))


def _score_candidates(text: Column, path: Column, forest: Forest) -> Column:
    """The text as (gap, value, score), the last with only a gap; null if it has no candidate."""

    def judged(values: Column, gaps: Column) -> Column:
        def piece(gap: Column, position: Column) -> Column:
            value = get(values, position)
            features = _extract_features(value, gap, get(gaps, position + 1), path)
            score = when(value.isNotNull(), bind(features, forest.vote))
            return struct(gap.alias("gap"), value.alias("value"), score.alias("score"))

        return transform(gaps, piece)

    def if_any(values: Column) -> Column:
        pieces = bind(split(text, CANDIDATE_PATTERN), lambda gaps: judged(values, gaps))
        return when(size(values) > 0, pieces)

    return bind(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), if_any)


def _extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    length = greatest(F.length(value), lit(1))
    before = right(before, lit(CHARS_BEFORE))
    around = concat_ws(" ", before, left(after, lit(CHARS_AFTER)))

    def covered(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def word(words: str) -> str:
        return f"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:{_regex_alternation(words)})(?![a-z])"

    features = [
        length,
        regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / length,
        covered(r"(.)\1{4,}+"),
        covered("[0-9]+"),
        covered("[/_.-]+"),
        value.rlike("^[0-9a-fA-F-]++$"),
        value.rlike(f"^(?:-----BEGIN|eyJ|{_regex_alternation(TOKEN_PREFIXES)})"),
        covered(f"(?i){_regex_alternation(DICTIONARY)}"),
        path.rlike(f"(?i){_regex_alternation(HARMLESS_PATHS)}"),
        path.rlike(f"(?i){_regex_alternation(SENSITIVE_PATHS)}"),
        before.rlike(rf"(?:{word(SECRET_WORDS)}(?: is)?\W*|://[^\s/]+:)$"),
        before.rlike(rf"{word(HARMLESS_WORDS)}[\W\d]*$"),
        around.rlike(word(SECRET_WORDS)),
        around.rlike(word(HARMLESS_WORDS)),
    ]
    return array(*(feature.cast("double") for feature in features))


def _regex_alternation(words: str) -> str:
    return "|".join(sorted(words.split(), key=len, reverse=True))
