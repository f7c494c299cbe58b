"""I-Match fingerprints with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004).

The lexicon contains terms with mid-range inverse document frequency (IDF), which excludes stop
words and typos. A text's first signature is the hash of its sorted, distinct lexicon terms. Each
additional signature uses a random subset of the lexicon, so edits outside that subset do not
change it.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    log,
    lower,
    md5,
    monotonically_increasing_id,
    size,
    sort_array,
    to_json,
    transform,
    when,
    zip_with,
)

from gaugeyard.llm.batches import map_texts, broadcast_model
from gaugeyard.llm.ragged import RaggedArray
from gaugeyard.llm.words import WordBatch, hash_strings, splitmix64
from gaugeyard.operators.reuse import materialize
from gaugeyard.operators.skew import salted_join

MAX_BROADCAST_TERMS = 4_000_000
EMPTY_SIGNATURE = 0


@dataclass(frozen=True)
class LexiconSubsets:
    """The fraction of the lexicon sampled for each signature.

    Matching signatures from large subsets indicate near duplicates and can be used as grouping
    keys. Signatures from small subsets tolerate heavy edits and are only used to score similarity.
    """

    shares: tuple[float, ...] = (
        1,
        *[2 / 3] * 3,
        *[1 / 8] * 4,
        *[1 / 32] * 8,
        *[1 / 128] * 8,
    )
    min_terms: int = 5


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(10_000)
) -> DataFrame:
    """Return the hashed ``term`` and ``idf`` of terms in the IDF range, using each row's full ``text``.

    IDF is ln(rows / rows containing the term). Terms that occur in only one row are excluded. For
    any corpus, the lexicon size is at most exp(``max_idf``) times the mean distinct terms per row.
    """
    idf = log(lit(docs.count()) / col("count"))
    return materialize(
        _with_terms(docs.select("text"))
        .select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .where((col("count") > 1) & idf.between(min_idf, max_idf))
        .select("term", idf.alias("idf"))
    )


def compute_signatures(
    docs: DataFrame,
    lexicon: DataFrame,
    keep_cols: tuple[str, ...] = ("doc_id",),
    subsets: LexiconSubsets = LexiconSubsets(),
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return ``keep_cols`` and the ``signatures`` of the full ``text`` for each row.

    A signature is 0 if the text has no terms in that subset. To avoid false matches, a text with
    fewer than ``min_terms`` lexicon terms uses all of its terms instead. A text with no terms is
    itself treated as a single term. Null is treated as empty text. A lexicon that is too large to
    broadcast is joined instead, with identical results.
    """
    df = docs.select(*keep_cols, "text")
    if lexicon.count() > max_broadcast_terms:
        return _compute_signatures_by_join(df, lexicon, subsets).select(
            *keep_cols, "signatures"
        )
    lexicon_bc = broadcast_model(
        docs.sparkSession, np.sort(lexicon.select("term").toArrow()["term"].to_numpy())
    )

    def fingerprint_texts(texts: pa.Array) -> list[pa.Array]:
        vocabulary, codes = _extract_distinct_terms(texts)
        left, right = (
            lexicon_bc.value.searchsorted(vocabulary, side)
            for side in ("left", "right")
        )
        in_lexicon = codes.looked_up(left < right)
        below_min_terms = in_lexicon.sums() < subsets.min_terms
        selected_codes = codes.where(in_lexicon.values | below_min_terms[codes.rows])
        return [
            _hash_term_subsets(selected_codes.looked_up(vocabulary), subsets.shares)
        ]

    return map_texts(df, fingerprint_texts, "signatures array<long>")


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring subsets that are empty for both texts."""
    matches = zip_with(
        left, right, lambda a, b: when((a != b) | (a != EMPTY_SIGNATURE), a == b)
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def format_signatures(signatures: Column | str) -> Column:
    """Format the signatures as hyphen-separated hexadecimal values."""
    return lower(array_join(transform(signatures, lambda value: F.hex(value)), "-"))


def _extract_distinct_terms(texts: pa.Array) -> tuple[np.ndarray, RaggedArray]:
    """Return the batch's sorted term hashes and each text's distinct terms as indices into them."""
    terms = WordBatch.of(texts).terms()
    empty_rows = np.flatnonzero(terms.codes.lengths == 0)
    hashes = np.concatenate(
        [hash_strings(terms.vocabulary), hash_strings(texts.take(empty_rows))]
    ).view(np.int64)
    fallback_codes = len(terms.vocabulary) + np.arange(len(empty_rows))
    values = np.insert(
        terms.codes.values, terms.codes.offsets[empty_rows], fallback_codes
    )
    vocabulary, rank = np.unique(hashes, return_inverse=True)
    codes = RaggedArray.of_lengths(rank[values], np.maximum(terms.codes.lengths, 1))
    return vocabulary, codes.counted()[0]


def _with_terms(df: DataFrame) -> DataFrame:
    def extract_terms(texts: pa.Array) -> list[pa.Array]:
        vocabulary, codes = _extract_distinct_terms(texts)
        return [codes.looked_up(vocabulary).to_arrow()]

    return map_texts(df, extract_terms, "terms array<long>")


def _hash_term_subsets(terms: RaggedArray, fractions: tuple[float, ...]) -> pa.Array:
    signatures = np.full((len(terms), len(fractions)), EMPTY_SIGNATURE, np.uint64)
    encoded = pa.array(terms.values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy().view(np.uint64)
    codes = encoded.indices.to_numpy()
    for subset, fraction in enumerate(fractions):
        subset_terms = terms.where(
            (splitmix64(distinct, subset) <= fraction * 2.0**64).take(codes)
        )
        digest = partial(xxhash.xxh3_64_intdigest, seed=subset)
        for row in np.flatnonzero(subset_terms.lengths).tolist():
            signatures[row, subset] = digest(subset_terms[row].tobytes())
    return pa.array(list(signatures.view(np.int64)), pa.list_(pa.int64()))


def _compute_signatures_by_join(
    df: DataFrame, lexicon: DataFrame, subsets: LexiconSubsets
) -> DataFrame:
    """Hash each distinct term set once. Salted joins handle skew from common terms and duplicates."""

    @arrow_udf("array<long>")
    def fingerprint_terms(terms: pa.Array) -> pa.Array:
        return _hash_term_subsets(RaggedArray.of_arrow(terms), subsets.shares)

    keys = {"term_set": md5(to_json("terms")), "_row": monotonically_increasing_id()}
    texts = materialize(_with_terms(df).withColumns(keys))
    term_sets = materialize(texts.select("term_set", "terms").distinct())
    exploded_terms = term_sets.select("term_set", explode("terms").alias("term"))
    in_lexicon = (
        salted_join(exploded_terms, lexicon.select("term"), ["term"], "term_set")
        .groupBy("term_set")
        .agg(sort_array(collect_set("term")).alias("in_lexicon"))
        .where(size("in_lexicon") >= subsets.min_terms)
    )
    signatures = term_sets.join(in_lexicon, "term_set", "left").select(
        "term_set",
        fingerprint_terms(coalesce("in_lexicon", "terms")).alias("signatures"),
    )
    return salted_join(
        texts.drop("terms"), materialize(signatures), ["term_set"], "_row"
    )
