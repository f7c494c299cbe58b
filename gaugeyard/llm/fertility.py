"""Quality filters based on tokeniser fertility, in addition to word count and repetition rules.

On ordinary prose, public vocabularies produce a stable number of characters per token, few byte
fallbacks and high token entropy. A document is rejected if any of these three metrics is outside
the expected range (band) for its language or, if the language has no band, for its script.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from gaugeyard.functions.columns import make_struct
from gaugeyard.llm.batches import map_texts, broadcast_model
from gaugeyard.llm.text_counts import COUNTS_SCHEMA, count_text
from gaugeyard.llm.vocabularies import Vocabulary, load_vocabulary
from gaugeyard.llm.words import WordBatch
from gaugeyard.operators.bounded import broadcast_if_small
from gaugeyard.operators.reuse import materialize

MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
# A low fallback rate and high entropy are not quality problems, so these two bands are one-sided.
OPEN_BELOW = "fallback_share"
OPEN_ABOVE = "token_entropy"
# Unicode script names. Letters of any other script, and texts without letters, count as 'Other'.
SCRIPTS = "Latin Greek Cyrillic Hebrew Arabic Devanagari Thai Hangul Hiragana Katakana Han".split()
# Entropy is normalised by the maximum entropy for the text's token count, capped at this many tokens.
ENTROPY_TOKENS = 256
# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class FertilityRules:
    """Filter thresholds. A band is the median plus or minus ``deviations`` robust standard deviations.

    ``least_margins`` sets the minimum half-width of each band, in ``MEASURES`` order. Bands are
    computed for each language and script with at least ``min_documents`` documents that pass the
    base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    deviations: float = 4.0
    least_margins: tuple[float, float, float] = (0.25, 0.05, 0.1)
    min_documents: int = 20


def evaluate_fertility(
    docs: DataFrame,
    vocabulary_paths: Sequence[str],
    rules: FertilityRules = FertilityRules(),
) -> DataFrame:
    """Return metrics, base_failed, out_of_band and kept for each (``doc_id``, ``lang``, ``text``).

    ``base_failed`` flags texts with too few words or too many words in repeated windows.
    ``out_of_band`` names the first metric outside its band, or is null; bounds are inclusive. Bands
    are computed across the whole corpus. A document with a null or rare language falls back to its
    script's band; if the script is also rare, only the base rules apply. Null and empty texts have
    zero counts and null metrics. Each input row produces one output row, and texts are never
    truncated.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    metrics = materialize(measure_texts(docs, vocabulary_paths)).withColumn(
        "base_failed", (col("n_words") < rules.min_words) | too_repetitive
    )
    bands = broadcast_if_small(
        materialize(_compute_bands(metrics.where(~col("base_failed")), rules))
    )
    with_bands = metrics
    for scope in ("lang", "script"):
        scope_bands = bands.toDF(f"{scope}_group", f"{scope}_bands")
        with_bands = with_bands.join(
            scope_bands, _group_key(scope) == col(f"{scope}_group"), "left"
        )

    def flag_outlier(metric: str) -> Column:
        band = try_element_at(coalesce("lang_bands", "script_bands"), lit(metric))
        return when(~col(metric).between(band.low, band.high), metric)

    return with_bands.select(
        *metrics.columns, coalesce(*map(flag_outlier, MEASURES)).alias("out_of_band")
    ).withColumn("kept", ~col("base_failed") & col("out_of_band").isNull())


def measure_texts(docs: DataFrame, vocabulary_paths: Sequence[str]) -> DataFrame:
    """Compute each text's counts, dominant script and mean fertility metrics across vocabularies.

    Words are encoded individually, so the whitespace between them has no effect.
    """
    vocabularies_bc = broadcast_model(
        docs.sparkSession, [load_vocabulary(path) for path in vocabulary_paths]
    )

    def compute_metrics(texts: pa.Array) -> list:
        words = WordBatch.of(texts)
        counts = count_text(texts, words)
        metrics = np.mean(
            [
                _compute_fertility(words, counts.word_chars, v)
                for v in vocabularies_bc.value
            ],
            axis=0,
        )
        return [
            *counts,
            _detect_dominant_scripts(words),
            *(pa.array(m, from_pandas=True) for m in metrics),
        ]

    schema = ", ".join(
        [COUNTS_SCHEMA, "script string", *(f"{name} double" for name in MEASURES)]
    )
    return map_texts(docs.select("doc_id", "lang", "text"), compute_metrics, schema)


def _compute_fertility(
    words: WordBatch, word_chars: np.ndarray, vocabulary: Vocabulary
) -> list[np.ndarray]:
    tokens = vocabulary.words.encode(words)
    n_tokens = np.where(tokens.lengths > 0, tokens.lengths, np.nan)
    distinct, counts = tokens.counted()
    n_fallbacks = distinct.holding(
        counts * vocabulary.is_fallback[distinct.values]
    ).sums()
    entropy = (
        np.log2(n_tokens) - distinct.holding(counts * np.log2(counts)).sums() / n_tokens
    )
    reference_entropy = np.log2(np.clip(n_tokens, 2, ENTROPY_TOKENS))
    return [word_chars / n_tokens, n_fallbacks / n_tokens, entropy / reference_entropy]


def _detect_dominant_scripts(words: WordBatch) -> pa.Array:
    """Return the script whose words cover the most characters per text. Ties follow ``SCRIPTS`` order."""
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    unassigned = np.arange(len(lengths))
    script_ids = np.zeros(len(lengths), np.int64)
    for script_id, pattern in enumerate(
        [*(rf"\p{{{name}}}" for name in SCRIPTS), r"\pL"]
    ):
        is_match = np.asarray(
            pc.match_substring_regex(words.vocabulary.take(unassigned), pattern)
        )
        script_ids[unassigned[is_match]] = script_id
        unassigned = unassigned[~is_match]
    weights = np.where(np.isin(np.arange(len(lengths)), unassigned), 0, lengths)
    codes, n_scripts = words.codes, len(SCRIPTS) + 1
    flat_indices = codes.rows * n_scripts + script_ids[codes.values]
    char_counts = np.bincount(
        flat_indices, weights[codes.values], len(codes) * n_scripts
    ).reshape(-1, n_scripts)
    dominant_ids = np.where(
        char_counts.any(axis=1), char_counts.argmax(axis=1), len(SCRIPTS)
    )
    return pa.array([*SCRIPTS, "Other"]).take(dominant_ids)


def _group_key(scope: str) -> Column:
    return concat(lit(f"{scope}:"), scope)


def _compute_bands(metrics: DataFrame, rules: FertilityRules) -> DataFrame:
    """Compute a band per group and metric, using exact quartiles of values rounded to 0.001."""
    values = map_from_arrays(
        lit(list(MEASURES)), array(*(F.round(m, 3) for m in MEASURES))
    )
    histogram = (
        metrics.withColumn(
            "group", explode(array(_group_key("lang"), _group_key("script")))
        )
        .select("group", explode(values).alias("measure", "value"))
        .dropna()
        .groupBy("group", "measure", "value")
        .count()
    )
    window = Window.partitionBy("group", "measure")
    ranked = histogram.withColumns(
        {
            "rank": F.sum("count").over(window.orderBy("value")),
            "size": F.sum("count").over(window),
        }
    )
    q1, median, q3 = (
        F.min(when(col("rank") >= quantile * col("size"), col("value")))
        for quantile in (0.25, 0.5, 0.75)
    )
    min_margins = map_from_arrays(lit(list(MEASURES)), lit(list(rules.least_margins)))
    robust_stddev = (q3 - q1) / IQR_PER_STDDEV
    margin = greatest(rules.deviations * robust_stddev, min_margins[col("measure")])
    band = make_struct(
        low=when(col("measure") == OPEN_BELOW, -math.inf).otherwise(median - margin),
        high=when(col("measure") == OPEN_ABOVE, math.inf).otherwise(median + margin),
    )
    return (
        ranked.where(col("size") >= rules.min_documents)
        .groupBy("group", "measure")
        .agg(band.alias("band"))
        .groupBy("group")
        .agg(map_from_entries(collect_list(struct("measure", "band"))).alias("bands"))
    )
