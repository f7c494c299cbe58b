"""Apply vectorised Python functions to whole texts, about a megabyte at a time.

Each task holds several off-heap copies of an Arrow batch, 64 MB by default. These functions
therefore lower the batch size unless the session sets it explicitly. This does not affect results.
"""

import operator
import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.cloudpickle import dumps
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeyard.llm.expressions import sanitize_text

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000
SLICE_BYTES = 2**20
SLICE_ROWS = 1024


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``schema`` by applying ``func`` to each slice of it."""
    _set_default_batch_size(df.sparkSession)
    passthrough_schema = df.drop("text").schema
    output_schema = StructType(
        passthrough_schema.fields + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_slices(batch["text"]):
                *passthrough, texts = batch[row_slice].columns
                yield pa.RecordBatch.from_arrays(
                    [*passthrough, *func(texts)], schema=arrow_schema
                )
        pa.default_memory_pool().release_unused()

    return df.select(
        *passthrough_schema.names, sanitize_text().alias("text")
    ).mapInArrow(map_batches, output_schema)


def text_score(spark: SparkSession, scorer: Callable[[pa.Array], np.ndarray]) -> Column:
    """Return an expression that applies ``scorer`` to ``text``, for a projection or a filter."""
    _set_default_batch_size(spark)
    broadcast_scorer = broadcast_model(spark, scorer)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for row_slice in _iter_slices(texts):
            scores[row_slice] = broadcast_scorer.value(texts[row_slice])
        return pa.array(scores)

    return score_texts(sanitize_text())


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size with its code. Each Python worker deserialises it once."""
    return broadcast_model_factory(spark, lambda: model)


def broadcast_model_factory(
    spark: SparkSession, factory: Callable[[], object]
) -> Broadcast:
    """Broadcast a model that is built only on the workers, each calling ``factory`` once."""
    return spark.sparkContext.broadcast(
        _DeferredCall(operator.call, _DeferredCall(pickle.loads, dumps(factory)))
    )


class _DeferredCall:
    """A placeholder that evaluates to ``function(argument)`` when unpickled."""

    def __init__(self, function: Callable, argument: object):
        self._call = function, (argument,)

    def __reduce__(self) -> tuple:
        return self._call


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices covering all texts. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = byte_offset = 0
    while start < len(end_offsets):
        stop_by_bytes = int(
            np.searchsorted(end_offsets, byte_offset + SLICE_BYTES, "right")
        )
        stop = min(max(stop_by_bytes, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start, byte_offset = stop, end_offsets[stop - 1]
