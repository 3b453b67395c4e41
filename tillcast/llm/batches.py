"""Helpers for processing Spark's Arrow batches with NumPy in chunks of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillcast.llm.corpus import text_or_empty

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[list[str]], Iterable],
    result_ddl: str,
    carry: Sequence[str] = ("doc_id",),
    max_bytes: int = 1 << 20,
) -> DataFrame:
    """Return each document's `carry` columns plus the columns computed from its full text.

    `batch_fn` receives about `max_bytes` of text per call and returns one sequence of values for
    each column in `result_ddl`. Invalid UTF-8 bytes are decoded as replacement characters.
    """
    _limit_batch_bytes(docs)
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    schema = StructType([*docs.select(*carry).schema, *result_schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches, "text", max_bytes):
            texts = [
                text.decode(errors="replace") for text in chunk["text"].to_pylist()
            ]
            results = map(pa.array, batch_fn(texts), arrow_types)
            yield pa.record_batch(
                [*chunk.select(carry).columns, *results], schema.names
            )

    return docs.select(*carry, text_or_empty().cast("binary").alias("text")).mapInArrow(
        run, schema
    )


def filter_texts(docs: DataFrame, predicate: Callable[[str], bool]) -> DataFrame:
    """Keep rows whose full text satisfies `predicate`, with all columns and without a shuffle."""
    _limit_batch_bytes(docs)

    @arrow_udf("boolean")
    def predicate_udf(texts: pa.Array) -> pa.Array:
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        return pa.array(map(predicate, decoded), pa.bool_())

    return docs.filter(predicate_udf(text_or_empty().cast("binary")))


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a fixed-size model, including its class definition, using the session of `df`."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return df.sparkSession.sparkContext.broadcast(CloudpickleWrapper())


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices whose binary `column` exceeds `max_bytes` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        starts = np.flatnonzero(is_run_start((np.cumsum(sizes) - sizes) // max_bytes))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], batch_size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input into about `batch_size` rows per batch without splitting groups.

    Yields each batch with its rows' group numbers. Unlike a grouped map, this handles thousands of
    small groups in one call.
    """
    pending = []
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            chunk = pa.concat_batches([*pending, batch.slice(start, batch_size)])
            is_start = np.logical_or.reduce(
                [is_run_start(chunk[key].to_numpy()) for key in keys]
            )
            last_group_start = np.flatnonzero(is_start)[-1]
            if last_group_start:
                yield chunk.slice(0, last_group_start), np.cumsum(
                    is_start[:last_group_start]
                )
            pending = [chunk.slice(last_group_start)]
    for chunk in pending:
        yield chunk, np.ones(len(chunk), np.int64)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and the offsets of its values within them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _limit_batch_bytes(docs: DataFrame) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    Spark's default suits small rows. With documents, each task would hold several 64 MB copies in
    off-heap memory.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
