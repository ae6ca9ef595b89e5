"""Size Arrow batches by bytes so that task memory does not depend on text length."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

BATCH_BYTES = 1 << 21
_ROW_BYTES = 16
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 8 MB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch with the row that brings it to `batch_bytes`."""
    buffer, remaining = [], batch_bytes
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths + _ROW_BYTES)
        start = 0
        while (
            stop := int(np.searchsorted(offsets, offsets[start] + remaining))
        ) <= len(batch):
            yield pa.concat_batches([*buffer, batch[start:stop]])
            buffer, remaining, start = [], batch_bytes, stop
        if start < len(batch):
            buffer.append(batch[start:])
            remaining -= offsets[-1] - offsets[start]
    if buffer:
        yield pa.concat_batches(buffer)


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    result_schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace the `text` column with the columns in `result_schema`, computed in batches.

    `batch_fn` takes a batch of texts and returns one array per result column, with one value per
    text. Only `text` is sent to Python; the other columns stay in the JVM.
    """
    schema = DataType.fromDDL(result_schema)

    def map_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in arrays)
        for batch in rebatch_by_bytes(batches, "text", batch_bytes):
            yield pa.StructArray.from_arrays(batch_fn(batch["text"]), schema.names)

    # Mark the UDF nondeterministic so the optimiser does not inline it into every use of a result.
    result_col = (
        arrow_udf(map_batches, schema).asNondeterministic()("text").alias("computed")
    )
    limit_arrow_batch_size(df.sparkSession)
    other_cols = df.drop("text").columns
    return df.select(*other_cols, result_col).select(*other_cols, "computed.*")


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes, and each text's start offset plus the end."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each segment between `offsets`, which must span `values`. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=0, dtype=dtype
    )
    return sums


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
