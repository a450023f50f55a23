"""Helpers for passing full texts to NumPy code in size-bounded chunks and hashing their words."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from pumpledger.llm.ragged import Ragged

CHUNK_BYTES = 2**21
# Fixed per-row overhead, so that chunks of empty texts are bounded too.
_ROW_BYTES = 256
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at the size of two chunks, unless the session already sets a limit. Results are unaffected.

    By default a batch has 10,000 texts, which the JVM and the Python worker each hold in off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * CHUNK_BYTES)


def whole_text(text: Column | str) -> Column:
    """Normalise text for the operators, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def row_key() -> Column:
    """Build a join key for results derived from ``text`` that is safe with null or duplicate ``doc_id`` values."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def chunk_slices(sizes: np.ndarray, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_bytes``. An oversized row gets its own slice."""
    cumulative_bytes = np.concatenate(
        ([0], np.cumsum(sizes.astype(np.int64) + _ROW_BYTES))
    )
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_bytes, cumulative_bytes[start] + max_bytes, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks bounded by the size of their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
    _release_memory()


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to :func:`whole_text` as an Arrow UDF, in chunks of ``max_bytes`` (see :func:`chunk_slices`)."""

    @arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in chunk_slices(
                pc.binary_length(texts).to_numpy(), max_bytes
            ):
                yield func(texts[row_slice])
        _release_memory()

    return map_batches(whole_text(text))


def _release_memory() -> None:
    """Release unused Arrow buffers at the end of a task, since the idle worker would otherwise retain them."""
    pa.default_memory_pool().release_unused()


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package. Each Python worker unpickles it once and reuses it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def hash_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the distinct strings, and each input string's index into those hashes."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct)),
        encoded.indices.to_numpy(),
    )


def hash_parts(parts: pa.ListArray) -> tuple[Ragged, np.ndarray]:
    """Return the hashes and byte lengths of each split text's non-empty parts."""
    strings = parts.flatten()
    hashes, indices = hash_strings(strings)
    sizes = pc.binary_length(strings).to_numpy()
    return (
        Ragged.from_lengths(hashes[indices], parts.value_lengths().to_numpy()).where(
            sizes > 0
        ),
        sizes[sizes > 0],
    )
