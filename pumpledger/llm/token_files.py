"""Store a corpus as compressed token ids, in shard files of independent blocks with a block index.

The output directory contains ``shards/part-NNNNNNN.tok`` and the Parquet table ``index``. Read in filename order,
the shards contain all documents sorted by ``doc_id``. The index is written last and serves as the commit marker.
All numbers are little-endian. Block layout:

- the magic bytes ``TOK1``, then the CRC-32 (u32) and length (u64) of the rest of the block;
- the document count (u32) and the CRC-32 of all token ids encoded as u32;
- for each document, its id (i64), its token count (u32) and a flag that is set if the id is non-null (u8);
- the token ids, compressed by ``range_coder`` with a model that is reset for each block.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pumpledger.llm import range_coder
from pumpledger.llm.byte_pairs import TextEncoder
from pumpledger.llm.ragged import Ragged
from pumpledger.llm.texts import (
    broadcast_with_code,
    chunk_slices,
    chunk_text_batches,
    whole_text,
)
from pumpledger.session import materialize
from pumpledger.sources.folder import Folder
from pumpledger.sources.store import open_file_store

_MAGIC = b"TOK1"
_FRAME, _CONTENTS = "<4sIQ", "<II"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "?")])
_BLOCK_INDEX_SCHEMA = "shard int, offset long, length long, first_doc_id long, last_doc_id long, n_tokens long"
_TOKENS_PER_READ_TASK = 2**24


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 2**21,
) -> None:
    """Tokenise each ``text`` in full, append ``end_id``, and write the token ids to the new directory ``path``.

    A block is flushed at the first document boundary at or after ``block_tokens`` tokens. Null or empty text
    produces only ``end_id``. Rows are sorted by ``doc_id`` (nulls first), then by ``text``. Duplicate rows are kept
    and other columns are ignored. Task retries are idempotent: they write the same bytes to the same filename.
    """
    spark = docs.sparkSession
    if Folder(spark, path).contains("shards"):
        raise FileExistsError(f"{path} holds token files already.")
    store = open_file_store(spark, path)
    encoder = broadcast_with_code(spark, TextEncoder(tokenizer_path))

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in chunk_text_batches(batches):
            tokens = encoder.value.encode(batch["text"])
            terminated = Ragged.from_lengths(
                np.insert(tokens.values, tokens.offsets[1:], end_id), tokens.lengths + 1
            )
            yield from zip(batch["doc_id"].to_pylist(), terminated)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        offset = 0
        index_entries = []
        with store.create(_shard_name(shard_id)) as file:
            for doc_ids, tokens in _fill_blocks(
                encode_documents(batches), block_tokens
            ):
                length = file.write(pack_block(doc_ids, tokens))
                index_entries.append(
                    (
                        shard_id,
                        offset,
                        length,
                        doc_ids[0],
                        doc_ids[-1],
                        len(tokens.values),
                    )
                )
                offset += length
        if index_entries:
            columns = map(
                pa.array, zip(*index_entries), [pa.int32(), *[pa.int64()] * 5]
            )
            yield pa.record_batch(
                list(columns),
                [field.split()[0] for field in _BLOCK_INDEX_SCHEMA.split(",")],
            )

    texts_df = docs.select(col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id"
    )
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text").withColumn(
        "text", whole_text("text")
    )
    _with_start_offset(
        materialize(sorted_df.mapInArrow(write_shard, _BLOCK_INDEX_SCHEMA))
    ).write.parquet(f"{store.location}/index")


def read_token_files(
    spark: SparkSession,
    path: str,
    block_filter: Column | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per stored document, with ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids_crc32`` is the CRC-32 of its decoded token ids
    as u32. ``block_filter`` is a predicate on the index (``first_doc_id``, ``last_doc_id``, ``start``, ``n_tokens``)
    that selects the blocks to decode. A corrupt block fails the job with an error that gives its file and offset;
    the other blocks remain readable.
    """
    store = open_file_store(spark, path)
    index_df = spark.read.parquet(f"{store.location}/index").where(
        lit(True) if block_filter is None else block_filter
    )
    total_tokens = index_df.agg(F.sum("n_tokens")).first()[0] or 0
    num_partitions = max(
        total_tokens // _TOKENS_PER_READ_TASK, spark.sparkContext.defaultParallelism
    )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with store.open(filename := _shard_name(entry["shard"])) as file:
                block = file.read_at(entry["length"], min(entry["offset"], file.size()))
            try:
                doc_ids, tokens = unpack_block(block)
            except CorruptBlockError as exc:
                raise CorruptBlockError(
                    f"{filename}, block at byte {entry['offset']}: {exc}"
                ) from None
            columns = {
                "doc_id": doc_ids,
                "start": entry["start"] + tokens.offsets[:-1],
                "n_tokens": tokens.lengths,
                "ids_crc32": pa.array(map(zlib.crc32, tokens), pa.int64()),
            }
            rows = pa.record_batch(
                columns
                | (
                    {"ids": tokens.to_lists().cast(pa.list_(pa.int32()))}
                    if with_ids
                    else {}
                )
            )
            yield from (rows[chunk] for chunk in chunk_slices(4 * tokens.lengths))

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return index_df.repartition(num_partitions).mapInArrow(read_blocks, schema)


def pack_block(doc_ids: list[int | None], tokens: Ragged) -> bytes:
    """Serialise document ids and their token ids into a block."""
    doc_table = [
        (doc_id or 0, length, doc_id is not None)
        for doc_id, length in zip(doc_ids, tokens.lengths.tolist())
    ]
    body_header = struct.pack(
        _CONTENTS, len(tokens), zlib.crc32(tokens.values.astype("<u4"))
    )
    body = (
        body_header
        + np.array(doc_table, _DOCUMENT_DTYPE).tobytes()
        + range_coder.compress(tokens.values)
    )
    return struct.pack(_FRAME, _MAGIC, zlib.crc32(body), len(body)) + body


def unpack_block(block: bytes) -> tuple[pa.Array, Ragged]:
    """Deserialise a block into document ids and token ids, verifying checksums before and after decoding."""
    body = block[struct.calcsize(_FRAME) :]
    if not block.startswith(struct.pack(_FRAME, _MAGIC, zlib.crc32(body), len(body))):
        raise CorruptBlockError("the stored bytes don't match their checksum")
    num_docs, checksum = struct.unpack_from(_CONTENTS, body)
    doc_table = np.frombuffer(
        body, _DOCUMENT_DTYPE, num_docs, struct.calcsize(_CONTENTS)
    )
    tokens = range_coder.decompress(
        body[struct.calcsize(_CONTENTS) + doc_table.nbytes :]
    )
    if zlib.crc32(tokens) != checksum:
        raise CorruptBlockError("the decoded ids don't match their checksum")
    return pa.array(
        doc_table["doc_id"].copy(), mask=~doc_table["has_id"]
    ), Ragged.from_lengths(tokens, doc_table["n_tokens"])


def _shard_name(shard_id: int) -> str:
    return f"shards/part-{shard_id:07}.tok"


def _fill_blocks(
    documents: Iterable[tuple[int | None, np.ndarray]], block_tokens: int
) -> Iterator[tuple[list, Ragged]]:
    documents = iter(documents)
    while True:
        doc_ids, token_arrays, num_tokens = [], [], 0
        for doc_id, tokens in documents:
            doc_ids.append(doc_id)
            token_arrays.append(tokens)
            if (num_tokens := num_tokens + len(tokens)) >= block_tokens:
                break
        if not token_arrays:
            return
        yield doc_ids, Ragged.from_lengths(
            np.concatenate(token_arrays), list(map(len, token_arrays))
        )


def _with_start_offset(blocks: DataFrame) -> DataFrame:
    """Add each block's global token offset, using running sums across shard totals and within each shard."""
    shard_totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offsets = shard_totals.select(
        "shard",
        (F.sum("total").over(Window.orderBy("shard")) - col("total")).alias("start"),
    )
    offset_in_shard = F.sum("n_tokens").over(
        Window.partitionBy("shard").orderBy("offset")
    ) - col("n_tokens")
    return blocks.join(shard_offsets, "shard").withColumn(
        "start", col("start") + offset_in_shard
    )
