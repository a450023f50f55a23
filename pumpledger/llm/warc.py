"""Write web pages to WARC archives and read them back as rows, recovering valid records from corrupt files."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, struct, substring, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from pumpledger.llm.skew import broadcast_if_small, with_group_aggregates
from pumpledger.llm.texts import CHUNK_BYTES, chunk_text_batches, whole_text
from pumpledger.llm.warc_records import (
    BLANK_LINE,
    Archive,
    Gap,
    Record,
    format_record,
    sha1_digest,
)
from pumpledger.session import materialize
from pumpledger.sources.folder import Folder
from pumpledger.sources.store import open_file_store

GAP = "gap"
# A Spark row must be smaller than 2 GiB, and also needs room for the record header.
MAX_CONTENT_BYTES = 2**31 - 2**25

_MANIFEST = "_manifest/files"
_DEFAULT_URL = "about:blank"
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "record_type": pa.string(),
        "reason": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
_CONTENT_COLUMNS = ("fields", "http_head", "payload")


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compression: int | None = 4,
    file_bytes: int = 2**30,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to the new directory ``path``.

    The payload is the UTF-8 encoded HTML, or empty if ``html`` is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a ``response``, and the others
    as ``revisit`` records that refer to it and omit the payload. Pages with a null id are always responses.
    Duplicate rows are kept, a null URL defaults to ``about:blank``, and other columns are ignored.

    Each record is a gzip member at level ``compression``, or uncompressed if that is None. Files roll over once
    they reach ``file_bytes``. The manifest is committed last and lists only files from committed task attempts.
    """
    spark = pages.sparkSession
    if Folder(spark, path).contains(_MANIFEST):
        raise FileExistsError(f"{path} holds archives already.")
    store = open_file_store(spark, path)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    extension = "warc" if compression is None else "warc.gz"

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            page for batch in chunk_text_batches(batches) for page in batch.to_pylist()
        )
        records = (_format_page_record(page, warc_date, compression) for page in rows)
        for file_index, first_record in zip(count(), records):
            filename = (
                f"part-{TaskContext.get().partitionId():07}-{file_index:05}.{extension}"
            )
            with store.create(filename) as file:
                bytes_written = 0
                for record in chain([first_record], records):
                    if (
                        bytes_written := bytes_written + file.write(record)
                    ) >= file_bytes:
                        break
            yield pa.record_batch({"file": [filename], "length": [bytes_written]})

    page_id = col("page_id").cast("long")
    texts_df = pages.select(
        page_id, whole_text("url").alias("url"), whole_text("html").alias("text")
    )
    manifest_df = _with_revisit_targets(texts_df, min_revisit_bytes).mapInArrow(
        write_files, "file string, length long"
    )
    manifest_df.write.parquet(f"{store.location}/{_MANIFEST}")


def scan_warc(
    spark: SparkSession,
    path: str,
    with_content: bool = True,
    max_record_bytes: int = MAX_CONTENT_BYTES,
) -> DataFrame:
    """Return one row per valid record and per corrupt byte range in the archives under ``path``.

    Each record's gzip checksum, header syntax, length and block digest are validated. After a failure, the scan
    resumes at the next gzip member or version line that passes validation. The skipped bytes are reported as a row
    with ``record_type`` set to ``gap`` and a ``reason``. Every row has its ``file`` and the byte range ``start`` to
    ``end``. A file gzipped as a single stream can be any size. If truncated, it is reported as a gap, but records
    before the truncation point are still returned if they have a block digest.

    Large records are validated in chunks, so there is no record size limit when ``with_content`` is false. Otherwise,
    records larger than ``max_record_bytes`` (by default just under Spark's row size limit) are also reported as gaps.

    Record rows include ``url``, ``payload_bytes`` and ``payload_digest``; for a revisit, the last two describe the
    original payload. ``page_id`` and ``refers_to`` are set where :func:`write_warc` wrote them. ``fields``,
    ``http_head`` and ``payload`` are included only if ``with_content`` is true. Empty files produce no rows. Each
    file is streamed by a single task.
    """
    store = open_file_store(spark, path)
    files = _list_archives(spark, store.location)
    file_count, total_bytes = files.agg(F.count("*"), F.sum("length")).first()
    num_partitions = min(
        max((total_bytes or 0) // 2**25, spark.sparkContext.defaultParallelism),
        max(file_count, 1),
    )
    schema = pa.schema(
        field
        for field in _ENTRY_SCHEMA
        if with_content or field.name not in _CONTENT_COLUMNS
    )

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for filename in (
            filename for batch in batches for filename in batch["file"].to_pylist()
        ):
            rows, buffered_bytes = [], 0
            with store.open(filename) as file:
                for item in Archive(
                    file.read_at, file.size(), max_record_bytes, with_content
                ).salvage():
                    rows.append(
                        {"file": filename, "start": item.start, "end": item.end}
                        | _to_entry(item)
                    )
                    if (
                        buffered_bytes := buffered_bytes
                        + 512
                        + len(getattr(item, "block", b""))
                    ) >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return files.repartition(num_partitions).mapInArrow(
        scan_files, from_arrow_schema(schema)
    )


def read_warc(
    spark: SparkSession, path: str, quarantine_path: str, with_content: bool = True
) -> DataFrame:
    """Return the valid records from :func:`scan_warc` and append gaps to the Parquet table at ``quarantine_path``."""
    entries = materialize(scan_warc(spark, path, with_content))
    is_gap = col("reason").isNotNull()
    entries.where(is_gap).select("file", "start", "end", "reason").write.mode(
        "append"
    ).parquet(quarantine_path)
    return entries.where(~is_gap).drop("reason")


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the original page's id (``leader``) and URL (``leader_url``) to revisits. Groups digests, not payloads."""
    hashed_df = pages.withColumn("content", unhex(sha2("text", 256)))
    eligible_df = hashed_df.where(
        col("page_id").isNotNull() & (octet_length("text") >= min_bytes)
    )
    digests = materialize(
        eligible_df.groupBy("page_id", "content").agg(F.min("url").alias("url"))
    )
    grouped_df = with_group_aggregates(
        digests, ["content"], "page_id", first=(F.min, struct("page_id", "url"))
    )
    revisits = grouped_df.where("page_id != first.page_id").select(
        "page_id", "content", "first.*"
    )
    revisit_targets = materialize(
        revisits.toDF("page_id", "content", "leader", "leader_url")
    )
    return hashed_df.join(
        broadcast_if_small(revisit_targets, 128 + octet_length("leader_url")),
        ["page_id", "content"],
        "left",
    )


def _format_page_record(page: dict, warc_date: str, compression: int | None) -> bytes:
    payload = page["text"].encode()
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"

    def make_record_id(page_id: int | None, url: str) -> str:
        return f"<{uuid5(NAMESPACE_URL, ' '.join((url, str(page_id), warc_date, page['content'].hex()))).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"], page["url"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    if page["leader"] is None:
        return format_record(fields, http_head.encode() + payload, compression)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": make_record_id(page["leader"], page["leader_url"]),
        "WARC-Refers-To-Target-URI": _escape_url(page["leader_url"]),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": page["leader"],
    }
    return format_record(fields | revisit_fields, http_head.encode(), compression)


def _escape_url(url: str) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url) or _DEFAULT_URL
    )


def _list_archives(spark: SparkSession, location: str) -> DataFrame:
    """Return each archive's ``file`` and ``length`` from the manifest, falling back to a recursive file listing."""
    folder = Folder(spark, location)
    if folder.contains(_MANIFEST):
        return spark.read.parquet(folder.locate(_MANIFEST))
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(location).select(
        substring("path", len(location) + 2, 2**30).alias("file"), "length"
    )


def _to_entry(item: Record | Gap) -> dict:
    if isinstance(item, Gap):
        return {"record_type": GAP, "reason": item.reason}
    fields = item.fields
    http_head = None
    payload = item.block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = item.block.partition(BLANK_LINE)
    payload_bytes = len(payload)
    if item.body_bytes is not None:
        payload_bytes = (
            int(fields["content-length"]) if http_head is None else item.body_bytes
        )
    if fields["warc-type"] == "revisit":
        length_match = re.search(
            rb"(?im)^content-length: *([0-9]{1,18})\r?$", http_head or b""
        )
        payload_bytes = int(length_match[1]) if length_match else None
    return {
        "record_type": fields["warc-type"],
        "page_id": _parse_int64(fields.get("page-id", "")),
        "refers_to": _parse_int64(fields.get("refers-to-page-id", "")),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": payload_bytes,
        "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2]
        or None,
        "fields": fields,
        "http_head": http_head,
        "payload": payload,
    }


def _parse_int64(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )
