"""WARC (ISO 28500) record serialization and recovery of valid records from corrupt files."""

import base64
import gzip
import hashlib
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_START_BYTES = len(b"WARC/1.1\r\n")
_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII)
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_MAX_HEADER_BYTES = 2**22
_WINDOW_BYTES, _STEP_BYTES = 2**22, 2**13
# Larger blocks are validated in chunks so that a corrupt Content-Length can't exhaust memory.
_MAX_BUFFER_BYTES = 2**28


class Record(NamedTuple):
    """A valid record with lowercase field names. ``start`` and ``end`` delimit the record or its gzip member.

    If ``block`` holds only the prefix of a large block, ``body_bytes`` is the byte count after the first blank line.
    """

    start: int
    end: int
    fields: dict[str, str]
    block: bytes
    body_bytes: int | None = None


class Gap(NamedTuple):
    """An unparseable byte range ``[start, end)`` and its first validation error."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when validation fails. Any valid records before offset ``searched_to`` have already been yielded."""

    def __init__(self, reason: str, searched_to: int = 0):
        super().__init__(reason)
        self.searched_to = searched_to


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest formatted as a WARC header value."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(
    fields: Mapping[str, object], block: bytes, compression_level: int | None
) -> bytes:
    """Serialize a record, adding its length and block digest. Gzip it unless ``compression_level`` is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = header.encode() + BLANK_LINE + block + BLANK_LINE
    return (
        record
        if compression_level is None
        else gzip.compress(record, compression_level, mtime=0)
    )


class Archive:
    """Buffered reader for a plain or gzipped WARC file of ``size`` bytes, accessed via ``read_at(length, offset)``.

    Blocks over ``max_record_bytes`` are rejected unless ``with_content`` is false, in which case they are
    validated in chunks and their records are still yielded.
    """

    def __init__(
        self,
        read_at: Callable[[int, int], bytes],
        size: int,
        max_record_bytes: int,
        with_content: bool = True,
    ):
        self._read_at = read_at
        self._size = size
        self._max_record_bytes = max_record_bytes
        self._held_bytes = min(max_record_bytes, _MAX_BUFFER_BYTES)
        self._with_content = with_content
        self._window, self._window_start = b"", 0

    def salvage(self) -> Iterator[Record | Gap]:
        """Yield all valid records and the gaps between them in order, covering the whole file."""
        position, gap = 0, None
        while position < self._size:
            is_gzip = self._read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            try:
                for entry in (
                    self._member(position) if is_gzip else [self._plain(position)]
                ):
                    if gap:
                        yield gap._replace(end=entry.start)
                    yield entry
                    gap = None
                position = entry.end
            except _CorruptRecordError as error:
                gap = gap or Gap(position, self._size, str(error))
                position = self._next_start(max(position + 1, error.searched_to))
        if gap:
            yield gap

    def _read(self, start: int, length: int) -> bytes:
        length = min(length, self._size - start)
        if length <= 0:
            return b""
        if (
            not self._window_start
            <= start
            <= self._window_start + len(self._window) - length
        ):
            self._window_start = start
            self._window = self._read_at(
                min(max(length, _WINDOW_BYTES), self._size - start), start
            )
        return self._window[
            start - self._window_start : start - self._window_start + length
        ]

    def _next_start(self, position: int) -> int:
        """Return the offset of the next candidate gzip member or version line, or the file size if there is none."""
        for start in range(position, self._size, _STEP_BYTES):
            if match := _RECORD_START.search(
                self._read(start, _STEP_BYTES + _START_BYTES)
            ):
                return start + match.start()
        return self._size

    def _member(self, start: int) -> Iterator[Record | Gap]:
        """Yield the valid records in a gzip member of any size, plus a gap spanning it if any content is corrupt.

        If decompression fails, a record is yielded only if it has a verified digest and is followed by another record.
        """
        member, end, gzip_error = self._open_member(start)
        position, last_yielded_end, reason = 0, 0, None
        while position < member._size:
            try:
                record = member._plain(position)
            except _CorruptRecordError as error:
                position, reason = member._next_start(position + 1), reason or str(
                    error
                )
                continue
            position = record.end
            if (
                not gzip_error
                or _parse_block_digest(record.fields)
                and _VERSION_LINE.match(member._read(position, _START_BYTES))
            ):
                yield record._replace(start=start, end=end)
                last_yielded_end = position
        if gzip_error:
            raise _CorruptRecordError(
                gzip_error,
                max(
                    (offset for _, offset in self._inflate(start, last_yielded_end)),
                    default=0,
                ),
            )
        if reason or not last_yielded_end:
            yield Gap(start, end, reason or "no_record")

    def _open_member(self, start: int) -> tuple["Archive", int, str | None]:
        """Return a reader for a member's decompressible content, the file offset reached and any error reason."""
        prefix, size, end, gzip_error = bytearray(), 0, start, None
        try:
            for chunk, end in self._inflate(start):
                if (size := size + len(chunk)) <= _WINDOW_BYTES:
                    prefix += chunk
        except _CorruptRecordError as error:
            gzip_error = str(error)

        def iter_chunks() -> Iterator[bytes]:
            return (
                iter([prefix])
                if len(prefix) == size
                else (chunk for chunk, _ in self._inflate(start))
            )

        stream = _Stream(iter_chunks, self._held_bytes + _MAX_HEADER_BYTES)
        return (
            Archive(stream.read_at, size, self._max_record_bytes, self._with_content),
            end,
            gzip_error,
        )

    def _inflate(
        self, start: int, max_bytes: int = sys.maxsize
    ) -> Iterator[tuple[bytes, int]]:
        """Decompress up to ``max_bytes`` of a gzip member, yielding each chunk with the file offset reached."""
        decompressor = zlib.decompressobj(wbits=31)
        end = start
        while max_bytes and not decompressor.eof:
            if not (compressed := self._read(end, _STEP_BYTES)):
                raise _CorruptRecordError("truncated")
            try:
                chunk = decompressor.decompress(compressed, max_bytes)
            except zlib.error:
                raise _CorruptRecordError("bad_gzip") from None
            end += len(compressed) - len(
                decompressor.unused_data or decompressor.unconsumed_tail
            )
            max_bytes -= len(chunk)
            yield chunk, end

    def _plain(self, start: int) -> Record:
        fields, block_start = self._header(start)
        length = int(fields["content-length"])
        block_end = block_start + length
        end = block_end + len(BLANK_LINE)
        if end > self._size:
            raise _CorruptRecordError("truncated")
        if self._with_content and length > self._max_record_bytes:
            raise _CorruptRecordError("too_large")
        fits_in_buffer = length <= self._held_bytes
        block = self._read(
            block_start, length if fits_in_buffer else min(length, _MAX_HEADER_BYTES)
        )
        chunks = [block] if fits_in_buffer else self._pieces(block_start, block_end)
        digest_ok = not (digest := _parse_block_digest(fields)) or _matches_digest(
            chunks, *digest
        )
        if self._read(block_end, len(BLANK_LINE)) != BLANK_LINE:
            raise _CorruptRecordError("bad_length")
        if not digest_ok:
            raise _CorruptRecordError("bad_digest")
        if fits_in_buffer or self._with_content:
            return Record(
                start,
                end,
                fields,
                block if fits_in_buffer else self._read(block_start, length),
            )
        return Record(
            start, end, fields, block, self._body_bytes(block, block_start, block_end)
        )

    def _pieces(self, start: int, end: int, overlap: int = 0) -> Iterator[bytes]:
        return (
            self._read(pos, min(_WINDOW_BYTES + overlap, end - pos))
            for pos in range(start, end, _WINDOW_BYTES)
        )

    def _body_bytes(self, prefix: bytes, start: int, end: int) -> int:
        """Return the number of bytes after the block's first blank line."""
        chunks = (
            [prefix]
            if BLANK_LINE in prefix
            else self._pieces(start, end, len(BLANK_LINE))
        )
        for chunk_index, chunk in enumerate(chunks):
            if (separator_offset := chunk.find(BLANK_LINE)) >= 0:
                return end - (
                    start
                    + chunk_index * _WINDOW_BYTES
                    + separator_offset
                    + len(BLANK_LINE)
                )
        return 0

    def _header(self, start: int) -> tuple[dict[str, str], int]:
        """Parse a record header and return its fields and the block's start offset."""
        if not _VERSION_LINE.match(head := self._read(start, _STEP_BYTES)):
            raise _CorruptRecordError("no_record")
        if BLANK_LINE not in head:
            head = self._read(start, _MAX_HEADER_BYTES)
        if (length := head.find(BLANK_LINE)) < 0:
            raise _CorruptRecordError(
                "truncated" if len(head) < _MAX_HEADER_BYTES else "bad_header"
            )

        fields: dict[str, str] = {}
        for line in re.sub(
            r"\r\n[ \t]+", " ", head[_START_BYTES:length].decode(errors="replace")
        ).split("\r\n"):
            # A truncated header runs into the next record's header, producing duplicate mandatory fields.
            if (
                not (field := _FIELD.fullmatch(line))
                or (name := field[1].lower()) in fields.keys() & _MANDATORY_FIELDS
            ):
                raise _CorruptRecordError("bad_header")
            fields[name] = (
                f"{fields[name]}, {field[2].strip()}"
                if name in fields
                else field[2].strip()
            )
        if not _MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
            "[0-9]{1,18}", fields["content-length"]
        ):
            raise _CorruptRecordError("bad_header")
        return fields, start + length + len(BLANK_LINE)


class _Stream:
    """Random access over a chunked byte stream. Seeking back more than ``lookback_bytes`` restarts the stream."""

    def __init__(self, open_chunks: Callable[[], Iterator[bytes]], lookback_bytes: int):
        self._open_pieces = open_chunks
        self._memory = lookback_bytes
        self._rewind()

    def _rewind(self) -> None:
        self._pieces, self._held, self._start = self._open_pieces(), bytearray(), 0

    def read_at(self, length: int, offset: int) -> bytes:
        if offset < self._start:
            self._rewind()
        while self._start + len(self._held) < offset + length:
            self._held += next(self._pieces)
            bytes_to_evict = min(
                max(offset - self._memory - self._start, 0), len(self._held)
            )
            del self._held[:bytes_to_evict]
            self._start += bytes_to_evict
        return bytes(self._held[offset - self._start : offset - self._start + length])


def _parse_block_digest(fields: Mapping[str, str]) -> tuple[str, str] | None:
    """Return the block digest as (algorithm, value), or None if it is missing or the algorithm is unsupported."""
    algorithm, _, value = fields.get("warc-block-digest", "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    return (
        (algorithm, value) if algorithm in ("md5", "sha1", "sha256", "sha512") else None
    )


def _matches_digest(chunks: Iterable[bytes], algorithm: str, expected: str) -> bool:
    hasher = hashlib.new(algorithm)
    for chunk in chunks:
        hasher.update(chunk)
    digest = hasher.digest()
    encoders = (base64.b32encode, base64.b16encode, base64.b64encode)
    return any(
        expected.rstrip("=") == encode(digest).decode().lower().rstrip("=")
        for encode in encoders
    )
