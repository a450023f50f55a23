"""Tests for WARC round trips and corrupt archive recovery. All pages and corruption are synthetic."""

import gzip
from datetime import UTC, datetime
from itertools import accumulate, pairwise

import pytest

from pumpledger.llm.warc import read_warc, scan_warc, write_warc
from pumpledger.llm.warc_records import Archive, Gap, Record, format_record, sha1_digest
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_colliding_columns
from tests.support.rows import make_df, values

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 1, 20, 12, tzinfo=UTC)
parametrize_compression = pytest.mark.parametrize("compression", [None, 4])


def make_record(
    number: int, compression: int | None, block: bytes | None = None
) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2024-01-20T12:00:00Z",
    }
    return format_record(
        fields, prose(number, 20).encode() if block is None else block, compression
    )


def salvage(data: bytes, max_record_bytes: int = 2**24) -> list[Record | Gap]:
    return list(
        Archive(
            lambda length, offset: data[offset : offset + length],
            len(data),
            max_record_bytes,
        ).salvage()
    )


def record_numbers_and_gap_reasons(entries: list) -> list[int | str]:
    """Map each record to its number and each gap to its reason."""
    return [
        (
            entry.reason
            if isinstance(entry, Gap)
            else int(entry.fields["warc-record-id"][10:-1])
        )
        for entry in entries
    ]


@parametrize_compression
def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path, compression):
    nested_record = make_record(9, None).decode()
    rows = [
        (5, "http://a.example/é", "same"),
        (2, "http://b.example/\r\nWARC-Type: x", "same"),
        (None, None, "same"),
    ]
    rows += [
        (6, "u", None),
        (7, "u", ""),
        (8, "u" * 20_000, nested_record),
        (9, "u", EDGE_CASE_TEXTS[-1]),
    ]
    rows += [(10, "u", "twice")] * 2
    output_dir = str(tmp_path / "crawl one")
    write_warc(
        with_colliding_columns(make_df(spark, PAGES_SCHEMA, rows)),
        output_dir,
        NOON,
        compression=compression,
        file_bytes=900,
    )

    records = sorted(
        scan_warc(spark, output_dir).collect(), key=lambda row: row.page_id or 0
    )
    assert [
        (row.page_id, row.refers_to, row.record_type, bytes(row.payload).decode())
        for row in records
    ] == [
        (None, None, "response", "same"),
        (2, None, "response", "same"),
        (5, 2, "revisit", ""),
        (6, None, "response", ""),
        (7, 6, "revisit", ""),
        (8, None, "response", nested_record),
        (9, None, "response", EDGE_CASE_TEXTS[-1]),
        *[(10, None, "response", "twice")] * 2,
    ]
    null_id_record, original, revisit = records[:3]
    assert (null_id_record.url, original.url) == (
        "about:blank",
        "http://b.example/%0D%0AWARC-Type:%20x",
    )
    assert (revisit.payload_bytes, f"sha1:{revisit.payload_digest}") == (
        4,
        sha1_digest(b"same"),
    )
    assert revisit.fields["warc-refers-to"] == original.fields["warc-record-id"]
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, PAGES_SCHEMA, rows), output_dir, NOON)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, "u", html)
            for page_id, html in enumerate(["abc", "abc", "abé", "abé"])
        ],
    )
    write_warc(pages_df, str(tmp_path), NOON, min_revisit_bytes=4)
    assert values(scan_warc(spark, str(tmp_path)), "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, None),
        (3, 2),
    ]


def test_gaps_in_external_archives_are_quarantined(spark, tmp_path):
    first = make_record(1, 4)
    second = make_record(2, 4)
    (tmp_path / "in/deep er").mkdir(parents=True)
    (tmp_path / "in/deep er/a b.warc.gz").write_bytes(first + second[:40] + second)
    (tmp_path / "in/plain.warc").write_bytes(make_record(3, None) + b"rubbish")
    (tmp_path / "in/empty.warc").touch()
    records_df = read_warc(spark, str(tmp_path / "in"), str(tmp_path / "gaps"))
    assert sorted(
        bytes(payload).decode() for (payload,) in values(records_df, "payload")
    ) == sorted(prose(number, 20) for number in (1, 2, 3))
    assert values(spark.read.parquet(str(tmp_path / "gaps"))) == [
        ("deep er/a b.warc.gz", len(first), len(first) + 40, "bad_gzip"),
        (
            "plain.warc",
            len(make_record(3, None)),
            len(make_record(3, None)) + 7,
            "no_record",
        ),
    ]


@parametrize_compression
def test_truncation_or_corrupt_byte_affects_only_one_record(compression):
    before, target, after = (make_record(number, compression) for number in (1, 2, 3))
    for offset in range(1, len(target)):
        for corrupted in (
            target[:offset],
            target[offset:],
            target[:offset] + bytes([target[offset] ^ 0x55]) + target[offset + 1 :],
        ):
            entries = salvage(data := before + corrupted + after)
            assert record_numbers_and_gap_reasons(entries[::2]) == [1, 3], data
            bounds = [0, *accumulate(map(len, (before, corrupted, after)))]
            assert [(entry.start, entry.end) for entry in entries] == list(
                pairwise(bounds)
            ), data
            assert (
                isinstance(entries[1], Gap) or entries[1].block == prose(2, 20).encode()
            )


def test_each_validation_failure_reports_its_gap_reason():
    valid_record = make_record(1, None, b"0123456789")
    corrupted_by_reason = {
        "no_record": b"x" * 20_000,
        "bad_header": valid_record.replace(b"WARC-Date:", b"WARC-Date"),
        "bad_length": valid_record.replace(b"Length: 10", b"Length: 9"),
        "bad_digest": valid_record.replace(b"0123456789", b"9876543210"),
        "bad_gzip": gzip.compress(valid_record)[:-8] + bytes(8),
        "too_large": make_record(1, 4, bytes(50_000)),
    }
    data = (
        b"".join(corrupted + valid_record for corrupted in corrupted_by_reason.values())
        + valid_record[:-6]
    )
    assert record_numbers_and_gap_reasons(salvage(data, 30_000)) == [
        *(item for reason in corrupted_by_reason for item in (reason, 1)),
        "truncated",
    ]


def test_reads_page_larger_than_256_mib(spark, tmp_path):
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2024-01-20T12:00:00Z",
    }
    fields |= {"Content-Type": "application/http", "Page-ID": 1}
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(
        format_record(fields, b"HTTP/1.1 200 OK\r\n\r\n" + bytes(2**28 + 1), 1)
    )
    records_df = read_warc(
        spark, str(tmp_path / "in"), str(tmp_path / "gaps"), with_content=False
    )
    assert values(records_df, "page_id", "payload_bytes") == [(1, 2**28 + 1)]
    assert values(
        scan_warc(spark, str(tmp_path / "in")).selectExpr("length(payload)")
    ) == [(2**28 + 1,)]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_oversized_records_are_validated_in_chunks(pack):
    large_record = make_record(
        1, None, bytes(2**22 - 2) + b"\r\n\r\n" + bytes(2**24) + b"end"
    )
    data = pack(
        make_record(2, None).join(
            [
                large_record,
                large_record.replace(b"end\r", b"and\r"),
                large_record[:-9],
                large_record,
            ]
        )
    )

    def read_at(length: int, offset: int) -> bytes:
        assert length < 2**23
        return data[offset : offset + length]

    entries = list(Archive(read_at, len(data), 1_000, with_content=False).salvage())
    expected = (
        [1, 2, "bad_digest", 2, "bad_length", 2, 1]
        if pack is bytes
        else [1, 2, 2, 2, 1, "bad_digest"]
    )
    assert (record_numbers_and_gap_reasons(entries), entries[0].body_bytes) == (
        expected,
        2**24 + 3,
    )


def test_recovers_records_around_corruption_within_gzip_member():
    assert record_numbers_and_gap_reasons(
        salvage(gzip.compress(make_record(1, None) + b"junk" + make_record(2, None)))
    ) == [1, 2, "no_record"]


def test_whole_file_gzip_can_exceed_max_record_bytes():
    records = [
        make_record(number, None, bytes([number]) * 90_000) for number in range(150)
    ]
    records[100] = records[100][:-9]
    assert record_numbers_and_gap_reasons(
        salvage(gzip.compress(b"".join(records)), 100_000)
    ) == [*range(100), *range(101, 150), "bad_length"]


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("appended", [[], [999]])
def test_truncated_gzip_member_yields_earlier_records_exactly_once(level, appended):
    member = gzip.compress(
        b"".join(make_record(number, None) for number in range(900)), level
    )
    entries = salvage(
        member[: len(member) // 2]
        + b"".join(make_record(number, 4) for number in appended)
    )
    recovered = record_numbers_and_gap_reasons(
        [entry for entry in entries if isinstance(entry, Record)]
    )
    assert len(recovered) > 350 and recovered == [
        *range(len(recovered) - len(appended)),
        *appended,
    ]
    assert [entry.start for entry in entries if isinstance(entry, Gap)] == [0]


def test_truncated_gzip_member_drops_unverifiable_records():
    record_without_digest = make_record(2, None).replace(b"WARC-Block-Digest", b"Other")
    truncated_member = gzip.compress(
        make_record(1, None)
        + record_without_digest
        + make_record(3, None)
        + make_record(4, None)
    )[:-4]
    assert record_numbers_and_gap_reasons(salvage(truncated_member)) == [
        1,
        3,
        "truncated",
    ]
