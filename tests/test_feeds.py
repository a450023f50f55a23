"""Tests for response validation, feed file storage and feed parsing. All malformed documents are synthetic."""

import json
from pathlib import Path
from pumpledger.schemas import FEED_RESPONSES
from pumpledger.sources.feeds import resolve_fetch_outcomes, flatten_feeds, parse_feeds
from pumpledger.sources.store import get_s3_options
from tests.support.rows import day, make_df, instant, values

FILES_SCHEMA = "file_path string, body string"
FEED_PATH = "Acme/2024_01_20.json"


def make_feed_file_df(spark, *entries: str):
    return make_df(
        spark,
        FILES_SCHEMA,
        [(FEED_PATH, '{"stations": [' + ",\n".join(entries) + "]}")],
    )


def make_parsed_feed_df(spark, *entries: str):
    return parse_feeds(make_feed_file_df(spark, *entries))


def collect_in_entry_order(df, *columns: str) -> list[tuple]:
    return [row[1:] for row in values(df, "entry_number", *columns)]


def test_invalid_documents_report_rejection_reason(spark):
    expected = {
        "<html>": "malformed",
        "null": "malformed",
        '[{"stations": [{}]}]': "malformed",
        '{"stations": [{}]} trailing': "malformed",
        '{"stations": [{"prices": {"E10": NaN}}]}': "malformed",
        '{"stations": [{"prices": {"E10": 0139.9}}]}': "malformed",
        '{"stations": [{"prices": {"E10": 139.}}]}': "malformed",
        '{"stations": [{"prices": {10: 139.9}}]}': "malformed",
        '{"stations": [{"address": [1,,2]}]}': "malformed",
        "{}": "no_stations",
        '{"data": {"stations": [{}]}}': "no_stations",
        '{"stations": "[{}]"}': "not_a_list",
        '{"stations": "\\n[{\\"site_id\\":\\"ghost\\"}]"}': "not_a_list",
        '{"stations": ""}': "not_a_list",
        '{"stations": [' + "[" * 126 + "]" * 126 + "]}": None,
        '{"stations": [' + "[" * 127 + "]" * 127 + "]}": "malformed",
        '{"Stations": 1, "stations": [{}]}': "not_a_list",
        '{"stations": [], "Stations": [{}]}': "empty",
        '{"stations": [], "stations": [{}]}': "empty",
        '\n{ "sTaTiOnS"\n:\t[null] }\n': None,
        '{"\\u0073tations": [{}]}': None,
    }
    feeds_df = parse_feeds(
        make_df(spark, FILES_SCHEMA, [(FEED_PATH, body) for body in expected])
    )
    assert dict(values(feeds_df, "body", "reason")) == expected


def test_invalid_path_is_rejected_regardless_of_content(spark):
    paths = [
        "/2024_01_20.json",
        "a/b/2024_01_20.json",
        "a/2024_02_30.json",
        "a/2024-01-20.json",
        f"{FEED_PATH}\n",
    ]
    feeds_df = parse_feeds(
        make_df(spark, FILES_SCHEMA, [(path, "<html>") for path in paths])
    )
    assert set(values(feeds_df, "retailer", "feed_date", "reason")) == {
        (None, None, "bad_path")
    }


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = [
        "0",
        "0.0",
        "139.90",
        "0.0004",
        "1.399E2",
        "-0",
        "12345678901234567890.5",
    ]
    entry_template = '{"site_id": N, "location": {"latitude":N}, "prices": {"E10" : N}}'
    flattened_df = flatten_feeds(
        make_parsed_feed_df(
            spark, *(entry_template.replace("N", number) for number in numbers)
        )
    )
    assert collect_in_entry_order(flattened_df, "site_id", "latitude", "price_e10") == [
        (number,) * 3 for number in numbers
    ]


def test_json_like_strings_are_preserved_verbatim(spark):
    texts = [
        '"E10": 1.50',
        '"stations": "[',
        'a,"[1]',
        "[x]",
        "{x}",
        "a,",
        ": 5",
        "back\\",
        " 😀\n",
        "x" * 200_000,
    ]
    entries = (
        json.dumps(
            {"brand": text, "address": text, "note": [text, text], "site_id": 1.5}
        )
        for text in texts
    )
    flattened_df = flatten_feeds(make_parsed_feed_df(spark, *entries))
    assert collect_in_entry_order(
        flattened_df, "station_name", "address", "site_id"
    ) == [(text, text, "1.5") for text in texts]


def test_arrays_and_objects_in_scalar_fields_are_preserved_verbatim(spark):
    texts = [
        '["Unit 1", "[rear]"]',
        '{ "postcode": 12345,\n "amount": 139.90 }',
        '[[], {"a": "}\\"]"}, 1E2]',
        "{}",
    ]
    flattened_df = flatten_feeds(
        make_parsed_feed_df(
            spark,
            *(f'{{"address": {text}, "prices": {{"B7": {text}}}}}' for text in texts),
        )
    )
    assert collect_in_entry_order(flattened_df, "address", "price_b7") == [
        (text, text) for text in texts
    ]


def test_malformed_entry_yields_row_without_affecting_others(spark):
    entries = [
        "null",
        '"{\\"site_id\\": \\"in a string\\"}"',
        '[{"site_id": "in a list"}]',
        '{"location": [1, 2], "prices": "none", "site_id": "a"}',
        '{"Site_ID": "b", "prices": {"e10": 1, "B7": null}}',
        '{"site_id": true, "prices": {"E10": "N/A", "B7": 150}}',
    ]
    flattened_df = flatten_feeds(make_parsed_feed_df(spark, *entries))
    default_row = (None, None, "0", "0")
    expected = [
        default_row,
        default_row,
        default_row,
        ("a", None, "0", "0"),
        default_row,
        ("true", None, "N/A", "150"),
    ]
    assert (
        collect_in_entry_order(
            flattened_df, "site_id", "latitude", "price_e10", "price_b7"
        )
        == expected
    )


def test_latest_successful_response_takes_precedence_over_later_failures(spark):
    responses = [
        (1, "Acme", day(1), instant(1, 10), 200, "{}"),
        (2, "Acme", day(1), instant(1, 10), 304, "[]"),
        (3, "Acme", day(1), instant(1, 9), 200, "{}"),
        (4, "Acme", day(1), instant(1, 11), 500, "{}"),
        (5, "Down", day(1), instant(1, 9), 200, "<html>"),
        (6, "Down", day(1), instant(1, 10), None, None),
        (7, "..", day(1), instant(1, 9), 200, "{}"),
        (8, "é" * 128, day(1), instant(1, 9), 200, "{}"),
    ]
    outcomes_df = resolve_fetch_outcomes(make_df(spark, FEED_RESPONSES, responses))
    expected = [("..", 1, 7, None), ("Acme", 4, 2, None), ("Down", 2, 6, "no_answer")]
    long_name_outcome = ("é" * 128, 1, 8, None)
    assert values(outcomes_df, "retailer", "attempts", "response_id", "reason") == [
        *expected,
        long_name_outcome,
    ]


def test_files_with_special_names_round_trip(spark, warehouse):
    files = {
        "A b/[1]*{x}%20.json": "é😀\r\n",
        "_hidden/.also": "x",
        "a:b/empty.json": "",
        "packed.gz": "plain",
    }
    assert values(warehouse.landing.listing()) == []
    warehouse.landing.write(make_df(spark, FILES_SCHEMA, files.items()))
    assert dict(values(warehouse.landing.read(), "file_path", "body")) == files
    assert dict(values(warehouse.landing.listing())) == {
        path: len(body.encode()) for path, body in files.items()
    }


def test_writing_existing_path_overwrites_only_that_file(spark, warehouse):
    warehouse.landing.write(
        make_df(spark, FILES_SCHEMA, [("a/1.json", "first"), ("a/2.json", "second")])
    )
    warehouse.landing.write(make_df(spark, FILES_SCHEMA, [("a/1.json", "new")]))
    paths_df = make_df(
        spark,
        "file_path string",
        [("a/1.json",), ("a/2.json",), ("a/missing.json",), ("a",)],
    )
    assert values(warehouse.landing.read(paths_df), "file_path", "body") == [
        ("a/1.json", "new"),
        ("a/2.json", "second"),
    ]


def test_unsafe_paths_round_trip_without_path_traversal(spark, warehouse):
    paths = [
        "../outside.json",
        "./2024_01_20.json",
        "/abs",
        "a//b",
        "",
        "Acme",
        FEED_PATH,
        f"{FEED_PATH}/x",
        "é" * 3_000 + "/x",
    ]
    files = {
        path: f"{index}\n"
        for index, path in enumerate([*paths, "nul\0/x", "_escaped/x", "_drafts/x"])
    }
    for _ in range(2):
        warehouse.landing.write(make_df(spark, FILES_SCHEMA, files.items()))
    assert values(warehouse.landing.read(), "file_path", "body") == sorted(
        files.items()
    )
    assert dict(values(warehouse.landing.listing())) == {
        path: len(body) for path, body in files.items()
    }
    assert not Path(warehouse.path, "outside.json").exists()


def test_s3_options_are_read_from_session_config(spark):
    # The endpoint and credentials are dummy values.
    settings = {
        "endpoint": "store.example:9000",
        "access.key": "any",
        "bucket.feeds.access.key": "own",
    }
    session = spark.newSession()
    for name, value in (
        settings | {"secret.key": "s", "connection.ssl.enabled": "false"}
    ).items():
        session.conf.set(f"fs.s3a.{name}", value)
    expected = {
        "endpoint_override": "store.example:9000",
        "access_key": "own",
        "secret_key": "s",
        "scheme": "http",
    }
    assert get_s3_options(session, "feeds") == expected
