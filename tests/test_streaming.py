"""Tests for streaming queries with out-of-order input and failures partway through a micro-batch."""

from random import Random
from uuid import uuid4

import pytest
from pyarrow import parquet

from pumpledger.schemas import FEED_PUSHES, RAW, STATIONS
from pumpledger.streaming import feeds, live, marts, pushes
from tests.support import awkward
from tests.support.compare import assert_same_rows, run_specification
from tests.support.faults import stopping_at
from tests.support.rows import (
    make_arrow_table,
    make_feed_document,
    make_df,
    instant,
    make_raw_row,
    values,
)


class StreamInputFolder:
    """A Parquet streaming source that records the rows a test writes to it."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.stream = spark.readStream.schema(schema).parquet(str(folder))
        self._folder = folder
        self._schema = schema
        self._rows = []

    def deliver(self, rows) -> None:
        self._rows += rows
        parquet.write_table(
            make_arrow_table(self._schema, rows),
            self._folder / f"{uuid4().hex}.parquet",
        )

    def so_far(self):
        return make_arrow_table(self._schema, self._rows)


def split_into_random_batches(rows: list, num_batches: int) -> list[list]:
    shuffled = Random(num_batches).sample(rows, len(rows))
    return [shuffled[start::num_batches] for start in range(num_batches)]


def make_push(push_id: int, day_number: int, hours: float, price: float) -> tuple:
    return (
        push_id,
        "Acme",
        instant(60),
        make_feed_document({"a": price}, instant(day_number, hours)),
    )


@pytest.mark.parametrize(
    ("start", "table", "model"),
    [
        (marts.start_stations, "stations", "station_dimension"),
        (marts.start_ledger, "ledger", "price_periods"),
        (marts.start_averages, "daily_averages", "daily_brand_averages"),
    ],
)
def test_streaming_mart_matches_full_rebuild_after_each_batch(
    spark, tmp_path, warehouse, start, table, model
):
    source = StreamInputFolder(spark, tmp_path / "inbox", RAW)
    for rows in split_into_random_batches(awkward.generate_raw_rows(Random(2)), 2):
        source.deliver(rows)
        with stopping_at(table):
            start(warehouse, source.stream).awaitTermination()
        start(warehouse, source.stream).awaitTermination()
        assert_same_rows(
            getattr(warehouse, table).read(),
            run_specification(model, raw_prices=source.so_far()),
        )


def test_live_tables_match_specification_despite_out_of_order_input_and_failures(
    spark, tmp_path, warehouse
):
    data = awkward.tables(seed=3)
    source = StreamInputFolder(spark, tmp_path / "inbox", FEED_PUSHES)
    live_tables = {
        "stream_live_prices": live.PriceBoard(warehouse),
        "stream_hourly_prices": live.HourlyPrices(warehouse),
        "stream_price_jumps": live.PriceJumps(warehouse),
        "stream_repricing_waves": live.RepricingWaves(warehouse),
        "stream_undercut_alerts": live.UndercutAlerts(
            warehouse, make_df(spark, STATIONS, data["stored_stations"])
        ),
    }
    for rows, failure_point in zip(
        split_into_random_batches(data["feed_pushes"], 3),
        ("price_updates", "price_jumps", "rejected_pushes"),
    ):
        source.deliver(rows)
        with stopping_at(failure_point):
            pushes.start_update_stream(
                warehouse, source.stream, live_tables.values()
            ).awaitTermination()
        pushes.start_update_stream(
            warehouse, source.stream, live_tables.values()
        ).awaitTermination()

    inputs = {
        "feed_pushes": source.so_far(),
        "stored_stations": make_arrow_table(STATIONS, data["stored_stations"]),
    }
    updates_df = warehouse.price_updates.read()
    assert_same_rows(updates_df, run_specification("stream_price_updates", **inputs))
    for model, live_table in live_tables.items():
        assert_same_rows(live_table.table.read(), run_specification(model, **inputs))
    expected_late_df = updates_df.where("received_at > changed_at + INTERVAL 24 HOURS")
    assert_same_rows(live_tables["stream_hourly_prices"].late.read(), expected_late_df)
    rejected_ids = values(warehouse.rejected_pushes.read(), "push_id")
    assert len(set(rejected_ids)) == len(rejected_ids) > 0


def test_late_update_retracts_alert_and_merges_repricing_waves(
    spark, tmp_path, warehouse
):
    source = StreamInputFolder(spark, tmp_path / "inbox", FEED_PUSHES)
    jumps = live.PriceJumps(warehouse)
    waves = live.RepricingWaves(warehouse)

    def process_batch(*messages: tuple) -> tuple[list, list]:
        source.deliver(messages)
        pushes.start_update_stream(
            warehouse, source.stream, [jumps, waves]
        ).awaitTermination()
        return values(jumps.table.read(), "push_id", "change_pence"), values(
            waves.table.read(), "update_count"
        )

    assert process_batch(make_push(1, 1, 23.5, 140), make_push(2, 2, 0.5, 146)) == (
        [(2, 6)],
        [(1,), (1,)],
    )
    assert process_batch(make_push(3, 2, 0, 143), make_push(1, 1, 23.5, 140)) == (
        [],
        [(3,)],
    )
    assert process_batch(make_push(4, 50, 9, 141)) == ([(4, -5)], [(1,), (3,)])


def test_late_update_extends_multi_day_wave_without_rewriting_later_partitions(
    spark, tmp_path, warehouse
):
    source = StreamInputFolder(spark, tmp_path / "inbox", FEED_PUSHES)
    waves = live.RepricingWaves(warehouse)
    two_long_waves = [
        make_push(step, 1, step / 2, 140) for step in (*range(200), *range(202, 400))
    ]
    file_snapshots = []
    for messages in (
        [*two_long_waves, make_push(500, 30, 9, 140)],
        [make_push(501, 1, -0.5, 140)],
    ):
        source.deliver(messages)
        pushes.start_update_stream(warehouse, source.stream, [waves]).awaitTermination()
        file_snapshots.append(set(waves.table.read().inputFiles()))
    assert [
        count for _, count in values(waves.table.read(), "wave_start", "update_count")
    ] == [201, 198, 1]
    assert len(file_snapshots[0] & file_snapshots[1]) == 2


def test_live_table_added_later_backfills_missed_updates(spark, tmp_path, warehouse):
    source = StreamInputFolder(spark, tmp_path / "inbox", FEED_PUSHES)
    latest_prices = live.PriceBoard(warehouse)
    for day_number, live_tables in (
        (9, []),
        (1, [latest_prices]),
        (2, []),
        (3, [latest_prices]),
    ):
        source.deliver([make_push(day_number, day_number, 9, 140 + day_number)])
        pushes.start_update_stream(
            warehouse, source.stream, live_tables
        ).awaitTermination()
    assert values(latest_prices.table.read(), "price", "update_count") == [(149, 4)]


def test_late_update_preserves_files_for_other_sites_and_days(
    spark, tmp_path, warehouse
):
    source = StreamInputFolder(spark, tmp_path / "inbox", FEED_PUSHES)
    live_tables = [live.PriceBoard(warehouse), live.PriceJumps(warehouse)]
    prices_by_day = {
        day_number: dict.fromkeys("abcdefghijklmnop", 130 + 10 * day_number)
        for day_number in range(1, 6)
    }
    initial_pushes = [
        (
            day_number,
            "Acme",
            instant(day_number),
            make_feed_document(prices_by_day[day_number], instant(day_number)),
        )
        for day_number in prices_by_day
    ]
    file_snapshots = []
    for messages in (initial_pushes, [make_push(9, 2, 8, 149)]):
        source.deliver(messages)
        pushes.start_update_stream(
            warehouse, source.stream, live_tables
        ).awaitTermination()
        file_snapshots.append(
            [set(live_table.table.read().inputFiles()) for live_table in live_tables]
        )
    assert [
        (len(before) > 3, len(before - after)) for before, after in zip(*file_snapshots)
    ] == [(True, 1), (True, 1)]


def test_station_upsert_rewrites_only_affected_bucket(spark, tmp_path, warehouse):
    source = StreamInputFolder(spark, tmp_path / "inbox", RAW)
    file_snapshots = []
    for rows in (
        [make_raw_row(str(site), 1) for site in range(60)],
        [make_raw_row("7", 2)],
    ):
        source.deliver(rows)
        marts.start_stations(warehouse, source.stream).awaitTermination()
        file_snapshots.append(set(warehouse.stations.read().inputFiles()))
    assert (len(file_snapshots[0]), len(file_snapshots[0] & file_snapshots[1])) == (
        8,
        7,
    )


def test_each_landed_file_is_loaded_or_quarantined_once(spark, warehouse):
    file_batches = [
        [
            ("A b [1]/2024_01_20.json", make_feed_document({"a": 140})),
            ("Acme/2024_01_20.json", "{}"),
        ],
        [
            ("_a=b/2020_01_01.json", make_feed_document({"b": 140})),
            ("Acme/2024_01_21.json", ""),
            ("Acme/20T09:00.json", "x"),
        ],
    ]
    for files in file_batches:
        warehouse.landing.write(make_df(spark, "file_path string, body string", files))
        with stopping_at("raw"):
            feeds.start_feed_ingestion(warehouse).awaitTermination()
        feeds.start_feed_ingestion(warehouse).awaitTermination()
    feeds.start_feed_ingestion(warehouse).awaitTermination()

    assert values(warehouse.raw.read(), "brand", "site_id") == [
        ("A b [1]", "a"),
        ("_a=b", "b"),
    ]
    assert values(warehouse.rejected_feeds.read(), "reason") == [
        ("bad_path",),
        ("malformed",),
        ("no_stations",),
    ]


def test_backlog_is_fully_ingested_in_size_limited_batches(spark, warehouse):
    files = [
        (f"R{i}/2024_01_20.json", make_feed_document({"a": 140})) for i in range(12)
    ]
    warehouse.landing.write(make_df(spark, "file_path string, body string", files))
    feeds.start_feed_ingestion(
        warehouse, max_bytes=4 * len(files[0][1])
    ).awaitTermination()
    loaded_rows = values(warehouse.raw.read(), "brand", "processed_at")
    assert (
        len(dict(loaded_rows)),
        len(loaded_rows),
        len(set(dict(loaded_rows).values())),
    ) == (12, 12, 3)
