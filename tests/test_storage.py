"""Tests for table storage: atomic writes, partitions, incremental reads, and the raw table in Parquet and over JDBC."""

from pathlib import Path
from uuid import uuid4

import pytest
from pyarrow import parquet
from pyspark.sql.functions import col, raise_error

from pumpledger import session
from pumpledger.schemas import DAY, INT, RAW, schema
from pumpledger.sources.table import (
    BatchId,
    Table,
    partition_by_day,
    partitions_named,
    partitions_since,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import day, make_df, instant, make_raw_row, values

TABLE_SCHEMA = schema(day=DAY, value=INT)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda name="table": Table(
        spark, str(tmp_path / name), TABLE_SCHEMA, partition_by_day(col("day"))
    )


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory that creates one row per value, dated day(value // 10)."""
    return lambda *numbers: make_df(
        spark, TABLE_SCHEMA, [(day(number // 10), number) for number in numbers]
    )


def collect_values(df) -> list[int]:
    return [value for (value,) in values(df, "value")]


def test_failed_write_leaves_table_unchanged(open_table, rows):
    table = open_table()
    assert not table.exists() and collect_values(table.read()) == []
    table.append(rows(10, 20))
    with pytest.raises(Exception, match="broken off"):
        table.replace(
            table.read().withColumn("value", raise_error("broken off").cast("int"))
        )
    assert collect_values(open_table().read()) == [10, 20]


def test_reads_are_snapshot_isolated(open_table, rows):
    table = open_table()
    table.append(rows(10))
    snapshot_df = table.read()
    open_table().replace(snapshot_df.withColumn("value", col("value") + 1))
    assert (
        collect_values(snapshot_df),
        collect_values(table.read()),
        collect_values(table.read(version=1)),
    ) == ([10], [11], [10])


def test_append_is_idempotent_per_batch_id(open_table, rows):
    for batch_number in (0, 0, 1, 0, 1):
        open_table().append(rows(10 + batch_number), BatchId("loader", batch_number))
    open_table().append(rows(20), BatchId("another loader", 0))
    assert collect_values(open_table().read()) == [10, 11, 20]


def test_version_files_stay_small_and_track_all_batch_ids(
    tmp_path, open_table, rows, monkeypatch
):
    table, df = open_table(), rows(10)
    monkeypatch.setattr(table, "_write", lambda _: {str(day(1)): f"data/{uuid4().hex}"})
    for run in range(200):
        table.append(df, BatchId(f"run {run}"))
    assert (
        max(
            file.stat().st_size for file in (tmp_path / "table/versions").glob("*.json")
        )
        < 300
    )
    assert [open_table().has(BatchId(f"run {run}")) for run in (0, 198, 199, 200)] == [
        True,
        True,
        True,
        False,
    ]
    assert len(open_table().locations()) == 200


def test_partition_overwrite_preserves_files_in_other_partitions(open_table, rows):
    table = open_table()
    table.append(rows(10, 20, 30))
    untouched_files = table.read(partitions_named([day(1)])).inputFiles()
    table.replace(rows(21), partitions_since(day(2)))
    assert collect_values(table.read()) == [10, 21]
    assert set(untouched_files) < set(table.read().inputFiles())
    assert [Path(folder).name for folder in table.retired_folders()] == [
        f"part={day(2)}",
        f"part={day(3)}",
    ]


def test_incremental_read_returns_each_appended_row_once(open_table, rows):
    source = open_table()
    target = open_table("follower")
    source.append(rows(10, 20))
    changes = source.unseen_by(target)
    target.append(changes.rows, changes.batch)
    assert not source.unseen_by(target).partitions

    source.append(rows(11))
    source.consolidate(max_folders=1)
    source.append(rows(30))
    changes = source.unseen_by(target)
    assert (collect_values(changes.rows), changes.partitions) == (
        [11, 30],
        {str(day(1)), str(day(3))},
    )
    assert (
        collect_values(source.read(version=changes.seen_version))
        == collect_values(target.read())
        == [10, 20]
    )
    assert (collect_values(source.read()), len(source.read().inputFiles())) == (
        [10, 11, 20, 30],
        3,
    )


def test_external_data_is_read_in_place_and_never_modified(
    spark, tmp_path, open_table, rows
):
    external_path = str(tmp_path / "outside")
    rows(10, 20).write.parquet(external_path)
    table = open_table()
    table.create(adopt=external_path)
    table.replace(
        table.read(partitions_since(day(2))).where("value < 20"),
        partitions_since(day(2)),
    )
    table.create()
    assert (
        collect_values(table.read()),
        collect_values(spark.read.parquet(external_path)),
    ) == ([10], [10, 20])
    assert list(table.retired_folders()) == []


def test_raw_append_fills_missing_columns_and_load_timestamp(spark, warehouse):
    partial_df = make_df(
        spark, "extracted_date string, brand string, site_id int", [("None", "Acme", 7)]
    )
    warehouse.raw.append(partial_df, loaded_at=instant(3))
    expected = {
        "brand": "Acme",
        "site_id": "7",
        "extracted_date": "None",
        "processed_at": instant(3),
    }
    assert_same_rows(warehouse.raw.read(), make_df(spark, RAW, [expected]))


def test_raw_read_for_day_prunes_other_partitions(spark, warehouse):
    warehouse.raw.append(
        make_df(
            spark,
            RAW,
            [
                make_raw_row("a", 1),
                make_raw_row("b", 2),
                make_raw_row("c", 2, brand=""),
            ],
        )
    )
    assert values(warehouse.raw.for_day(day(2)), "site_id") == [("b",), ("c",)]
    input_files = warehouse.raw.for_day(day(2)).inputFiles()
    assert {Path(file).parent.name for file in input_files} == {
        f"part={day(2)}@{day(2)}"
    }
    assert values(warehouse.raw.for_retailer(""), "site_id") == [("c",)]


def test_raw_files_support_data_skipping_by_timestamp_and_retailer(spark, warehouse):
    original_timestamp_type = spark.conf.get("spark.sql.parquet.outputTimestampType")
    warehouse.raw.append(
        make_df(
            spark,
            RAW,
            [make_raw_row(str(site), 1, brand=f"R{site % 7}") for site in range(99)],
        )
    )
    (file,) = Path(warehouse.path, "raw").rglob("*.parquet")
    assert parquet.read_metadata(file).row_group(0).column(
        RAW.names.index("processed_at")
    ).statistics.max == instant(1)
    brands = parquet.ParquetFile(file).read(["brand"])["brand"].to_pylist()
    assert brands == sorted(brands)
    assert (
        "EqualTo(brand,R3)"
        in warehouse.raw.for_retailer("R3")._jdf.queryExecution().toString()
    )
    assert (
        spark.conf.get("spark.sql.parquet.outputTimestampType")
        == original_timestamp_type
        == "INT96"
    )


def test_bulk_append_shuffles_only_fragmented_partitions(spark, warehouse, tmp_path):
    for brand in ("Acme", "Other"):
        raw_rows = [
            make_raw_row(str(site), 1, brand=brand) for site in range(6_000)
        ] + [make_raw_row(None, 2, brand=brand)] * 2
        make_df(spark, RAW, raw_rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "loads")
        )
    source_df = spark.read.parquet(str(tmp_path / "loads"))
    warehouse.raw.append(source_df, bulk=True)
    assert_same_rows(warehouse.raw.read(), source_df)
    assert [
        len(warehouse.raw.for_day(day(day_number)).inputFiles())
        for day_number in (1, 2)
    ] == [2, 1]
    assert spark.conf.get("spark.sql.files.minPartitionNum") is None


def test_materialize_writes_to_shared_folder(spark, rows):
    shared_folder = spark.conf.get(session.SHARED_FOLDER_SETTING)
    assert all(
        shared_folder in file for file in session.materialize(rows(10)).inputFiles()
    )


def test_intermediate_result_folder_is_deleted_on_context_exit(rows):
    with session.stored(rows(10)) as materialized_df:
        folder = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
        assert collect_values(materialized_df) == [10] and folder.exists()
    assert not folder.exists() and folder.parent.exists()
