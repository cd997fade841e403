"""Tests for file I/O, versioned tables and the shared staging directory."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.stops import Stopped, inject_crash
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
    write_rows,
)
from tillbook.jobs import JOBS
from tillbook.sources.files import write_files
from tillbook.sources.schemas import CUSTOMERS, TRANSACTIONS
from tillbook.sources.tables import (
    fingerprint,
    read_delivery,
    read_stored,
    read_table,
    store,
)
from tillbook.sources.versioned import VersionedTable
from tillbook.sources.workspace import shared_folder, stage

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def ids(df) -> list[int]:
    return sorted(value for (value,) in collect_rows(df, "id"))


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_round_trip_preserves_edge_case_strings(spark, output_dir, file_format):
    # Synthetic values that expose misconfigured CSV options.
    strings = [
        None,
        "",
        " ",
        "a\r\nb",
        "\r",
        "\n",
        '"',
        '""',
        '",',
        "\\",
        '\\"',
        "\\N",
        "#",
        "ż\t",
    ]
    df = spark.createDataFrame(
        [(value, 1, value) for value in strings], "a string, b int, c string"
    )
    assert_same_rows(collect_rows(store(df, output_dir, file_format)), collect_rows(df))


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_round_trip_preserves_extreme_dates_and_decimals(
    spark, output_dir, file_format
):
    df = spark.sql(
        "VALUES (DATE '0001-01-01', 0.000001), (DATE '1582-10-10', 0),"
        " (DATE '9999-12-31', -12345678901234567890123456789012.123456)"
    )
    assert_same_rows(collect_rows(store(df, output_dir, file_format)), collect_rows(df))


def test_overwrite_can_change_file_format(spark, output_dir):
    store(spark.range(3), output_dir)
    overwritten_df = store(spark.range(3), output_dir, "csv")
    assert {Path(path).suffix for path in overwritten_df.inputFiles()} == {".csv"}


def test_interrupted_write_preserves_existing_data_and_commit_metadata(
    spark, output_dir
):
    VersionedTable(spark, output_dir).replace(spark.range(3), {"batch": 1})
    with inject_crash(lambda _: True), pytest.raises(Stopped):
        VersionedTable(spark, output_dir).append(spark.range(3, 6), {"batch": 2})

    table = VersionedTable(spark, output_dir)
    assert (ids(table.read()), table.marks) == ([0, 1, 2], {"batch": 1})
    assert len(table.superseded_paths()) == 1


def test_task_failure_during_write_preserves_existing_table(spark, output_dir):
    store(spark.range(3), output_dir)
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        store(failing_df, output_dir)
    assert (
        ids(read_stored(spark, output_dir))
        == ids(spark.read.parquet(output_dir))
        == [0, 1, 2]
    )


def test_overwrite_archives_previous_result_outside_table_path(spark, tmp_path):
    previous_df = store(spark.range(2), f"{tmp_path}/result")
    store(previous_df.select((F.col("id") + 10).alias("id")), f"{tmp_path}/result")
    assert ids(spark.read.parquet(f"{tmp_path}/result")) == [10, 11]
    (archive_path,) = tmp_path.glob("_superseded/result/*")
    assert ids(read_stored(spark, str(archive_path))) == [0, 1]


def test_rejects_overwrite_of_externally_written_directory(spark, output_dir):
    spark.range(2).write.parquet(output_dir)
    with pytest.raises(FileExistsError):
        store(spark.range(5), output_dir)
    assert ids(spark.read.parquet(output_dir)) == [0, 1]


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, output_dir):
    table = VersionedTable(spark, output_dir)
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((F.col("id") + 10).alias("id")))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [10, 11])


def test_rejects_commit_from_stale_writer(spark, output_dir):
    writer = VersionedTable(spark, output_dir)
    stale_writer = VersionedTable(spark, output_dir)
    writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(5))


def test_append_preserves_existing_columns_and_commit_metadata(spark, output_dir):
    table = VersionedTable(spark, output_dir)
    table.append(spark.range(1).withColumn("note", F.lit("first")), {"monday": 1})
    table.append(spark.range(1, 2), {"tuesday": 2})
    assert set(collect_rows(table.read())) == {(0, "first"), (1, None)}
    assert table.marks == {"monday": 1, "tuesday": 2}


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_repeated_appends_are_compacted(spark, output_dir, monkeypatch, partition_by):
    monkeypatch.setattr("tillbook.sources.versioned._MERGE_EVERY", 3)
    table = VersionedTable(spark, output_dir, partition_by=partition_by)
    dir_counts = []
    for row_id in range(10):
        table.append(
            spark.range(row_id, row_id + 1).withColumn("month", F.lit(JANUARY))
        )
        dir_counts.append(len(table.paths))
    assert dir_counts == [1, 2, 2, 3, 4, 3, 4, 5, 2, 3]
    assert ids(table.read()) == list(range(10))
    assert any("write_id=v1-" in path for path in table.paths)


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, output_dir):
    df = spark.createDataFrame(
        [(JANUARY, 1), (FEBRUARY, 2), (None, 3)], "month date, id int"
    )
    table = VersionedTable(spark, output_dir, partition_by="month")
    table.replace(df)
    january_files = table.read_partitions([JANUARY]).inputFiles()

    table.replace_partitions(
        [FEBRUARY, None], spark.createDataFrame([(None, 4)], df.schema)
    )
    assert set(collect_rows(VersionedTable(spark, output_dir).read())) == {
        (JANUARY, 1),
        (None, 4),
    }
    assert table.read_partitions([JANUARY]).inputFiles() == january_files


def test_reading_missing_table_raises(spark, output_dir):
    with pytest.raises(FileNotFoundError, match="No table"):
        VersionedTable(spark, output_dir).read()


def test_read_table_applies_declared_schema(spark, sample_bank):
    assert read_table(spark, sample_bank, TRANSACTIONS).schema == TRANSACTIONS.schema


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_rejects_raw_input_with_missing_columns(
    spark, sample_bank, output_dir, file_format
):
    incomplete_df = read_delivery(spark, sample_bank, CUSTOMERS).drop("city", "status")
    write_files(incomplete_df, f"{output_dir}/raw_customers.{file_format}", file_format)
    with pytest.raises(ValueError, match="raw_customers lacks .*: city, status"):
        read_delivery(spark, output_dir, CUSTOMERS)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_jobs_accept_csv_and_json_inputs(spark, awkward_bank, output_dir, file_format):
    for name in ("fact_transactions", "raw_transactions", "transaction_feed"):
        df = spark.read.parquet(f"{awkward_bank}/{name}.parquet")
        write_files(df, f"{output_dir}/{name}.{file_format}", file_format)
    for job in ("clean_transactions", "conform_transactions", "stream_fraud_rate"):
        assert_matches_definition(JOBS[job](spark, output_dir), job, awkward_bank)


def test_missing_input_error_includes_table_name(spark, output_dir):
    with pytest.raises(FileNotFoundError, match="no dim_customers"):
        read_table(spark, output_dir, CUSTOMERS)


def test_fingerprint_changes_only_when_its_inputs_change(spark, bank_of):
    data_dir = bank_of()
    before = fingerprint(spark, data_dir, ["raw_loans"])
    write_rows(Path(data_dir, "raw_accounts.parquet"), "raw_accounts", [{"line_no": 1}])
    assert fingerprint(spark, data_dir, ["raw_loans"]) == before
    write_rows(Path(data_dir, "raw_loans.parquet"), "raw_loans", [{"line_no": 1}])
    assert fingerprint(spark, data_dir, ["raw_loans"]) != before


def test_stage_writes_to_shared_directory(spark):
    assert all(
        shared_folder(spark) in path for path in stage(spark.range(3)).inputFiles()
    )


def mock_session_without_dir(master: str) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_local_session_creates_checkpoint_dir_when_unset():
    session = mock_session_without_dir("local[2]")
    checkpoint_dir = shared_folder(session)
    assert Path(checkpoint_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(mock_session_without_dir(master))
