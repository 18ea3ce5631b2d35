"""Tests for table storage and the cluster's shared scratch directory."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from obscube import cluster
from obscube.cluster import (
    materialized,
    materialize_and_cleanup,
    new_scratch_path,
    get_checkpoint_dir,
)
from obscube.sources import files, tables
from obscube.sources.tables import BY_DAY, Table
from tests.builders import day, make_df, collect_column, collect_tuples

ROW_SCHEMA = "id long, time timestamp_ntz, v double"


@pytest.fixture(params=[None, BY_DAY], ids=["whole", "by day"])
def table(request, spark, tmp_path):
    df = make_df(
        spark,
        ROW_SCHEMA,
        [(1, day(0), 1.0), (2, day(1), 2.0), (2, day(2), 2.0), (3, day(3), 3.0)],
    )
    return Table(spark, str(tmp_path / "table"), request.param).write(df)


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="lost executor"):
        table.write(
            table.read().selectExpr(
                "id", "time", "if(id = 3, raise_error('lost executor'), v) as v"
            )
        )
    table.write_files(make_df(spark, ROW_SCHEMA, [(9, day(0), 9.0)]))
    assert collect_column(table.read(), "id") == [1, 2, 2, 3]


def test_overwriting_table_from_itself_removes_stale_and_uncommitted_rows(spark, table):
    table.write_files(make_df(spark, ROW_SCHEMA, [(9, day(0), 9.0)]))
    table.write(table.read().where("id = 1"))
    assert (
        collect_column(table.read(), "id")
        == collect_column(spark.read.parquet(table.path), "id")
        == [1]
    )
    assert sorted(
        path.name.partition("=")[0] for path in Path(table.path).iterdir()
    ) == ["_records", "table_version"]


def test_files_from_previous_process_are_archived_not_deleted(
    spark, table, monkeypatch
):
    table.write_files(make_df(spark, ROW_SCHEMA, [(9, day(0), 9.0)]))
    Path(table.path, "_notes.txt").write_text("the owner's")
    existing_files = {file.name for file in Path(table.path).rglob("*.parquet")} | {
        "_notes.txt",
        "1.json",
    }
    monkeypatch.setattr(tables, "_made_here", set())
    for value in (7.0, 8.0):
        updates_df = make_df(spark, ROW_SCHEMA, [(1, day(0), value)])
        table.replace_rows(updates_df.drop("v"), updates_df)
    assert (
        collect_column(table.read(), "v")
        == collect_column(spark.read.parquet(table.path), "v")
        == [2, 2, 3, 8]
    )
    table.write(table.read().limit(1))
    assert spark.read.parquet(table.path).count() == 1
    assert existing_files <= {file.name for file in Path(table.path).rglob("*")}


def test_replace_rows_deletes_moves_and_inserts(spark, table):
    folders_before = table.folders()
    updates_df = make_df(spark, ROW_SCHEMA, [(2, day(5), 7.0), (4, day(2), 8.0)])
    table.replace_rows(
        table.read().where("id > 1").select("id", "time").union(updates_df.drop("v")),
        updates_df,
    )
    assert collect_tuples(table.read(), "id", "time", "v") == [
        (1, day(0), 1.0),
        (2, day(5), 7.0),
        (4, day(2), 8.0),
    ]
    assert collect_column(spark.read.parquet(table.path), "v") == [1, 7, 8]
    assert [folder for folder in folders_before if Path(folder).exists()] == (
        folders_before[:1] if table.partitioning else []
    )


def test_partitioning_can_change_between_writes(spark, table):
    repartitioned_table = replace(
        table, partitioning=None if table.partitioning else BY_DAY
    )
    repartitioned_table.replace_rows(
        make_df(spark, "id long", [(3,)]),
        make_df(spark, ROW_SCHEMA, [(3, day(0), 5.0)]),
    )
    table.replace_rows(
        make_df(spark, "id long", [(1,)]), make_df(spark, ROW_SCHEMA, [])
    )
    assert collect_tuples(table.read(), "id", "v") == [(2, 2.0), (2, 2.0), (3, 5.0)]


def test_empty_table_preserves_schema(table):
    expected_dtypes = table.read().dtypes
    assert (table.write(table.read().limit(0)).read().dtypes, table.read().count()) == (
        expected_dtypes,
        0,
    )


def test_appending_same_part_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path / "log"), format="csv")
    with pytest.raises(FileNotFoundError):
        table.read()
    for part, row_id in (("a", 1), ("b", 2), ("b", 2)):
        table.append(make_df(spark, "id long", [(row_id,)]), part)
    assert collect_column(table.read(), "id") == [1, 2]


def test_repeated_appends_compact_folders_and_commit_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 2)
    table = Table(spark, str(tmp_path / "log"))
    for batch_id in [0, 1, 2, 2, 3, 4, 4, 5, 6, 7, 8]:
        table.append(make_df(spark, "id long", [(batch_id,)]), f"batch-{batch_id}")
    assert (
        collect_column(table.read(), "id")
        == collect_column(spark.read.parquet(table.path), "id")
        == list(range(9))
    )
    assert (
        len(table.folders()),
        len(list(Path(table.path, "_records").glob("*.json"))),
    ) == (2, 2)


def test_empty_csv_table_has_header(spark, tmp_path):
    (folder,) = (
        Table(spark, str(tmp_path / "ids"), format="csv")
        .write(make_df(spark, "id long", []))
        .folders()
    )
    assert [file.read_text() for file in Path(folder).glob("*.csv")] == ["id\n"]


def test_scratch_path_uses_configured_checkpoint_dir():
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert new_scratch_path(mock_spark, "run").startswith("hdfs:///shared/run-")
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cleanup_keeps_only_result_and_preexisting_tables(spark):
    def list_scratch_tables():
        return set(files.list_names(spark, get_checkpoint_dir(spark)))

    input_df = materialized(spark.range(3))
    tables_before = list_scratch_tables()

    def increment_and_double_ids():
        incremented_df = materialize_and_cleanup(
            lambda: materialized(input_df.selectExpr("id + 1 as id"))
        )
        return materialized(incremented_df).selectExpr("2 * id as id")

    assert collect_column(materialize_and_cleanup(increment_and_double_ids), "id") == [
        2,
        4,
        6,
    ]
    assert len(list_scratch_tables() - tables_before) == 1 and input_df.count() == 3


def test_keys_exceeding_byte_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_TEXT_BYTES", 100)
    keys_df = make_df(spark, "`a.b` string", [("é" * 50,), (None,), ("x",)])
    assert [cluster.is_few(keys_df.limit(num_rows)) for num_rows in (0, 2, 3)] == [
        True,
        True,
        False,
    ]
