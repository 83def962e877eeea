"""Tests for versioned tables, the ledger and scratch storage."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from millwright.jobs.retention import list_superseded_versions
from millwright.sources.folders import ManagedFolder
from millwright.sources.literals import create_small_df
from millwright.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from millwright.sources.versions import (
    RETAINED_VERSIONS,
    VersionNotFoundError,
    VersionedTable,
    VersionStore,
)
from tests.support import assert_same_rows


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "odd [name]")
    with pytest.raises(VersionNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(5), notes=spark.range(1).filter("raise_error('disk full')")
        )
    assert table.read().count() == 3
    table.replace(table.read().filter("id > 0"))
    assert table.read().count() == 2


def test_cleanup_deletes_only_versions_from_same_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    VersionedTable(spark, tmp_path).replace(spark.range(1))
    table = VersionedTable(spark, tmp_path)
    for _ in range(RETAINED_VERSIONS + 2):
        table.replace(spark.range(1))
    assert list(table.versions.published()) == [1, *range(4, RETAINED_VERSIONS + 4)]
    assert (tmp_path / "notes.txt").exists()
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, tmp_path)


def test_lists_superseded_versions_for_tables_but_not_history(spark, tmp_path):
    table_path = tmp_path / "table"
    history_path = tmp_path / "history"
    VersionedTable(spark, table_path).replace(spark.range(1), consumed=spark.range(1))
    for _ in range(3):
        VersionedTable(spark, table_path).replace(spark.range(1))
        with VersionStore(spark, history_path).publish() as batch:
            spark.range(1).write.parquet(batch / "records")
    published = VersionStore(spark, table_path).published()
    assert list_superseded_versions(spark, table_path, keep=1) == [
        published[2],
        published[3],
    ]
    assert list_superseded_versions(spark, history_path, keep=1) == []


def test_detects_concurrent_writer(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Another job"), VersionStore(
        spark, tmp_path
    ).publish():
        VersionedTable(spark, tmp_path).replace(spark.range(2))
    assert VersionedTable(spark, tmp_path).read().count() == 2


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    schema = "key string, value int"
    table.upsert(create_small_df(spark, [("a", 1), ("b", 2)], schema), ["key"])
    for _ in range(2):
        table.upsert(create_small_df(spark, [("b", None), ("c", 3)], schema), ["key"])
        assert_same_rows(table.read(), [("a", 1), ("b", None), ("c", 3)])


def test_upserts_write_deltas_and_compact_periodically(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    written_row_counts = []
    table.replace(spark.range(100).withColumn("value", F.lit(0)))
    for value in range(2, 12):
        table.upsert(
            create_small_df(spark, [(value % 3, value)], "id long, value int"), ["id"]
        )
        written_row_counts.append(
            spark.read.parquet(f"{table.versions.published()[value]}/rows").count()
        )
    assert written_row_counts == [1] * 6 + [100] + [1] * 3
    assert list(table.versions.published()) == [8, 9, 10, 11]
    assert_same_rows(
        table.read(), [(0, 9), (1, 10), (2, 11), *((n, 0) for n in range(3, 100))]
    )


def test_latest_file_points_parquet_readers_to_current_version(spark, tmp_path):
    for row_count in (1, 2):
        VersionedTable(spark, tmp_path).replace(spark.range(row_count))
        assert (
            spark.read.parquet((tmp_path / "_LATEST").read_text().strip()).count()
            == row_count
        )


def test_scratch_folders_use_shared_root_and_are_deleted_on_scope_exit(spark):
    def to_local_path(path: str) -> Path:
        return Path(path.removeprefix("file:"))

    unscoped_path = to_local_path(create_scratch_folder(spark).path)
    with scratch_scope():
        scoped_path = to_local_path(create_scratch_folder(spark).path)
        assert scoped_path.is_dir() and scoped_path.parent == to_local_path(
            get_scratch_root(spark)
        )
    assert unscoped_path.is_dir() and not scoped_path.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/work"}, sparkContext=spark_context
    )
    assert get_scratch_root(configured_session) == "hdfs:/work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def find_leftover_shuffle_files(spark, write_fn) -> set[Path]:
    """Write a shuffled DataFrame with ``write_fn`` and return new shuffle files left after a short wait."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    write_fn(spark.range(1000, numPartitions=2).repartition(3, "id"))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    return list_shuffle_files() - existing_files


def test_materialize_cleans_up_shuffle_files(spark):
    original_conf = spark.conf.getAll
    assert not find_leftover_shuffle_files(spark, materialize)
    assert spark.conf.getAll == original_conf


def test_table_replace_cleans_up_shuffle_files(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    assert not find_leftover_shuffle_files(spark, table.replace)
    assert table.read().count() == 1000
