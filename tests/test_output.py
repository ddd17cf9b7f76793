"""Tests for output tables, scratch tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from rowlore import settings
from rowlore.session import run_concurrently
from rowlore.sources.files import (
    Folder,
    materialized,
    scratch_scope,
    get_checkpoint_root,
)
from rowlore.sources.output import OutputTable, Step


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_append_is_idempotent_per_step(spark, folder):
    for step in (Step("a", 0), Step("a", 0), Step("a", 1), Step("a", 0), Step("b", 0)):
        OutputTable(folder).append(spark.range(1), step)
    assert ids(OutputTable(folder).read()) == [0, 0, 0]


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = OutputTable(folder).append(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr("IF(id < 7, id, raise_error('stop')) AS id")
        )
    assert ids(table.read()) == [0, 1, 2]


def test_staged_rows_are_invisible_and_readers_keep_their_snapshot(spark, folder):
    table = OutputTable(folder).append(spark.range(2))
    snapshot_df = table.read()
    table.stage(spark.range(10, 12))
    assert ids(OutputTable(folder).read()) == [0, 1]
    table.replace(spark.range(5, 6))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [5])


def test_commit_from_stale_writer_is_rejected(spark, folder):
    stale_writer = OutputTable(folder).append(spark.range(1))
    staged_write = stale_writer.stage(spark.range(1, 2))
    OutputTable(folder).append(spark.range(2, 3))
    with pytest.raises(FileExistsError):
        stale_writer.commit({staged_write: {}})
    assert ids(OutputTable(folder).read()) == [0, 2]


def test_finds_latest_version_among_many_commits(folder):
    table = OutputTable(folder)
    for version in range(1, 24):
        table.commit({})
        assert OutputTable(folder).version == version


def test_column_missing_from_earlier_write_reads_as_null(spark, folder):
    table = (
        OutputTable(folder)
        .append(spark.range(1))
        .append(spark.range(1, 2).selectExpr("id", "'x' AS note"))
    )
    assert sorted(table.read().collect()) == [(0, None), (1, "x")]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_reader_recovers_schema_partitioning_and_format_from_folder(
    spark, folder, file_format
):
    OutputTable(folder, ["shelf"], file_format).append(
        spark.range(2).selectExpr("'007' AS shelf", "id")
    )
    assert sorted(OutputTable(folder).read().collect()) == [("007", 0), ("007", 1)]


def test_compaction_merges_writes_and_preserves_rows_and_steps(
    spark, folder, configure
):
    configure({settings.OPEN_WRITES.key: 2})
    table = OutputTable(folder, ["half"])
    for i in range(5):
        table.append(
            spark.range(i, i + 1).selectExpr("id", "id % 2 AS half"), Step("a", i)
        ).tidy()
    assert (
        len(table.writes) == 2
        and ids(table.read()) == [0, 1, 2, 3, 4]
        and table.last_step("a") == 4
    )


def test_purge_removes_only_obsolete_writes_from_current_run(spark, folder, out):
    other_run_dir = Path(out, "write_id=wearlier")
    other_run_dir.mkdir(parents=True)
    table = OutputTable(folder).append(spark.range(1)).replace(spark.range(1, 2))
    assert table.purge() == [str(other_run_dir)]
    assert len(list(Path(out).glob("write_id=*"))) == 2 and ids(table.read()) == [1]


def test_caller_supplied_folder_is_never_discarded(folder, out):
    Path(out).mkdir()
    assert not folder.discard() and Path(out).exists()


def test_supports_paths_with_spaces(spark, tmp_path):
    assert ids(
        OutputTable(Folder(spark, str(tmp_path / "my shop")))
        .append(spark.range(2))
        .read()
    ) == [0, 1]


def test_scratch_tables_use_checkpoint_root_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (df,) = run_concurrently(spark, lambda: materialized(spark.range(3)))
        file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            get_checkpoint_root(spark).removeprefix("file:")
        )
    assert not file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    def make_fake_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_root(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_fake_session({}))
