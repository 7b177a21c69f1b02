"""Tests for target tables under reruns and failed writes, and for the shared checkpoint directory."""

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.queries import scratch
from moodwire.session import fallback_settings
from moodwire.sources import files
from moodwire.sources.targets import CatalogTable, KeyedFolder, PartitionedFolder
from tests.support import get_physical_plan


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "id bigint, value string").coalesce(1)


def content(target):
    return sorted(((row.id, row.value) for row in target.read().collect()), key=str)


@pytest.fixture(params=["folder", "partitioned", "catalog"])
def target(request, spark, tmp_path):
    if request.param == "folder":
        return KeyedFolder(spark, str(tmp_path), ["id"])
    if request.param == "partitioned":
        return PartitionedFolder(spark, str(tmp_path), ["id"], "value")
    return scratch.warehouse(spark, str(tmp_path)).classified


def list_partition_dirs(base_dir):
    return {str(path.parent.relative_to(base_dir)) for path in base_dir.rglob("part-*")}


def test_upsert_replaces_only_rows_with_matching_keys(spark, target):
    assert not target.exists()

    target.upsert(rows(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d")))
    target.upsert(rows(spark, (1, None), (3, "e"), (None, "f")))
    target.upsert(rows(spark, (3, "g"), (3, "g")).select("value", "id"))

    assert content(target) == [(1, None), (2, "c"), (3, "g"), (3, "g"), (None, "f")]
    assert sorted(target.read(matching=spark.range(3)).collect()) == [
        (1, None),
        (2, "c"),
    ]


def test_upsert_can_delete_keys_and_empty_upsert_is_noop(spark, target, tmp_path):
    target.replace(rows(spark, (1, "a"), (2, "b"), (3, "c")))

    target.upsert(rows(spark, (2, "d")), instead_of=spark.range(3))
    paths_before = set(tmp_path.rglob("*"))
    target.upsert(rows(spark))

    assert content(target) == [(2, "d"), (3, "c")]
    assert set(tmp_path.rglob("*")) == paths_before
    target.upsert(rows(spark), instead_of=spark.range(9))
    assert content(target) == []


def test_cleanup_removes_only_own_superseded_directories(spark, target, tmp_path):
    versions_dir = (
        "classified_stories-versions" if isinstance(target, CatalogTable) else ""
    )
    unmanaged_dir = tmp_path / versions_dir / "version=1"
    unmanaged_dir.mkdir(parents=True)
    for value in "ab":
        superseded_dirs = list_partition_dirs(tmp_path)
        target.replace(rows(spark, (1, value)))
        target.upsert(rows(spark, (2, value * 2)))

    target.remove_superseded()

    assert content(target) == [(1, "b"), (2, "bb")]
    assert unmanaged_dir.exists()
    assert superseded_dirs and superseded_dirs.isdisjoint(list_partition_dirs(tmp_path))


def test_partitioned_folder_rewrites_only_affected_partitions_and_prunes_reads(
    spark, tmp_path
):
    target = PartitionedFolder(spark, str(tmp_path), ["id"], "value")
    target.replace(
        rows(spark, (1, "a"), (2, "a"), (3, "b"), (4, ""), (5, None), (6, "é/ %=:+"))
    )

    target.upsert(rows(spark, (1, "c")))
    target.upsert(rows(spark, (3, "c"), (7, "é/ %=:+")))

    partition_dirs = list_partition_dirs(tmp_path)
    assert {path for path in partition_dirs if "=2" in path} == {
        "version=2/value=a",
        "version=2/value=c",
    }
    assert [value for _, value in content(target)] == [
        "c",
        "a",
        "c",
        "",
        None,
        *["é/ %=:+"] * 2,
    ]
    plan = get_physical_plan(target.read().filter("value = 'c'"))
    assert "PartitionFilters: [isnotnull(value" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("step", ["mark", "CREATE", "recover", "DROP", "RENAME"])
def test_replace_is_atomic_when_interrupted_at_any_step(
    spark, tmp_path, monkeypatch, step
):
    def open_table():
        database = scratch.warehouse(spark, str(tmp_path)).database
        return CatalogTable(spark, f"{database}.parts", partition_by=["value"])

    def interrupt(*_):
        raise InterruptedError

    def run_until_step(statement, sql_args):
        return interrupt() if step in statement else original_sql(statement, sql_args)

    table, original_sql = open_table(), spark.sql
    table.create(rows(spark, (1, "old")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch_targets = {
            "mark": (files, "write_text"),
            "recover": (spark.catalog, "recoverPartitions"),
        }
        patch.setattr(spark, "sql", run_until_step)
        if step in patch_targets:
            patch.setattr(*patch_targets[step], interrupt)
        table.replace(rows(spark, (2, "new")))

    if spark.catalog.tableExists(table.name):
        assert spark.table(table.name).collect() == [(1, "old")]
    assert (
        content(open_table())
        == content(table)
        == [(1, "old") if step == "mark" else (2, "new")]
    )


def test_failed_upsert_commits_no_rows(spark, target):
    target.replace(rows(spark, (1, "a")))
    failing_col = F.when(F.col("id") == 7, F.raise_error("disk lost")).otherwise(
        "partial"
    )

    with pytest.raises(SparkRuntimeException, match="disk lost"):
        target.upsert(spark.range(8).withColumn("value", failing_col))
    target.upsert(rows(spark, (2, "b")))

    assert content(target) == [(1, "a"), (2, "b")]


def test_replace_overwrites_earlier_upserts(spark, target):
    target.replace(rows(spark, (1, "a")))
    target.upsert(rows(spark, (2, "b")))

    target.replace(rows(spark, (3, "c")))

    assert content(target) == [(3, "c")]


def test_uncommitted_files_are_ignored(spark, tmp_path):
    KeyedFolder(spark, str(tmp_path), ["id"]).replace(rows(spark, (1, "a")))
    writer_without_marker = rows(spark, (1, "half written")).write.options(
        **{"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    )
    for change_dir in ("version=1/change=1", "version=2/change=0"):
        writer_without_marker.parquet(f"{tmp_path}/{change_dir}")

    reopened = KeyedFolder(spark, str(tmp_path), ["id"])
    reopened.upsert(rows(spark, (2, "b")))

    assert content(reopened) == [(1, "a"), (2, "b")]


def test_compaction_writes_new_version_without_affecting_readers(spark, tmp_path):
    target = KeyedFolder(spark, str(tmp_path), ["id"], max_changes=2)
    target.replace(rows(spark, (0, "kept"), (1, "old")))
    snapshot_df = target.read()

    for value in "abc":
        target.upsert(rows(spark, (1, value)))

    assert content(target) == [(0, "kept"), (1, "c")]
    assert all("version=2" in path for path in target.read().inputFiles())
    assert snapshot_df.collect() == [(0, "kept"), (1, "old")]


def test_reader_sees_latest_committed_version(spark, tmp_path):
    reader, writer = (KeyedFolder(spark, str(tmp_path), ["id"]) for _ in range(2))
    writer.replace(rows(spark, (1, "a")))
    assert content(reader) == [(1, "a")]

    for value in "bc":
        writer.replace(rows(spark, (1, value)))

    assert content(reader) == [(1, "c")]


def test_keyed_folder_rejects_schema_mismatch_and_read_before_write(spark, tmp_path):
    target = KeyedFolder(spark, str(tmp_path), ["id"])
    with pytest.raises(FileNotFoundError):
        target.read()
    target.replace(rows(spark, (1, "a")))

    with pytest.raises(ValueError, match="has the columns"):
        target.upsert(spark.range(1).withColumn("value", F.lit(5)))


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    settings = {workspace.CHECKPOINT_SETTING: str(tmp_path)}
    monkeypatch.setattr(spark.conf, "get", settings.get)

    materialized_df = workspace.materialize(spark.range(3), "numbers")

    assert materialized_df.count() == 3
    assert list(Path(tmp_path).glob("moodwire-*/numbers-*/*.parquet"))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with workspace.ScratchTables(spark) as tables:
        (path,) = tables.store(rows(spark, (1, "a")), "pairs").inputFiles()
        assert files.exists(spark, path)

    assert not files.exists(spark, path)


def test_local_mode_falls_back_to_temp_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))

    assert workspace.new_folder(spark, "anything").startswith(
        f"file:{tmp_path}/moodwire-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.new_folder(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_fallback_settings_apply_temporarily_to_unset_keys_only(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"

    with fallback_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")

    assert spark.conf.get(unset_key, None) is None
