import json
import shutil
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from wardlake.sources.folders import (
    SharedPath,
    materialize,
    release_materialized,
    create_scratch_folder,
)
from wardlake.sources.store import TableStore, open_tables


def test_run_is_not_visible_until_published(spark, store):
    run = store.begin("first")
    run.append("numbers", spark.range(2))
    assert store.tables() == {} and store.completed_runs() == []

    run.publish()
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (1,)]
    assert store.completed_runs() == ["first"]
    with pytest.raises(ValueError, match="already"):
        store.begin("first")


def test_failed_run_leaves_tables_unchanged(spark, store):
    store.replace_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(KeyError), store.run() as run:
        run.replace("a", spark.range(5))
        run.append("b", spark.range(5))
        raise KeyError
    assert [df.count() for df in store.tables().values()] == [1, 1]
    assert len(store.unused_folders()) == 2


def test_table_can_be_overwritten_by_query_that_reads_it(spark, store):
    snapshot_df = store.replace_all({"a": spark.range(3)})["a"]
    store.replace_all({"a": snapshot_df.filter("id > 1")})
    assert collect_sorted_rows(store.read("a")) == [(2,)]
    assert snapshot_df.count() == 3


def test_second_concurrent_run_fails_to_publish(spark, store):
    first_run = store.begin()
    second_run = store.begin()
    first_run.publish()
    with pytest.raises(FileExistsError):
        second_run.publish()


def test_append_allows_new_columns_but_rejects_type_changes(spark, store):
    with store.run() as run:
        run.append("a", spark.range(1))
        run.append("a", spark.range(1, 2).withColumn("note", F.lit("new")))
        with pytest.raises(TypeError):
            run.append("a", spark.range(1).select(F.col("id").cast("string")))
    assert collect_sorted_rows(store.read("a")) == [(0, None), (1, "new")]


def test_compaction_rewrites_rows_into_one_folder(spark, store):
    with store.run() as run:
        for start in range(3):
            run.append("a", spark.range(start, start + 1))
    store.compact("a")
    assert collect_sorted_rows(store.read("a")) == [(0,), (1,), (2,)]
    assert len(store.unused_folders()) == 3


def test_external_files_are_not_copied_or_modified(spark, store, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "a.parquet"))
    store.adopt(str(tmp_path), ["a"])
    assert all("a.parquet" in path for path in store.read("a").inputFiles())
    with store.run() as run:
        run.append("a", spark.range(2, 3))
    assert open_tables(spark, store.folder)["a"].count() == 3
    assert open_tables(spark, str(tmp_path))["a"].count() == 2


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    store.replace_all({"a": spark.range(3)})
    shutil.copytree(store.folder, tmp_path / "elsewhere")
    df = TableStore(spark, str(tmp_path / "elsewhere")).read("a")
    assert df.count() == 3 and all("elsewhere" in path for path in df.inputFiles())


def test_missing_table_error_includes_table_name(spark, store):
    with pytest.raises(FileNotFoundError, match="absent"):
        store.read("absent")
    with pytest.raises(FileNotFoundError):
        open_tables(spark, store.folder)


def test_publish_file_access_count_is_independent_of_version_count(
    spark, tmp_path, monkeypatch
):
    path_spy = Mock(wraps=SharedPath)
    monkeypatch.setattr("wardlake.sources.store.SharedPath", path_spy)
    monkeypatch.delattr(SharedPath, "children")

    def count_path_accesses(n_versions):
        log_dir = tmp_path / str(n_versions) / "_published"
        log_dir.mkdir(parents=True)
        for version in range(1, n_versions + 1):
            (log_dir / f"{version:010d}.json").write_text(
                json.dumps({"version": version, "runs": [], "tables": {}})
            )
        (log_dir / "newest").write_text(str(n_versions - 1))
        path_spy.reset_mock()
        TableStore(spark, str(log_dir.parent)).begin().publish()
        assert (log_dir / f"{n_versions + 1:010d}.json").exists()
        return path_spy.call_count

    assert count_path_accesses(10_000) == count_path_accesses(10)


def test_named_runs_are_tracked_without_growing_manifests(store, tmp_path, monkeypatch):
    names = [f"week {number}/2024" for number in range(12)]
    for name in [*names[:5], None, *names[5:]]:
        store.begin(name).publish()
    manifest_paths = (tmp_path / "store" / "_published").glob("*.json")
    assert (
        max(len(json.loads(path.read_text())["runs"]) for path in manifest_paths) == 1
    )
    assert store.completed_runs() == names

    monkeypatch.delattr(SharedPath, "children")
    assert all(map(store.has_completed, names)) and not any(
        map(store.has_completed, ["week 12/2024", None])
    )
    with pytest.raises(ValueError, match="already"):
        store.begin(names[0])


def test_run_is_not_marked_complete_when_publish_fails(store):
    store.begin("first").publish()
    rejected_run = store.begin("refused")
    accepted_run = store.begin("accepted")
    accepted_run.publish()
    with pytest.raises(FileExistsError):
        rejected_run.publish()
    assert not store.has_completed("refused")
    store.begin("refused").publish()
    assert store.completed_runs() == ["first", "accepted", "refused"]


def test_manifest_size_is_bounded_and_corrupt_version_hint_is_ignored(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("wardlake.sources.store._PARTS_PER_LISTING", 2)
    for start in range(5):
        with store.run() as run:
            run.append("a", spark.range(start, start + 1, numPartitions=1))
    log_dir = tmp_path / "store" / "_published"
    assert (
        max(
            len(json.loads(path.read_text())["tables"]["a"]["parts"])
            for path in log_dir.glob("*.json")
        )
        == 2
    )
    (log_dir / "newest").write_text("?")
    assert (
        collect_sorted_rows(store.read("a")) == [(n,) for n in range(5)]
        and store.unused_folders() == []
    )


def test_added_partitioning_persists_across_appends_and_compaction(spark, store):
    with store.run() as run:
        run.append("a", spark.range(2))
        run.append("a", spark.range(0), {"odd": "int(id % 2)"})
        run.append("a", spark.range(2, 4))
    assert collect_sorted_rows(store.read("a")) == [(0, 0), (1, 1), (2, 0), (3, 1)]
    store.compact("a")
    assert (
        all("odd=" in path for path in store.read("a").inputFiles())
        and store.read("a").count() == 4
    )


def test_materialized_tables_remain_in_checkpoint_dir_until_released(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    release_materialized(spark.read.parquet(*materialized_df.inputFiles()))
    assert materialized_df.count() == 3
    release_materialized(materialized_df)
    assert list(tmp_path.iterdir()) == []


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "x")
