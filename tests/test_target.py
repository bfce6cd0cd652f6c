"""Tests for table publishing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from tests.builders import make_dataframe, get_shared_partitions, values
from tillhouse.session import run_concurrently
from tillhouse.sources.release import NotPublished
from tillhouse.sources.scratch import materialize, get_shared_folder, workspace
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target

NOTES_TABLE = Table("notes", {"id": "bigint", "text": "string"}, optional=("text",))
MONTHLY_TABLE = Table(
    "monthly", {"month": "string", "amount": "int"}, partition="month"
)


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_write_conforms_rows_to_table_schema(spark, target):
    with target.draft() as draft:
        draft.replace(
            NOTES_TABLE, make_dataframe(spark, {"extra": "int", "id": "int"}, [(5, 1)])
        )
    stored_df = target.current().read(NOTES_TABLE)
    assert stored_df.dtypes == list(NOTES_TABLE.types.items())
    assert values(stored_df) == [(1, None)]


def test_failed_draft_is_not_visible_to_readers(spark, target):
    target.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(ZeroDivisionError), target.draft() as draft:
        draft.replace("a", spark.range(5))
        assert (draft.read("a").count(), target.current().read("a").count()) == (5, 1)
        raise ZeroDivisionError
    assert sorted(values(target.current().row_counts("ab"))) == [("a", 1), ("b", 1)]


def test_previous_release_remains_readable(spark, target):
    first_release = target.publish({"a": spark.range(1), "b": spark.range(3)})
    Target(spark, target.root.path).publish({"a": spark.range(2)})
    assert first_release.read("a").count() == 1
    assert sorted(values(target.current().row_counts("ab"))) == [("a", 2), ("b", 3)]


def test_concurrent_write_conflict_fails_later_commit(spark, target):
    with pytest.raises(FileExistsError), target.draft() as stale_draft:
        stale_draft.replace("a", spark.range(1))
        target.publish({"a": spark.range(2)})
    assert target.current().read("a").count() == 2


def test_reading_unpublished_table_raises(target):
    with pytest.raises(NotPublished, match="notes"):
        target.current().read(NOTES_TABLE)


def test_overwrites_or_clears_only_specified_partitions(spark, target):
    with target.draft() as first_draft:
        first_draft.replace(
            MONTHLY_TABLE,
            make_dataframe(spark, MONTHLY_TABLE, [("01", 1), ("02", 2), ("03", 3)]),
        )
    with target.draft() as second_draft:
        second_draft.replace_partitions(
            MONTHLY_TABLE,
            make_dataframe(spark, MONTHLY_TABLE, [("02", 20), ("04", 4)]),
            ["02", "03", "04"],
        )
    assert sorted(values(target.current().read(MONTHLY_TABLE))) == [
        ("01", 1),
        ("02", 20),
        ("04", 4),
    ]
    assert get_shared_partitions(MONTHLY_TABLE, first_draft, second_draft) == {"01"}
    assert target.unused_folders(keep_releases=2) == []
    assert [
        local(folder).name for folder in target.unused_folders(keep_releases=1)
    ] == ["month=02", "month=03"]


def test_catalog_views_point_to_latest_release(spark, tmp_path):
    target = Target(spark, str(tmp_path / "the shop's data"), namespace="shop")
    with target.draft() as draft:
        draft.replace(
            MONTHLY_TABLE,
            make_dataframe(spark, MONTHLY_TABLE, [("2019-01", 1), ("2019-02", 2)]),
        )
        draft.clear(NOTES_TABLE)
    assert spark.table("shop.notes").count() == 0
    with Target(spark, target.root.path).draft() as draft:
        draft.replace_partitions(
            MONTHLY_TABLE,
            make_dataframe(spark, MONTHLY_TABLE, [("2019-02", 20)]),
            ["2019-02"],
        )
        draft.append(NOTES_TABLE, spark.range(2))
    assert sorted(values(spark.table("shop.monthly"))) == [
        ("2019-01", 1),
        ("2019-02", 20),
    ]
    assert spark.table("shop.notes").dtypes == list(NOTES_TABLE.types.items())


def test_next_release_refreshes_stale_views_after_interruption(spark, tmp_path):
    target = Target(spark, str(tmp_path), namespace="stopped")
    target.publish({"notes": make_dataframe(spark, NOTES_TABLE, [(1, "old")])})
    interrupt_patch = patch(
        "tillhouse.sources.target.register_views", side_effect=InterruptedError
    )
    with interrupt_patch, pytest.raises(InterruptedError):
        target.publish({"notes": make_dataframe(spark, NOTES_TABLE, [(1, "new")])})
    assert values(spark.table("stopped.notes"), "text") == ["old"]
    target.publish({})
    assert values(spark.table("stopped.notes"), "text") == ["new"]


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, target):
    for start_id in (0, 2):
        with target.draft() as draft:
            draft.append(NOTES_TABLE, spark.range(start_id, start_id + 2))
    compacted = target.compact("notes")
    assert sorted(values(compacted.read(NOTES_TABLE), "id")) == [0, 1, 2, 3]
    assert target.unused_folders(keep_releases=2) == []
    assert target.unused_folders(keep_releases=1) == sorted(draft.paths("notes"))
    assert all(local(folder).exists() for folder in draft.paths("notes"))


def test_workspace_cleans_up_only_its_own_materialized_data(spark):
    outside_df = materialize(spark.range(1), "outside")
    with workspace(spark):
        (inside_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(1), "inside")
        )
        assert inside_df.count() == 1
    assert not local(inside_df.inputFiles()[0]).exists()
    assert outside_df.count() == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_cleans_up_only_its_own_temp_dir(tmp_path):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[1]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    with patch("tillhouse.sources.scratch.atexit") as mock_atexit:
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=context
            )
        )
        created_dir, reused_dir = (
            Path(get_shared_folder(SimpleNamespace(conf={}, sparkContext=context)))
            for _ in range(2)
        )
    (created_dir / "rows").touch()
    (register_call,) = mock_atexit.register.call_args_list
    register_call.args[0]()
    assert created_dir == reused_dir and not created_dir.exists() and tmp_path.exists()
