"""Tests for table write modes, interrupted and repeated writes, and the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from cratebook.sources import tables
from cratebook.sources.scratch import materialize, shared_folder, temporary_steps, tidy
from cratebook.sources.tables import JSON_LINES, BucketSpec, Table
from tests.comparing import to_sorted_tuples


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key int, text string"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "notes"), key=["key"])


def test_upsert_replaces_all_rows_with_matching_keys(table, frame):
    table.upsert(frame((1, "a"), (1, "b"), (2, "c")))
    table.upsert(frame((1, "d"), (3, "e")))
    table.append(frame((1, "f")))
    assert to_sorted_tuples(table.read()) == [(1, "d"), (1, "f"), (2, "c"), (3, "e")]
    table.replace(frame((9, "z")))
    assert to_sorted_tuples(table.read()) == [(9, "z")]


def test_append_is_idempotent_per_label(table, frame):
    table.append(frame((1, "a")), "batch-0")
    assert to_sorted_tuples(table.append(frame((2, "b")), "batch-0")) == [(1, "a")]
    assert to_sorted_tuples(table.read()) == [(1, "a")]


def test_append_rejects_path_traversal_in_label(table, frame):
    with pytest.raises(ValueError):
        table.append(frame(), "../elsewhere")


def test_uncommitted_write_is_not_visible(table, frame, stop_before_commit):
    table.replace(frame((1, "old")))
    stop_before_commit("notes")
    with pytest.raises(InterruptedError):
        table.replace(frame((1, "half")))
    assert to_sorted_tuples(table.read()) == [(1, "old")]
    table.append(frame((2, "new")))
    assert to_sorted_tuples(table.read()) == [(1, "old"), (2, "new")]


def test_restore_rolls_back_to_earlier_version(table, frame):
    table.initial = frame((1, "initial"), (2, "other"))
    table.upsert(frame((1, "changed")))
    assert to_sorted_tuples(table.read()) == [(1, "changed"), (2, "other")]
    assert [table.rows_of(commit).count() for commit in table.commits()] == [1]
    table.restore(0)
    assert to_sorted_tuples(table.read()) == [(1, "initial"), (2, "other")]


def test_repeated_upserts_trigger_full_compaction(table, frame, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTIAL_COMMITS", 2)
    for i in range(5):
        table.upsert(frame((i % 3, str(i))))
    assert [commit.kind for commit in table.commits()].count("replace") == 2
    assert to_sorted_tuples(table.read()) == [(0, "3"), (1, "4"), (2, "2")]


def test_only_affected_buckets_are_read_and_compacted(table, frame, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTIAL_COMMITS", 2)
    table.replace(frame(*[(key, "old") for key in range(40)]))
    bucket_spec = BucketSpec(["key"], 8)
    updates_df = frame((3, "new"))
    table.in_buckets(bucket_spec).in_buckets(bucket_spec)
    for _ in range(3):
        table.upsert(updates_df)

    new_commits = table.commits()[2:]
    assert [commit.kind for commit in new_commits] == [
        "upsert",
        "upsert",
        "rewrite",
        "upsert",
    ]
    scanned_dfs = [table.read(near=updates_df), *map(table.rows_of, new_commits)]
    bucket_dirs = {
        Path(file).parent.name for df in scanned_dfs for file in df.inputFiles()
    }
    assert bucket_dirs == set(bucket_spec.holding(updates_df))
    assert to_sorted_tuples(table.read()) == [
        (key, "new" if key == 3 else "old") for key in range(40)
    ]
    assert table.read(near=frame()).isEmpty()


def test_open_uses_persisted_key_and_file_format(spark, table, frame):
    table.file_format = JSON_LINES
    table.upsert(frame((1, "a"), (2, "b")))
    table.upsert(frame((1, "c")))
    assert to_sorted_tuples(Table.open(spark, table.path).read()) == [
        (1, "c"),
        (2, "b"),
    ]


def test_reading_unwritten_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_materialize_writes_to_configured_checkpoint_dir(spark, frame):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(frame((1, "a"))).inputFiles()
    )


def test_cleanup_removes_only_temporary_checkpoints(spark, table, frame):
    checkpoint_dir = Path(shared_folder(spark), "cratebook")
    existing_df = materialize(frame((1, "a")))
    paths_before = set(checkpoint_dir.iterdir())
    with temporary_steps(spark):
        table.replace(materialize(existing_df))
        assert set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(existing_df) == [(1, "a")]


def test_tidy_defers_result_cleanup_to_enclosing_scope(spark, frame):
    checkpoint_dir = Path(shared_folder(spark), "cratebook")
    input_df = materialize(frame((1, "a")))
    paths_before = set(checkpoint_dir.iterdir())
    with temporary_steps(spark):
        result_df = tidy(lambda df: materialize(materialize(df).distinct()))(input_df)
        assert len(
            set(checkpoint_dir.iterdir()) - paths_before
        ) == 1 and to_sorted_tuples(result_df) == [(1, "a")]
    assert set(checkpoint_dir.iterdir()) == paths_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
