"""Tests for atomicity, idempotency and isolation in Parquet, keyed and date-partitioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, isnull

from tests.building import (
    time_at,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
    write_tables,
)
from thermotide.schemas import READINGS, TableSpec
from thermotide.sources import parquet_table
from thermotide.sources.files import Folder, new_scratch_path
from thermotide.sources.parquet_table import get_distinct_files
from thermotide.sources.parts import Part
from thermotide.sources.store import Store

PAIRS_SPEC = TableSpec("pairs", {"key": "string", "value": "bigint"}, key=("key",))


def test_missing_table_reads_as_empty_with_schema(store):
    assert not store.table(READINGS).exists()
    assert store.read(READINGS).dtypes == list(READINGS.columns.items())
    assert store.read(READINGS).collect() == []


def test_append_is_idempotent_per_label(spark, store):
    for label in ("first", "second", "first"):
        store.table(PAIRS_SPEC).append(make_df(spark, PAIRS_SPEC, [(label, 1)]), label)
    assert collect_sorted_rows(store.read(PAIRS_SPEC)) == [("first", 1), ("second", 1)]


def test_failed_write_is_not_visible_and_can_be_retried(spark, store):
    table = store.table(PAIRS_SPEC)
    table.replace(make_df(spark, PAIRS_SPEC, [("old", 1)]), "one")
    value_expr = "if(id = 3, raise_error('made-up fault'), id) AS value"
    failing_df = spark.range(0, 4, 1, 4).selectExpr("'new' AS key", value_expr)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df, "two")
    assert collect_sorted_rows(store.read(PAIRS_SPEC)) == [("old", 1)]
    store.table(PAIRS_SPEC).replace(make_df(spark, PAIRS_SPEC, [("new", 2)]), "two")
    assert collect_sorted_rows(store.read(PAIRS_SPEC)) == [("new", 2)]


def test_uncommitted_files_are_not_read(spark, store):
    uncommitted_path = f"{store.path(PAIRS_SPEC)}/00000001-add-first"
    writer = make_df(spark, PAIRS_SPEC, [("half", 1)]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        uncommitted_path
    )
    store.table(PAIRS_SPEC).append(make_df(spark, PAIRS_SPEC, [("whole", 1)]), "first")
    assert collect_sorted_rows(store.read(PAIRS_SPEC)) == [("whole", 1)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    table = store.table(PAIRS_SPEC)
    table.replace(make_df(spark, PAIRS_SPEC, [("a", 1)]), "one")
    snapshot_df = store.read(PAIRS_SPEC)
    table.replace(table.read().withColumn("value", col("value") + 1), "two")
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(store.read(PAIRS_SPEC)),
    ) == ([("a", 1)], [("a", 2)])


def test_store_removes_only_its_own_expired_snapshots(spark, store, monkeypatch):
    clock = SimpleNamespace(monotonic=lambda: 0)
    monkeypatch.setattr(parquet_table, "time", clock)

    def get_committed_labels():
        return [part.label for part in store.table(PAIRS_SPEC).finished_writes()]

    store.table(PAIRS_SPEC).replace(
        make_df(spark, PAIRS_SPEC, [("a", 0)]), "earlier-run"
    )
    table = Store(spark, store.folder, keep_minutes=5).table(PAIRS_SPEC)
    for version, seconds in enumerate([0, 0, 100, 299, 299], start=1):
        clock.monotonic = lambda seconds=seconds: seconds
        table.replace(make_df(spark, PAIRS_SPEC, [("a", version)]), f"v{version}")
    assert get_committed_labels() == ["v5", "v4", "v3", "v2", "v1", "earlier-run"]
    clock.monotonic = lambda: 400
    table.replace(make_df(spark, PAIRS_SPEC, [("a", 6)]), "v6")
    assert get_committed_labels() == ["v6", "v5", "v4", "v3", "earlier-run"]
    with pytest.raises(KeyError):
        Folder(spark, store.path(PAIRS_SPEC)).discard("00000001-all-earlier-run")


def test_rewrite_replaces_only_given_files_and_leaves_history_unchanged(
    spark, tmp_path
):
    rows = [(id, "A", 1, time_at()) for id in range(6)]
    folder = tmp_path / "it's 100% ü"
    history = write_tables(folder / "history", {READINGS.name: rows[:3]}, files=3)
    mtimes_before = get_file_mtimes(history)
    store = Store(spark, str(folder / "store"), history)
    store.table(READINGS).append(make_df(spark, READINGS, rows[3:]), "later")
    for ids in ((0, 3), (3, 4, 5)):
        table = store.parquet_table(READINGS)
        files = get_distinct_files(table.read_with_files().filter(col("id").isin(*ids)))
        table.rewrite(
            files,
            table.read_files(files).withColumn("city", expr("city || '+'")),
            "edit",
        )
    assert collect_sorted_rows(store.read(READINGS), "id", "city") == [
        *enumerate(["A+", "A", "A", "A++", "A+", "A+"])
    ]
    assert "later" not in [part.label for part in store.table(READINGS).live_parts()]
    assert (
        store.table(READINGS).holds("later")
        and get_file_mtimes(history) == mtimes_before
    )


def test_tiered_compaction_bounds_part_count_and_write_amplification(
    spark, store, monkeypatch
):
    table = store.table(PAIRS_SPEC)
    rewritten_batches = 0
    max_parts = 0
    monkeypatch.setattr(table, "_bytes_in", lambda name: 1)
    for batch_id in range(4000):
        table._contents = table._contents.after(
            Part(2 * batch_id, "add", f"batch-{batch_id}", 1)
        )
        if parts_to_compact := table.due_for_merging():
            compacted = Part(
                2 * batch_id + 1,
                "tidy",
                "merged",
                sum(part.batches for part in parts_to_compact),
            )
            table._contents = table._contents.after(compacted, parts_to_compact)
            rewritten_batches += compacted.batches
        max_parts = max(max_parts, len(table.live_parts()))
    assert (
        max_parts <= 28
        and rewritten_batches <= 3 * 4000
        and len(table._contents.labels) == 2
    )
    assert [table.holds(f"batch-{batch_id}") for batch_id in (0, 2500, 3999, 4000)] == [
        True
    ] * 3 + [False]
    assert not table.holds("batch-other-0")


def test_history_location_persists_across_store_instances(spark, tmp_path):
    history = write_tables(
        tmp_path / "history", {READINGS.name: [(1, "A", 1, time_at())]}
    )
    folder = str(tmp_path / "a store, with ü")
    new_df = make_df(spark, READINGS, [(2, "B", 2, time_at())])
    Store(spark, folder, history).table(READINGS).append(new_df, "later")
    assert collect_sorted_rows(Store(spark, folder).read(READINGS), "id") == [
        (1,),
        (2,),
    ]


def test_retry_after_post_commit_error_does_not_duplicate_rows(
    spark, store, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_and_fail(writer, path):
        original_write(writer, path)
        raise OSError("made-up lost reply")

    table = store.table(PAIRS_SPEC)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost reply"):
        patch.setattr(DataFrameWriter, "parquet", write_and_fail)
        table.append(make_df(spark, PAIRS_SPEC, [("a", 1)]), "one")
    table.append(make_df(spark, PAIRS_SPEC, [("a", 1)]), "one")
    assert collect_sorted_rows(store.read(PAIRS_SPEC)) == [("a", 1)]


def test_compaction_preserves_upserts_and_deletes(spark, store, monkeypatch):
    monkeypatch.setattr(parquet_table, "MERGE_FAN_IN", 2)
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2), ("c", 1)],
        [("b", None)],
        [("c", None)],
        [("b", 5)],
    ]
    batches += [[("a", None)], [("d", 1)]]
    for batch_id, rows in [*enumerate(batches), (0, batches[0])]:
        changes_df = make_df(spark, PAIRS_SPEC, rows).withColumn(
            "deleted", isnull("value")
        )
        store.keyed_table(PAIRS_SPEC).upsert(changes_df, f"batch-{batch_id}")
    assert collect_sorted_rows(store.keyed_table(PAIRS_SPEC).read()) == [
        ("b", 5),
        ("d", 1),
    ]
    assert [part.batches for part in store.table(PAIRS_SPEC).live_parts()] == [4, 2, 1]


def test_late_rows_modify_only_their_date_partition(spark, store):
    archive = store.dated_table(READINGS)
    initial_rows = [(hour, "A", 1, time_at(hour)) for hour in range(48)]
    archive.add_missing(make_df(spark, READINGS, initial_rows))
    mtimes_before = get_file_mtimes(store.path(READINGS))
    assert sorted(Path(file).parent.name for file in mtimes_before) == [
        "event_date=2024-03-01",
        "event_date=2024-03-02",
    ]
    for _ in range(2):
        archive.add_missing(
            make_df(spark, READINGS, [*initial_rows, (99, "A", 1, time_at(5))])
        )
    mtimes_after = get_file_mtimes(store.path(READINGS))
    assert mtimes_before.items() <= mtimes_after.items()
    assert [Path(file).parent.name for file in mtimes_after.keys() - mtimes_before] == [
        "event_date=2024-03-01"
    ]
    assert archive.read().count() == 49


def test_scratch_path_uses_shared_checkpoint_dir():
    def make_cluster_session(checkpoint_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert new_scratch_path(make_cluster_session("hdfs:///shared/"), "x").startswith(
        "hdfs:///shared/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session(None), "x")
