from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from farelane import scratch
from farelane.sinks.runs import current_run, new_run, open_run
from farelane.sinks.tables import (
    AppendTable,
    BatchMetadataStore,
    ChangeLog,
    UpsertTable,
)
from tests.compare import collect_sorted_rows
from tests.made_up import at, make_trip, create_trips_df

SCHEMA = "medallion string, dropoff_datetime timestamp, tip_amount double"


def list_entry_names(folder) -> list[str]:
    return sorted(entry.name for entry in Path(folder.path).iterdir())


def test_append_is_idempotent_per_batch(spark, folder):
    table = AppendTable(folder, SCHEMA, by_day="dropoff_datetime")
    trips_df = create_trips_df(
        spark, [make_trip(at("10:00", 1)), make_trip(at("10:00", 2))]
    )
    assert table.read().count() == 0
    for batch_id in (0, 1, 1):
        assert table.append(trips_df, batch_id).count() == 2
    assert table.read().count() == 4
    assert table.read(before=1, days=["2024-03-02"]).count() == 1


def test_look_back_compacts_batches_without_changing_table(spark, folder, monkeypatch):
    monkeypatch.setattr("farelane.sinks.tables.FOLDERS_PER_MERGE", 2)
    table = AppendTable(folder, SCHEMA, by_day="dropoff_datetime")
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        history_df = table.look_back(batch_id, ["2024-03-01"])
        assert collect_sorted_rows(history_df, "tip_amount") == [
            (prior_id,) for prior_id in range(batch_id)
        ]
        assert len(history_df.inputFiles()) == batch_id.bit_count()
        table.append(
            create_trips_df(spark, [make_trip(tip_amount=float(batch_id))]), batch_id
        )
    assert table.read().count() == spark.read.parquet(folder.path).count() == 7


def test_change_log_compaction_preserves_latest_rows_and_deletes(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("farelane.sinks.tables.FOLDERS_PER_MERGE", 2)
    table = ChangeLog(folder, "key string, n int", ["key"])
    latest_by_key = {}
    keys_df = spark.sql("VALUES 'a', 'b' AS wanted(key)")
    for batch_id, (key, removed) in enumerate(
        [("a", 0), ("b", 0), ("a", 1), ("b", 0), ("a", 0)]
    ):
        change_sql = f"SELECT '{key}' AS key, {batch_id} AS n, {removed} = 1 AS removed"
        table.record(spark.sql(change_sql), batch_id)
        latest_by_key[key] = None if removed else batch_id
        expected = sorted(row for row in latest_by_key.items() if row[1] is not None)
        assert collect_sorted_rows(table.look_up(keys_df, batch_id + 1)) == expected
    assert collect_sorted_rows(table.latest()) == expected


def test_merge_rewrites_only_affected_day_partitions(spark, folder):
    table = UpsertTable(folder, SCHEMA, by_day="dropoff_datetime")
    day_two = at("10:00", 2)
    table.replace(
        create_trips_df(
            spark, [make_trip(), make_trip(day_two), make_trip(day_two, medallion=None)]
        ),
        0,
    )
    updates_df = create_trips_df(
        spark, [make_trip(day_two, medallion=None, tip_amount=9.0)]
    )
    table.merge(updates_df, ["medallion"], F.max, 1, ["2024-03-02"])
    assert collect_sorted_rows(table.read(), "medallion", "tip_amount") == [
        (None, 9),
        ("A", 2),
        ("A", 2),
    ]
    assert list_entry_names(folder / "utc_day=2024-03-01") == ["batch=0"]
    with pytest.raises(ValueError, match="not named"):
        table.merge(updates_df, ["medallion"], F.max, 2, ["2024-03-01"])
    table.replace(updates_df.limit(0), 2, ["2024-03-02"])
    assert collect_sorted_rows(table.read(), "dropoff_datetime") == [(at("10:10"),)]


def test_metadata_store_prunes_only_its_own_old_versions(folder):
    BatchMetadataStore(folder).write({"n": 0}, 0)
    resumed_store = BatchMetadataStore(folder)
    for batch_id in range(1, 6):
        resumed_store.write({"n": batch_id}, batch_id)
    resumed_store.write({"n": -1}, 2)
    assert list_entry_names(folder) == ["batch=0", "batch=4", "batch=5"]
    assert resumed_store.read(before=5) == {"n": 4}


def test_failed_run_does_not_become_current(folder):
    with pytest.raises(FileNotFoundError):
        current_run(folder)
    with new_run(folder) as run:
        run.write_text("result", "first")
    with pytest.raises(RuntimeError), new_run(folder) as run:
        run.write_text("result", "second")
        raise RuntimeError
    assert current_run(folder).read_text("result") == "first"
    assert list_entry_names(folder) == ["run=1"]


def test_open_run_resumes_unless_fresh_is_requested(folder):
    run_paths = [open_run(folder, fresh).path for fresh in (False, False, True, False)]
    assert [Path(path).name for path in run_paths] == [
        "run=1",
        "run=1",
        "run=2",
        "run=2",
    ]


def test_only_temporary_checkpoints_are_removed(spark):
    retained_df = scratch.materialize(spark.range(3))
    checkpoints_before = set(scratch.checkpoint_root(spark).children("rdd-"))
    with scratch.temporary_checkpoints():
        assert scratch.materialize(retained_df).count() == 3
        checkpoints_during = set(scratch.checkpoint_root(spark).children("rdd-"))
    assert checkpoints_during - checkpoints_before
    assert set(scratch.checkpoint_root(spark).children("rdd-")) <= checkpoints_before
    assert retained_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
