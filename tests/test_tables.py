"""Tests for the event table and its maintenance, state tables, commits and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleetlog.operators.tag_rules import apply_tag_rules
from fleetlog.plans import maintenance
from fleetlog.plans.summaries import HourlyRollup
from fleetlog.queries.loading import import_events
from fleetlog.sources import scratch, storage
from fleetlog.sources.commits import CommitLog
from fleetlog.sources.event_table import EventTable
from fleetlog.sources.schemas import EVENT_COLUMNS
from fleetlog.sources.state_table import StateTable
from fleetlog.sources.tables import read_events, read_table
from tests.support import at, to_multiset, event, make_df, physical_plan


def read_event_multiset(table: EventTable):
    return to_multiset(table.read().select(*EVENT_COLUMNS))


def stop(*_arguments):
    raise InterruptedError


def delete_superseded_folders(table: EventTable | StateTable) -> None:
    for folder in table.superseded_folders():
        shutil.rmtree(folder.removeprefix("file:"))


def test_events_round_trip_before_and_after_compaction(spark, awkward, tmp_path):
    original = to_multiset(read_events(spark, awkward))
    table = EventTable(spark, str(tmp_path))
    table.append(read_events(spark, awkward))
    pre_compaction_snapshot = table.read()
    assert read_event_multiset(table) == original

    maintenance.compact_events(table)
    assert read_event_multiset(table) == original
    assert pre_compaction_snapshot.count() == original.total()

    delete_superseded_folders(table)
    assert read_event_multiset(table) == original
    assert not list(Path(table.location, "appended").rglob("*.parquet"))


def test_date_filter_prunes_partitions(spark, tmp_path):
    table = EventTable(spark, str(tmp_path / "a [table]"))
    table.append(make_df(spark, [event(at(days=day)) for day in range(3)]))
    filtered_events = table.read().where(F.col("event_date") == at(days=1).date())
    assert filtered_events.count() == 1
    assert (
        "2024-03-10" in physical_plan(filtered_events).partition("PartitionFilters")[2]
    )


def test_snapshot_is_isolated_from_later_appends(spark, tmp_path):
    table = EventTable(spark, str(tmp_path))
    table.append(make_df(spark, [event()]))
    snapshot = table.read()
    table.insert(make_df(spark, [event()]))
    assert (snapshot.count(), table.read().count()) == (1, 2)


def test_reading_missing_table_raises_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no event table at"):
        EventTable(spark, str(tmp_path / "nothing")).read()


def test_ids_of_deleted_rows_are_not_reused(spark, tmp_path):
    table = EventTable(spark, str(tmp_path))
    table.append(make_df(spark, [event(id=500)]))
    table.replace(table.read().limit(0))
    table.insert(make_df(spark, [event()]))
    assert table.read().first().id > 500


def test_dropping_partitions_is_metadata_only_and_preserves_later_loads(
    spark, tmp_path
):
    table = EventTable(spark, str(tmp_path))
    table.append(
        make_df(spark, [event(at(days=day), message=str(day)) for day in range(4)])
    )
    files = set(tmp_path.rglob("*.parquet"))
    table.drop_dates_before(at(days=2).date())
    assert set(tmp_path.rglob("*.parquet")) == files

    table.insert(
        make_df(spark, [event(at(days=day), message=f"late {day}") for day in (0, 1)])
    )
    table.drop_dates_before(at(days=1).date())
    for _ in range(2):
        assert sorted(row.message for row in table.read().collect()) == [
            "2",
            "3",
            "late 1",
        ]
        delete_superseded_folders(table)
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


def test_retrying_interrupted_archive_does_not_lose_or_duplicate_rows(
    spark, awkward, monkeypatch
):
    table = import_events(spark, awkward)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "drop_dates_before", stop)
        maintenance.archive_old_events(table, keep_days=10)
    for _ in range(2):
        cutoff = maintenance.archive_old_events(table, keep_days=10)
    assert read_event_multiset(table) + read_event_multiset(
        table.archive
    ) == to_multiset(read_events(spark, awkward))
    assert table.read().agg(F.min("event_date")).first()[0] == cutoff
    assert table.archive.read().agg(F.max("event_date")).first()[0] < cutoff


def test_deduplication_preserves_other_rows_and_is_idempotent(spark, awkward):
    table = import_events(spark, awkward)
    original_rows = table.read().select(*EVENT_COLUMNS).collect()
    removed_ids = {
        row.id
        for row in maintenance.remove_reloaded_events(table.read(), table).collect()
    }
    assert read_event_multiset(table) == to_multiset(
        row for row in original_rows if row.id not in removed_ids
    )
    assert maintenance.remove_reloaded_events(table.read(), table).isEmpty()


def test_retagging_changes_only_reported_tags_and_is_idempotent(
    spark, awkward, tmp_path
):
    events = read_events(spark, awkward)
    rules = read_table(spark, awkward, "tag_rules")
    table = EventTable(spark, str(tmp_path))
    changes = {
        row.id: {"severity": row.severity, "event_type": row.event_type}
        for row in maintenance.retag_events(events, rules, table).collect()
    }
    assert read_event_multiset(table) == to_multiset(
        row.asDict() | changes.get(row.id, {}) for row in events.collect()
    )
    assert maintenance.retag_events(table.read(), rules, table).isEmpty()


def test_multi_pass_tagging_matches_single_pass(spark, awkward):
    events = read_events(spark, awkward)
    rules = read_table(spark, awkward, "tag_rules")
    multi_pass_result = apply_tag_rules(events, rules, rules_per_pass=2)
    assert to_multiset(multi_pass_result) == to_multiset(apply_tag_rules(events, rules))


def test_rollup_merge_is_idempotent(spark, tmp_path):
    rollup = HourlyRollup(spark, str(tmp_path))
    rollup.merge("first", make_df(spark, [event(), event(at(hours=1))]))
    for _ in range(2):
        rollup.merge(
            "second", make_df(spark, [event(severity="ERROR"), event(at(days=-30))])
        )
    assert to_multiset(rollup.read_with_effect("second")) == to_multiset(
        [
            ("h1", at(days=-30), 1, 0, 0, 1, "inserted"),
            ("h1", at(), 2, 1, 0, 1, "updated"),
            ("h1", at(hours=1), 1, 0, 0, 0, "unchanged"),
        ]
    )


def test_upserts_are_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    schema = "name STRING, total BIGINT, note STRING"
    table = StateTable(spark, str(tmp_path / "a [table] 100%"), schema)

    def upsert(batch_id, row):
        table.upsert(
            batch_id, spark.createDataFrame([row], schema), ["name"], {"total": F.sum}
        )

    assert table.read().isEmpty()
    changes = {
        1: ("a", 1, "x"),
        "a-b": ("b", 2, "y"),
        "c/d.e": ("a", 4, "z"),
        4: ("b", 8, None),
    }
    upsert(1, changes[1])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "make_marker", stop)
        upsert("a-b", changes["a-b"])
    assert to_multiset(table.read()) == to_multiset([changes[1]])
    for batch_id, row in [*changes.items()] * 2:
        upsert(batch_id, row)
    assert to_multiset(table.read()) == to_multiset([("a", 5, "z"), ("b", 10, None)])
    assert len(table.superseded_folders()) == 4
    assert "Aggregate" not in physical_plan(table.read())


def test_upsert_reads_and_writes_only_affected_partitions(spark, tmp_path):
    schema = "hour TIMESTAMP_NTZ, total BIGINT"
    table = StateTable(spark, str(tmp_path), schema, dated_by="hour")
    table.overwrite(0, spark.createDataFrame([(at(days=-1), 7), (at(), 1)], schema))
    (previous_day_file,) = tmp_path.glob("state_date=2024-03-08/*/*.parquet")
    content = previous_day_file.read_bytes()
    previous_day_file.write_bytes(b"made unreadable, so that opening it would fail")
    for batch_id in (1, 2, 3):
        table.upsert(
            batch_id,
            spark.createDataFrame([(at(), 1)], schema),
            ["hour"],
            {"total": F.sum},
        )
    assert to_multiset(table.read([at().date(), at(days=5).date()])) == to_multiset(
        [(at(), 4)]
    )
    assert len(list(tmp_path.glob("state_date=2024-03-08/*"))) == 1

    previous_day_file.write_bytes(content)
    delete_superseded_folders(table)
    assert to_multiset(table.read()) == to_multiset([(at(days=-1), 7), (at(), 4)])


def test_interrupted_write_is_never_visible(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        log.commit("x", lambda folder: stop(spark.range(9).write.parquet(folder)))
    assert log.newest() is None
    folder = log.commit("x", spark.range(2).write.parquet)
    assert log.commit("x", stop) == folder
    assert spark.read.parquet(folder).count() == 2


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    original_get = spark.conf.get
    overrides = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, k, *a: overrides.get(k) or original_get(k, *a),
    )
    (tmp_path / "keep").touch()
    assert Path(scratch.new_scratch_path(spark)).parent == tmp_path
    with scratch.materialized(spark.range(3)) as materialized_df:
        assert materialized_df.count() == 3
        assert len(list(tmp_path.glob("fleetlog-*"))) == 1
    assert not list(tmp_path.glob("fleetlog-*"))
    assert (tmp_path / "keep").exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))
