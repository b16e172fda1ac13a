"""Incremental syncs and streaming batches lose no data, and their cost scales with new data rather than history."""

import json
import os
import random
import re

import pyarrow.dataset
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import lit, sequence, struct, transform

from chartroom.jobs import JOBS
from chartroom.operators import history
from chartroom.scaling.ordering import SLICE_BITS
from chartroom.sources.tables import CommitLog, read_table
from chartroom.streaming import predecessors, snapshots
from tests import awkward
from tests.expected import expected_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_column,
    append_log_file,
    explain_plan,
    collect_records,
    write_tables,
)


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path):
        plans.append(explain_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return plans


def test_latest_fetch_selection_does_not_sort_or_aggregate_content(
    spark, sample_dir, written_plans
):
    JOBS["catalog_changes"](spark, sample_dir)
    select_plan, parse_plan = written_plans
    assert "max_by(checksum" in select_plan and not re.search(
        "(Sort|Aggregate|Exchange).*content#", select_plan
    )
    assert (
        re.search(r"BroadcastHashJoin \[[^]]*fetch_id", parse_plan)
        and "SortAggregate" not in parse_plan
    )


def test_each_admission_check_reads_only_its_own_document(
    spark, sample_dir, written_plans
):
    JOBS["admit_release_requests"](spark, sample_dir)
    assert (
        sum(
            "values_yaml#" in plan
            for plan in written_plans
            if re.search(r"\bmanifest#", plan)
        )
        == 1
    )
    assert (
        sum(
            plan.count(operator)
            for plan in written_plans
            for operator in ("ArrowEvalPython", "MapInArrow")
        )
        == 4
    )


def test_catalog_sync_misses_no_updates_after_repo_state_sync(
    spark, awkward_dir, tmp_path
):
    JOBS["sync_repo_state"](spark, awkward_dir, str(tmp_path))
    synced_df = JOBS["sync_catalog"](spark, awkward_dir, str(tmp_path))
    assert_same_rows(synced_df, expected_rows(awkward_dir, "sync_catalog"))
    assert read_table(spark, str(tmp_path), "unmerged_repos").isEmpty()


def test_incremental_sync_skips_processed_files_and_includes_late_fetches(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path, repos=[], charts=[], chart_files=[], downloads=[]
    )
    output_dir = str(tmp_path / "out")
    first_file = tmp_path / "index_fetches.parquet/part-0.parquet"

    def sync(*fetches: tuple[int, str, str]) -> set[tuple[str, str]]:
        indexes = (
            (fetch_id, name, awkward.SMALL_INDEX.replace("db", chart))
            for fetch_id, name, chart in fetches
        )
        rows = [
            {"fetch_id": fetch_id, **awkward.make_fetch(f"a/{name}", index)}
            for fetch_id, name, index in indexes
        ]
        append_log_file(
            tmp_path, "index_fetches", make_arrow_table("index_fetches", rows)
        )
        return {
            (row.repo_name, row.chart_name)
            for row in JOBS["sync_catalog"](spark, input_dir, output_dir).collect()
        }

    assert sync((10, "one", "db"), (10, "one", "db"), (11, "broken", "]")) == {
        ("one", "db")
    }
    # Corrupt the file but preserve its size and mtime, so the sync fails if it reads the file again.
    file_stat = first_file.stat()
    first_file.write_bytes(bytes(file_stat.st_size))
    os.utime(first_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert sync((1, "one", "stale"), (2, "late", "web")) == {
        ("one", "db"),
        ("late", "web"),
    }
    (failure,) = collect_records(read_table(spark, output_dir, "failed_repos"))
    assert failure["outcome"] == "invalid_index" and failure["problem"].startswith(
        "invalid YAML"
    )


def test_summary_is_recomputed_when_log_is_overwritten(spark, tmp_path):
    for fetch_id, chart in ((9, "db"), (1, "other")):
        fetch = {
            "fetch_id": fetch_id,
            **awkward.make_fetch("a/main", awkward.SMALL_INDEX.replace("db", chart)),
        }
        input_dir = write_tables(tmp_path / "in 100%", repos=[], index_fetches=[fetch])
        assert collect_column(
            JOBS["sync_repo_state"](spark, input_dir, str(tmp_path / "out")), "outcome"
        ) == ["synced"]


def test_streaming_sync_does_not_sort_or_aggregate_index_content(
    spark, awkward_dir, written_plans
):
    JOBS["stream_catalog_sync"](spark, awkward_dir)
    assert not re.search(
        "(Sort|Aggregate|hashpartitioning).*content#", "\n".join(written_plans)
    )


def test_health_batch_scans_only_affected_workload_partitions(
    spark, tmp_path, small_partitions, written_plans
):
    names = [f"r{number}" for number in range(60)]
    releases = [
        awkward.revision(
            f"a/{name}", 1, manifest=awkward.make_manifest("Deployment", name)
        )
        for name in names
    ]
    input_dir = write_tables(tmp_path, releases=releases)
    seq = iter(range(100))
    for updated_names, available_replicas in ((names, 1), (["r7"], 0)):
        written_plans.clear()
        body = {"status": {"replicas": 1, "availableReplicas": available_replicas}}
        events = [
            awkward.event("Deployment", f"a/{name}", body, seq=next(seq))
            for name in updated_names
        ]
        append_log_file(
            tmp_path, "watch_events", make_arrow_table("watch_events", events)
        )
        health_df = JOBS["stream_release_health"](
            spark, input_dir, str(tmp_path / "out")
        )
    assert set(
        re.findall(r"InMemoryFileIndex\((\d+) paths", "\n".join(written_plans))
    ) == {"1"}
    assert {
        len(table.partitions)
        for table in CommitLog(spark, str(tmp_path / "out")).tables.values()
    } == {16}
    expected = [(name, "Not Ready" if name == "r7" else "Ready", 1) for name in names]
    assert_same_rows(
        health_df.select("release_name", "health", "n_workloads"), expected
    )


def test_refetch_preserves_downloads_and_fetch_log_is_streamable(spark, tmp_path):
    responses = {
        "https://own.example/index.yaml": b"entries: {web: [{version: 1.0.0, urls: [web.tgz]}]}",
        "https://own.example/web.tgz": awkward.make_package(
            ("web/Chart.yaml", "name: web\nversion: 1.0.0")
        ),
    }
    missing_secret_repo = awkward.make_repo(
        "a/private",
        url="https://private.example",
        auth_header_ref={"name": "gone", "key": "k"},
    )
    repos = [
        awkward.make_repo("a/main", url="https://own.example"),
        missing_secret_repo,
    ]
    table_dir = write_tables(
        tmp_path, repos=repos, cluster_lists=[], charts=[], chart_files=[]
    )

    def fetch_all() -> None:
        for job in ("fetch_indexes", "fetch_downloads"):
            JOBS[job](
                spark, table_dir, table_dir, lambda url, *_: (200, None, responses[url])
            )

    fetch_all()
    JOBS["sync_catalog"](spark, table_dir, table_dir)
    fetch_all()
    assert collect_column(JOBS["audit_packages"](spark, table_dir), "verdict") == ["ok"]
    fetches_df = read_table(spark, table_dir, "index_fetches").select(
        "repo_name", "http_status"
    )
    assert_same_rows(fetches_df, [("main", 200), ("private", None)] * 2)
    assert collect_column(
        JOBS["stream_catalog_sync"](spark, table_dir), "chart_name"
    ) == ["web"]


@pytest.fixture
def journal_reads(monkeypatch):
    journal_paths = []
    original_read = DataFrameReader.parquet

    def read_and_record(reader, *paths, **options):
        journal_paths.extend(path for path in paths if "/_journals/" in path)
        return original_read(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_record)
    return journal_paths


def test_release_state_reads_journal_only_for_rollbacks_beyond_recent_revisions(
    spark, tmp_path, monkeypatch, journal_reads
):
    monkeypatch.setattr(history, "TAIL_REVISIONS", 2)
    rng = random.Random(1)
    operations = [
        awkward.make_operation(
            rng.choice(["install", "delete", *["upgrade"] * 6]),
            f"a/r{rng.randrange(60)}",
            rng.random() < 0.6,
            op_id=op_id,
            version=str(op_id),
            purge=rng.random() < 0.6,
        )
        for op_id in range(900)
    ]
    operations += [
        awkward.make_operation(
            "rollback", f"a/r{n}", True, op_id=900 + n, target_revision=n % 9
        )
        for n in range(60)
    ]
    initial_releases = [
        awkward.revision(f"a/r{n}", revision, rng.choice(["DEPLOYED", "FAILED"]))
        for n in range(50)
        for revision in (1, 2, 4)
    ]
    input_dir = write_tables(tmp_path / "stream", releases=initial_releases)
    for start in range(0, len(operations), 300):
        assert not journal_reads
        append_log_file(
            tmp_path / "stream",
            "release_ops",
            make_arrow_table("release_ops", operations[start : start + 300]),
        )
        states_df = JOBS["stream_release_state"](
            spark, input_dir, str(tmp_path / "out")
        )
        cumulative_dir = write_tables(
            tmp_path / str(start),
            releases=initial_releases,
            release_ops=operations[: start + 300],
        )
        assert_same_rows(
            states_df, expected_rows(cumulative_dir, "stream_release_state")
        )
    assert journal_reads


def journal_rows_read_per_batch(
    spark, tmp_path, journal_reads: list[str], n_batches: int
) -> list[int]:
    """Count the journal rows read per 90-operation batch, with some operations duplicated or 1-2 batches late."""
    rng = random.Random(4)
    batches = [[] for _ in range(n_batches)]
    for op_id in range(90 * n_batches):
        release = "a/busy" if op_id % 3 == 0 else f"a/r{rng.randrange(20)}"
        action = rng.choice(["upgrade"] * 5 + ["rollback"] * (release == "a/busy"))
        fields = {"op_id": op_id, "version": str(op_id), "target_revision": op_id // 3}
        operation = awkward.make_operation(action, release, True, **fields)
        for delay in {0: [1], 3: [2], 4: [2], 6: [0, 1]}.get(op_id % 45, [0]):
            batches[min(op_id // 90 + delay, n_batches - 1)].append(operation)
    initial_releases = [
        awkward.revision(f"a/{name}", 1)
        for name in ["busy", *(f"r{number}" for number in range(20))]
    ]
    input_dir = write_tables(tmp_path / "stream", releases=initial_releases)
    row_counts = []
    for batch in batches:
        journal_reads.clear()
        append_log_file(
            tmp_path / "stream", "release_ops", make_arrow_table("release_ops", batch)
        )
        states_df = JOBS["stream_release_state"](
            spark, input_dir, str(tmp_path / "out")
        )
        row_counts.append(
            sum(pyarrow.dataset.dataset(path).count_rows() for path in journal_reads)
        )
    cumulative_dir = write_tables(
        tmp_path / "whole",
        releases=initial_releases,
        release_ops=[row for batch in batches for row in batch],
    )
    assert_same_rows(states_df, expected_rows(cumulative_dir, "stream_release_state"))
    return row_counts


def test_journal_reads_scale_with_lateness_not_history_size(
    spark, tmp_path, journal_reads
):
    row_counts = journal_rows_read_per_batch(
        spark, tmp_path, journal_reads, n_batches=6
    )
    assert all(0 < n_rows <= 2 * 90 for n_rows in row_counts[1:])


def test_snapshot_pruning_bounds_snapshot_count_and_replay_distance(spark):
    all_snapshots = transform(
        sequence(lit(1), "id"), lambda number: struct(number.alias("number"))
    )
    for latest, retained in (
        spark.range(1, 600)
        .select("id", snapshots.prune_snapshots(all_snapshots)["number"])
        .collect()
    ):
        assert retained[-1] == latest and len(retained) <= 2 * latest.bit_length()
        for target in range(1, latest):
            replay_start = max(number for number in [0, *retained] if number <= target)
            assert latest - replay_start <= 2 * (latest - target)


def test_late_repo_events_emit_and_retract_actions(spark, tmp_path, small_partitions):
    later_slice_seq = 5 << SLICE_BITS
    batches = [
        [(0, "one"), (5, "one"), (later_slice_seq, "three")],
        [(3, "two"), (5, "one"), (6, "three")],
    ]
    for batch in batches:
        events = [
            awkward.event("AppRepository", "a/main", {"spec": {"url": url}}, seq=seq)
            for seq, url in batch
        ]
        append_log_file(
            tmp_path, "watch_events", make_arrow_table("watch_events", events)
        )
    actions_df = JOBS["stream_repo_actions"](spark, str(tmp_path), files_per_batch=1)
    assert_same_rows(
        actions_df.select("seq", "url"),
        [(0, "one"), (3, "two"), (5, "one"), (6, "three")],
    )


def test_finds_predecessors_across_slices_for_out_of_order_events(spark, tmp_path):
    rng = random.Random(2)
    schema = "key string, id bigint, value bigint"
    events = [
        (rng.choice("aab"), event_id, event_id)
        for event_id in sorted(rng.sample(range(-300, 900), 500))
    ]
    shuffled = rng.sample(events * 2, 2 * len(events))
    for part in range(3):
        append_log_file(tmp_path, "log", make_arrow_table(schema, shuffled[part::3]))
    stream_df = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "log.parquet"))
    )
    previous_by_id = {}

    def upsert(batch_df, _):
        rows = batch_df.select("id", "previous.value").collect()
        assert len(dict(rows)) == len(rows)
        previous_by_id.update(rows)

    writer = predecessors.with_previous(
        stream_df, ["key"], "id", slice_bits=3
    ).writeStream.foreachBatch(upsert)
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "state")
    ).awaitTermination()
    sorted_id_groups = (
        [event_id for event_key, event_id, _ in events if event_key == key]
        for key in "ab"
    )
    assert previous_by_id == {
        event_id: previous
        for ids in sorted_id_groups
        for event_id, previous in zip(ids, [None, *ids])
    }


def test_finds_predecessors_without_a_pandas_dataframe_per_group(spark, tmp_path):
    stream_df = spark.readStream.schema("key string, id bigint, value bigint").parquet(
        str(tmp_path)
    )
    plan = explain_plan(predecessors.with_previous(stream_df, ["key"], "id"))
    assert (
        re.findall(r"TransformWithState.*, (pandas|python_row),", plan)
        == ["python_row"] * 2
    )


def test_repo_actions_handle_null_names_duplicates_and_malformed_bodies(
    spark, tmp_path
):
    later_slice_seq = 5 << SLICE_BITS
    old_body = '{"spec": {"url": "one"}}'
    new_body = '{"spec": {"url": "two"}}'
    # The malformed bodies are synthetic test data.
    log = [
        (1, None, "MODIFIED", old_body),
        (later_slice_seq, None, "MODIFIED", old_body),
        (2 * later_slice_seq, None, "MODIFIED", new_body),
        (-4, "main", "MODIFIED", "{}"),
        (2, "main", "MODIFIED", '{"spec": {"url": ""}}'),
        (3, "main", "MODIFIED", "{broken"),
        (4, "main", "MODIFIED", None),
        (5, "main", "DELETED", None),
        (6, "main", "MODIFIED", "{}"),
    ]
    events = [
        dict(zip(["seq", "name", "event_type", "body"], event), kind="AppRepository")
        for event in log
    ]
    actions_df = JOBS["stream_repo_actions"](
        spark, write_tables(tmp_path, watch_events=events * 2)
    )
    assert_same_rows(
        actions_df.select("seq", "repo_name", "action", "url"),
        [
            (1, None, "sync", "one"),
            (2 * later_slice_seq, None, "sync", "two"),
            (-4, "main", "sync", None),
            (5, "main", "cleanup", None),
            (6, "main", "sync", None),
        ],
    )


class CountingState:
    """Fake state store for a single key that counts the events read from it."""

    def __init__(self):
        self.joints = None
        self.lists = {}
        self.events_read = 0
        self.getValueState = self.getMapState = lambda *_: self
        self.updateValue = self.lists.__setitem__

    def get(self):
        return self.joints

    def update(self, value):
        self.joints = value

    def getValue(self, key):
        self.events_read += len(json.loads(self.lists.get(key, ["[]"])[0]))
        return self.lists.get(key)


def test_state_reads_per_batch_stay_bounded_with_late_and_duplicate_events():
    state = CountingState()
    processor = predecessors._PredecessorProcessor(passes_slices=False)
    rng = random.Random(3)
    processor.init(state)
    previous_by_id, read_counts = {}, []
    for batch_id in range(40):
        new_ids = [
            *range(1000 * batch_id, 1000 * (batch_id + 1), 5),
            *(rng.randrange(1000 * batch_id + 1) for _ in range(3)),
        ]
        duplicate_ids, state.events_read = (
            rng.sample(list(previous_by_id or new_ids), 2),
            0,
        )
        inserted = processor.insert(
            {event_id: str(event_id) for event_id in new_ids + duplicate_ids}
        )
        previous_by_id.update(
            (event_id, previous) for event_id, _, _, previous, _ in inserted
        )
        read_counts.append(state.events_read)
    assert previous_by_id == dict(
        zip(sorted(previous_by_id), [None, *map(str, sorted(previous_by_id))])
    )
    assert max(read_counts) <= 6 * (2 * predecessors.EVENTS_PER_LIST + 1) and sum(
        read_counts[30:]
    ) <= 1.1 * sum(read_counts[10:20])
