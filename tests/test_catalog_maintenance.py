"""Tests for ingest and sync job outputs, idempotency and recovery from interruptions."""

import json

import pytest
from pyspark.sql.functions import size

from chartroom.keys import CHART_KEY, REPO_KEY
from chartroom.operators import sync as sync_operators
from chartroom.plans import catalog, ingest, repositories, sync
from chartroom.sources.cluster_lists import cluster_objects
from chartroom.sources.tables import CommitLog, read_table, read_tables
from chartroom.sources.workspace import Workspace
from tests import awkward
from tests.support import assert_same_rows, collect_column, collect_records

CATALOG_TABLES = ("repos", "charts", "chart_files")


def read_catalog_rows(spark, catalog_dir) -> list:
    return [
        (name, row)
        for name, df in zip(
            CATALOG_TABLES, read_tables(spark, str(catalog_dir), *CATALOG_TABLES)
        )
        for row in collect_records(df)
    ]


@pytest.fixture(scope="module")
def synced_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("synced"))
    sync.sync_catalog(spark, awkward_dir, output_dir)
    return output_dir


def test_sync_preserves_schemas(spark, awkward_dir, synced_dir):
    for name in CATALOG_TABLES:
        assert (
            read_table(spark, synced_dir, name).dtypes
            == read_table(spark, awkward_dir, name).dtypes
        )


def test_sync_is_idempotent(spark, awkward_dir, synced_dir):
    before = read_catalog_rows(spark, synced_dir)
    assert not any(
        collect_column(sync.sync_catalog(spark, awkward_dir, synced_dir), "synced")
    )
    assert_same_rows(read_catalog_rows(spark, synced_dir), before)


def test_sync_rewrites_only_changed_partitions_of_published_tables(
    spark, awkward_dir, synced_dir, tmp_path, small_partitions
):
    output_dir = str(tmp_path)
    with Workspace(spark, awkward_dir, output_dir) as workspace:
        workspace.write(**{name: workspace.read(name) for name in CATALOG_TABLES})
        for name in ("charts", "chart_files"):
            workspace.partition(name, REPO_KEY)
    before = CommitLog(spark, output_dir).tables
    synced_df = sync.sync_catalog(spark, awkward_dir, output_dir).where("synced")
    after = CommitLog(spark, output_dir).tables
    versions = zip(before["charts"].partitions, after["charts"].partitions)
    rewritten = {
        partition_id for partition_id, (old, new) in enumerate(versions) if old != new
    }
    assert rewritten == set(
        collect_column(
            synced_df.select(before["charts"].partition().alias("number")), "number"
        )
    )
    assert all(
        len(after[name].partitions) == small_partitions > len(rewritten)
        for name in ("charts", "chart_files")
    )
    assert_same_rows(
        read_catalog_rows(spark, output_dir), read_catalog_rows(spark, synced_dir)
    )


def test_interrupted_sync_produces_same_result_on_retry(
    spark, awkward_dir, synced_dir, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(sync_operators, "recorded_repos", simulate_failure)
        sync.sync_catalog(spark, awkward_dir, str(tmp_path))
    sync.sync_catalog(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        read_catalog_rows(spark, tmp_path), read_catalog_rows(spark, synced_dir)
    )


def test_sync_reports_failures_and_registers_only_synced_repos(spark, synced_dir):
    failed_repos, failed_packages, repos = read_tables(
        spark, synced_dir, "failed_repos", "failed_packages", "repos"
    )
    outcomes = {
        row["repo_name"]: row["outcome"] for row in collect_records(failed_repos)
    }
    assert (
        outcomes.items()
        >= {
            "down": "fetch_failed",
            "html": "invalid_index",
            "main": "no_charts",
        }.items()
    )
    assert {
        problem.split(":")[0] for problem in collect_column(failed_packages, "problem")
    } == {
        "no package URL",
        "download failed",
        "corrupt package",
    }
    assert_same_rows(
        repos.where("repo_namespace = 'new'").select("repo_name", "url"),
        [("one", awkward.REPO_URL)],
    )


def test_rebuild_matches_incremental_sync_and_resets_files_and_checksums(
    spark, sample_dir, tmp_path
):
    output_dir = str(tmp_path)
    icon_columns = ("raw_icon", "icon_content_type")
    synced_df = sync.sync_catalog(spark, sample_dir, output_dir).where("synced")
    incremental_df = read_table(spark, output_dir, "charts").drop(*icon_columns)
    sync.rebuild_catalog(spark, sample_dir, output_dir)
    repos, rebuilt_df, chart_files = read_tables(spark, output_dir, *CATALOG_TABLES)
    assert_same_rows(
        *(
            charts.join(synced_df, CHART_KEY, "left_semi")
            for charts in (rebuilt_df.drop(*icon_columns), incremental_df)
        )
    )
    assert chart_files.isEmpty()
    assert_same_rows(
        repos.where("checksum IS NOT NULL").select(CHART_KEY[:2]),
        rebuilt_df.select(CHART_KEY[:2]).distinct(),
    )


def test_chart_file_sync_is_idempotent(spark, awkward_dir, tmp_path):
    first, second = (
        collect_column(
            sync.sync_chart_files(spark, awkward_dir, str(tmp_path)), "change"
        )
        for _ in range(2)
    )
    assert set(first) == {"inserted", "replaced", "kept"}
    assert second == ["kept"] * len(first)


def test_icon_sync_updates_only_icon_columns(spark, awkward_dir, tmp_path):
    sync.sync_chart_icons(spark, awkward_dir, str(tmp_path))
    before_df, after_df = (
        read_table(spark, str(catalog_dir), "charts")
        for catalog_dir in (awkward_dir, tmp_path)
    )
    assert after_df.columns == before_df.columns
    assert_same_rows(
        *(
            charts.drop("raw_icon", "icon_content_type")
            for charts in (after_df, before_df)
        )
    )


def test_delete_cascades_within_namespace_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    repositories.delete_repos(spark, awkward_dir, str(tmp_path))
    after = read_catalog_rows(spark, tmp_path)
    assert {
        (name, row["repo_namespace"])
        for name, row in after
        if row["repo_name"] == "main"
    } == {(name, "a") for name in CATALOG_TABLES}
    assert not any(
        collect_column(
            repositories.delete_repos(spark, awkward_dir, str(tmp_path)), "deleted"
        )
    )
    assert_same_rows(read_catalog_rows(spark, tmp_path), after)


def test_rejected_repo_requests_include_reason(spark, awkward_dir, tmp_path):
    first, second = (
        collect_records(
            repositories.apply_repo_requests(spark, awkward_dir, str(tmp_path))
        )
        for _ in range(2)
    )
    assert_same_rows(second, first)
    rejected_df = read_table(spark, str(tmp_path), "rejected_repo_requests").orderBy(
        "request_id"
    )
    assert collect_column(rejected_df.where("repo_namespace = 'b'"), "rejection") == [
        "already_exists",
        "not_found",
        "not_found",
        "already_exists",
    ]
    assert set(
        collect_column(
            rejected_df.where("repo_name IS NULL OR repo_name = ''"), "rejection"
        )
    ) == {"no_name"}


def test_document_migration_is_lossless(spark, data_dir, tmp_path):
    ingest.migrate_catalog_documents(spark, data_dir, str(tmp_path))
    for name in ("charts", "chart_files"):
        assert_same_rows(
            read_table(spark, str(tmp_path), name), read_table(spark, data_dir, name)
        )


def test_malformed_documents_are_quarantined(spark, tmp_path):
    repo = {"namespace": "a", "name": "main"}
    valid_chart = {
        "ID": "main/db-2",
        "name": "db-2",
        "repo": repo,
        "chartVersions": [{"version": "1.0.0-rc.1"}],
    }
    malformed = [
        '{"ID": "cut',
        json.dumps({**valid_chart, "chartVersions": []}),
        json.dumps({**valid_chart, "keywords": 5}),
    ]
    (tmp_path / "charts.json").write_text(
        "\n".join([json.dumps(valid_chart), *malformed])
    )
    (tmp_path / "files.json").write_text(
        json.dumps({"ID": "main/db-2-1.0.0-rc.1", "Readme": "hello", "Repo": repo})
    )
    output_dir = str(tmp_path / "out")
    loaded_df = ingest.load_catalog_documents(
        spark,
        str(tmp_path),
        output_dir,
        chart_dir=f"{tmp_path}/charts.json",
        file_dir=f"{tmp_path}/files.json",
    )
    assert collect_column(loaded_df, "latest_readme") == ["hello"]
    assert sorted(
        collect_column(read_table(spark, output_dir, "unreadable_charts"), "unreadable")
    ) == sorted(malformed)
    assert read_table(spark, output_dir, "unreadable_chart_files").isEmpty()


def test_invalid_input_is_quarantined_with_reason(spark, awkward_dir, tmp_path):
    ingest.parse_indexes(spark, awkward_dir, str(tmp_path))
    ingest.unpack_packages(spark, awkward_dir, str(tmp_path))
    for valid_table, quarantine_table, count in (
        ("index_entries", "invalid_indexes", 4),
        ("package_members", "corrupt_packages", 3),
    ):
        valid_row_errors, quarantine_errors = (
            collect_column(df, "problem")
            for df in read_tables(spark, str(tmp_path), valid_table, quarantine_table)
        )
        assert valid_row_errors and not any(valid_row_errors)
        assert len(quarantine_errors) == count and all(quarantine_errors)


def test_cluster_lists_are_parsed_into_typed_tables(spark, awkward_dir, tmp_path):
    ingest.read_cluster_lists(spark, awkward_dir, str(tmp_path))
    pages_df = read_table(spark, awkward_dir, "cluster_lists")
    for kind in ("ServiceInstance", "Namespace", "AppRepository"):
        assert_same_rows(
            read_table(spark, str(tmp_path), f"cluster_{kind}"),
            cluster_objects(pages_df, kind),
        )
    assert read_table(spark, str(tmp_path), "unreadable_pages").count() == 5


def test_jobs_accept_file_directories_instead_of_tables(spark, awkward_dir, tmp_path):
    def make_page(labels: dict) -> bytes:
        return json.dumps(
            {"items": [awkward.item("a", metadata={"labels": labels})]}, indent=2
        ).encode()

    for path, content in {
        "a/main/index.yaml": b"entries: {}",
        "pool/web-1.tgz": awkward.make_package(("web/values.yaml", "a: 1")),
        "Namespace/page-9.json": make_page({}),
        "Namespace/page-10.json": make_page({"newest": "yes"}),
    }.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    source_dir = str(tmp_path)
    validated_df = repositories.validate_repos(spark, awkward_dir, index_dir=source_dir)
    assert_same_rows(
        validated_df.where("verdict = 'ok'").select(
            "repo_namespace", "repo_name", "size_bytes"
        ),
        [("a", "main", 11)],
    )
    assert collect_column(
        ingest.unpack_packages(spark, awkward_dir, package_dir=source_dir), "path"
    ) == ["web/values.yaml"]
    objects_df = ingest.read_cluster_lists(spark, awkward_dir, export_dir=source_dir)
    assert_same_rows(
        objects_df.select("kind", "name", "copies", "n_labels"),
        [("Namespace", "a", 2, 1)],
    )


def test_list_charts_filters_and_paginates(spark, awkward_dir):
    def list_chart_ids(**options) -> list:
        return collect_column(
            catalog.list_charts(spark, awkward_dir, **options).orderBy("position"),
            "chart_id",
        )

    assert list_chart_ids(repo_name="main") == [
        "main/emptied",
        "main/retired",
        "main/web",
    ]
    assert list_chart_ids(
        repo_name="main", show_duplicates=True, page=99, page_size=3
    ) == ["main/web"]
    assert list_chart_ids(
        repo_namespace="b", repo_name="main", page=0, page_size=0
    ) == ["main/web"]
    assert list_chart_ids(repo_name="none") == []


def test_show_duplicates_includes_mirrored_charts(spark, awkward_dir):
    for job, predicate in (
        (catalog.search_charts, "pattern = '^web$' AND scope = ''"),
        (catalog.find_charts, "app_version = '1'"),
    ):
        assert [
            job(spark, awkward_dir, show_duplicates=enabled).where(predicate).count()
            for enabled in (False, True)
        ] == [2, 3]


def test_get_assets_includes_content_when_requested(spark, awkward_dir):
    readmes_df = catalog.get_assets(spark, awkward_dir, with_content=True).where(
        "found AND action = 'readme'"
    )
    assert sorted(collect_column(readmes_df, "content")) == [
        "# Größe\r\n".encode(),
        b"stale",
    ]


def test_maintainers_of_configured_repos_link_to_github(spark, awkward_dir):
    report_df = catalog.catalog_report(spark, awkward_dir, github_repos=["main"])
    links = collect_column(
        report_df.where(size("maintainer_links") > 0), "maintainer_links"
    )
    assert links == [["https://github.com/Zoë", "mailto:x@example.test", "", ""]]
