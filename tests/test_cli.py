import re
from pathlib import Path

import pytest

from chartroom import cli
from chartroom.jobs import JOBS
from chartroom.sources.tables import read_table
from tests.support import assert_same_rows, collect_column, sql_result


@pytest.fixture
def run(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_job(job: str, *options: str, input_dir: str = awkward_dir) -> str:
        cli.main([job, "--input", input_dir, "--output", str(tmp_path), *options])
        return str(tmp_path)

    return run_job


@pytest.mark.parametrize("job", JOBS)
def test_every_job_has_help_text(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    assert JOBS[job].__doc__.split()[0] in capsys.readouterr().out


def test_report_is_published_exported_and_printed(
    spark, awkward_dir, run, tmp_path, capsys
):
    output_dir = run(
        "release_updates", "--json", str(tmp_path / "export"), "--show", "1"
    )
    expected = sql_result(awkward_dir, "release_updates")
    assert_same_rows(read_table(spark, output_dir, "release_updates"), expected)
    assert spark.read.json(str(tmp_path / "export")).count() == len(expected)
    assert "up_to_date" in capsys.readouterr().out


def test_job_reads_upstream_job_output(spark, run):
    catalog_dir = run("rebuild_catalog")
    run(
        "list_charts",
        "--repo-name",
        "main",
        "--page",
        "2",
        "--page-size",
        "1",
        "--show-duplicates",
        input_dir=catalog_dir,
    )
    assert collect_column(
        read_table(spark, catalog_dir, "chart_listing"), "latest_version"
    ) == ["3.0.0-rc.10"]


def test_list_and_mapping_options(spark, run):
    output_dir = run(
        "list_releases",
        "--status-queries",
        "pending",
        "failed",
        "--namespace",
        "b",
        "--limit",
        "5",
    )
    assert sorted(
        collect_column(read_table(spark, output_dir, "list_releases"), "status")
    ) == ["FAILED", "PENDING_ROLLBACK"]
    run("get_values", "--settings", '{"/image/tag": "null"}')
    assert set(
        collect_column(read_table(spark, output_dir, "get_values"), "value_json")
    ) == {'"old"', "null"}


def test_published_table_can_be_exported_as_plain_parquet(spark, run, tmp_path, caplog):
    output_dir = run("parse_indexes")
    assert f"published index_entries, invalid_indexes in {output_dir}" in caplog.text
    run(
        "export_table",
        "--table",
        "invalid_indexes",
        "--parquet",
        str(tmp_path / "plain"),
        input_dir=output_dir,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "plain")),
        read_table(spark, output_dir, "invalid_indexes"),
    )


def test_conf_option_requires_key_value_pairs():
    command = ["dedup_charts", "--input", "in", "--output", "out", "--conf", "a=b=c"]
    assert cli.build_parser().parse_args(command).conf == [("a", "b=c")]
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([*command, "--conf", "bare"])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert re.findall(r"^- `(\w+)`: ", readme, re.MULTILINE) == list(JOBS)
