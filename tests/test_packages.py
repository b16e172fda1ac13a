"""Tests for package audits. The corrupt files are synthetic test data."""

from chartroom.plans.catalog import audit_packages
from tests import awkward
from tests.bruteforce import catalog
from tests.bruteforce.tables import Tables
from tests.support import assert_same_rows, collect_records, write_tables


def test_audit_matches_brute_force_and_reports_load_errors(spark, data_dir):
    rows = collect_records(audit_packages(spark, data_dir))
    assert all(
        bool(row.pop("problem")) == (row["verdict"] == "unloadable") for row in rows
    )
    assert_same_rows(rows, catalog.check_packages(Tables(data_dir)))


def test_audit_detects_digest_and_version_mismatches(spark, tmp_path):
    content = awkward.make_package(("web/Chart.yaml", "name: web\nversion: 1.10"))
    cases = {
        "a/right": (
            awkward.version("1.10", catalog.sha256(content), url="web.tgz"),
            "ok",
        ),
        "a/silent": (awkward.version("1.10", "", url="web.tgz"), "ok"),
        "a/tampered": (awkward.version("1.10", "other", url="web.tgz"), "wrong_digest"),
        "a/mislabelled": (
            awkward.version("1.1", catalog.sha256(content), url="web.tgz"),
            "wrong_chart",
        ),
    }
    input_dir = write_tables(
        tmp_path,
        charts=[
            awkward.make_chart(repo, "web", version)
            for repo, (version, _) in cases.items()
        ],
        downloads=[(awkward.REPO_URL + "web.tgz", 200, None, content)],
    )
    verdicts = {
        f"a/{row['repo_name']}": row["verdict"]
        for row in collect_records(audit_packages(spark, input_dir))
    }
    assert verdicts == {repo: verdict for repo, (_, verdict) in cases.items()}
