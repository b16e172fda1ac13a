"""Tests for version ranges, catalog history, vacuuming and sync preparation. All test data is synthetic."""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from chartroom.jobs import JOBS
from chartroom.sources.tables import read_table
from tests import awkward
from tests.bruteforce import catalog
from tests.bruteforce.tables import Tables
from tests.expected import expected_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_column,
    collect_records,
    write_tables,
)

VERSIONS = "0.9 1.2.0 v1.2.7 1.2.7+b 1.3.0-rc.1 1.3.0-rc.1.1 1.3.0 1.10.0 2.0.0-beta 10.0.0 nightly".split()
RANGES = {
    "~1.2": (3, "v1.2.7"),
    "^1.2.7": (4, "1.10.0"),
    "^0.1": (1, "0.9"),
    "1.3": (1, "1.3.0"),
    "> 1.3.0-rc.1 , <2.0.0-rc": (4, "2.0.0-beta"),
    ">1.3.0-rc.1, <2": (2, "1.10.0"),
    "<=1.3.0-rc.1": (5, "1.3.0-rc.1"),
    "~1.2 || ^1 || =1.3.0-rc.1": (6, "1.10.0"),
    ">2, <1": (0, None),
    "^1 || latest": (0, None),
    "*": (7, "10.0.0"),
    None: (7, "10.0.0"),
}


def index(*entries: tuple[str, str | None]) -> str:
    versions = [
        {"version": version, "digest": digest, "urls": [f"{version}.tgz"]}
        for version, digest in entries
    ]
    return json.dumps({"entries": {"web": versions}})


def test_resolved_ranges_match_expected_values_and_brute_force(spark, tmp_path):
    rng = random.Random(1)

    def make_random_range() -> str:
        operators = rng.choices(
            ["", "=", "<", "<=", ">", ">=", "~", "^"], k=rng.randint(1, 2)
        )
        return ", ".join(op + rng.choice(VERSIONS[:-1]) for op in operators)

    ranges = [
        *RANGES,
        *(
            " || ".join(make_random_range() for _ in range(rng.randint(1, 3)))
            for _ in range(400)
        ),
    ]
    fetch = {
        "fetch_id": 1,
        **awkward.make_fetch(
            "a/main", index(*((version, None) for version in VERSIONS))
        ),
    }
    data_dir = write_tables(tmp_path, index_fetches=[fetch])
    schema = "repo_namespace string, repo_name string, chart_name string, version_range string"
    pq.write_table(
        make_arrow_table(schema, [("a", "main", "web", spec) for spec in ranges]),
        tmp_path / "asked",
    )

    resolved = collect_records(
        JOBS["resolve_version_ranges"](
            spark, data_dir, requests_dir=f"{data_dir}/asked"
        )
    )
    results_by_range = {
        row["version_range"]: (row["n_matches"], row["resolved_version"])
        for row in resolved
    }
    assert {spec: results_by_range[spec] for spec in RANGES} == RANGES
    fetches = catalog.latest_fetches(Tables(data_dir))
    chart = ("a", "main", "web")
    assert_same_rows(
        resolved,
        [
            (*chart, spec, *catalog.resolve_range(fetches, chart, spec))
            for spec in ranges
        ],
    )


def test_history_tracks_added_republished_withdrawn_and_restored_versions(
    spark, tmp_path
):
    v1_only = index(("1", "a"))
    v1_and_v2 = index(("1", "a"), ("2", "b"), ("2", "ignored"))
    contents = [
        v1_only,
        v1_only,
        v1_and_v2,
        "not an index",
        index(("1", "a"), ("2", "c")),
        v1_only,
        v1_and_v2,
    ]
    fetches = [
        {
            "fetch_id": 10 * day,
            "fetched_at": awkward.START + timedelta(day),
            **awkward.make_fetch("a/main", content),
        }
        for day, content in enumerate(contents)
    ]
    history_df = JOBS["catalog_history"](
        spark, write_tables(tmp_path, index_fetches=fetches[::-1] * 2)
    )
    expected = [
        ("1", "a", 0, None, 6, "initial"),
        ("2", "b", 20, 40, 1, "added"),
        ("2", "c", 40, 50, 1, "republished"),
        ("2", "b", 60, None, 1, "restored"),
    ]
    assert_same_rows(
        history_df[
            "version", "digest", "from_fetch_id", "to_fetch_id", "n_fetches", "opened"
        ],
        expected,
    )


def test_vacuum_reports_totals_is_idempotent_and_preserves_imports_and_upgrades(
    spark, sample_dir, tmp_path
):
    output_dir = str(tmp_path)
    for name in ("charts", "releases"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")
    sizes = collect_column(
        JOBS["vacuum_chart_files"](spark, sample_dir, output_dir).where(
            "outcome = 'removed'"
        ),
        "size_bytes",
    )
    assert sizes and read_table(spark, output_dir, "vacuum_totals").first() == (
        len(sizes),
        sum(sizes),
    )
    assert "removed" not in collect_column(
        JOBS["vacuum_chart_files"](spark, sample_dir, output_dir), "outcome"
    )
    assert read_table(spark, output_dir, "chart_files").count() == len(
        Tables(sample_dir).chart_files
    ) - len(sizes)
    for job in ("pending_chart_files", "rebase_values"):
        assert_same_rows(JOBS[job](spark, output_dir), expected_rows(sample_dir, job))


def test_requested_repo_is_validated_against_latest_fetch_of_its_url(spark, tmp_path):
    expected = {
        awkward.REPO_URL.rstrip("/"): "ok",
        "https://new.example": "not_fetched",
        "nowhere": "bad_url",
    }
    requests = [
        awkward.make_repo("b/new", request_id=n, action="create_repo", repo_url=url)
        for n, url in enumerate(expected)
    ]
    fetches = [
        {"fetch_id": n, **awkward.make_fetch(f"a/r{n}", index(), status)}
        for n, status in enumerate([500, 200])
    ]
    data_dir = write_tables(
        tmp_path, catalog_requests=requests * 2, index_fetches=fetches
    )
    verdicts_df = JOBS["validate_repos"](spark, data_dir, requested=True).select(
        "request_id", "verdict"
    )
    assert_same_rows(verdicts_df, enumerate(expected.values()))


def test_sync_job_overrides_only_required_template_fields(spark, tmp_path):
    container = {
        "name": "mine",
        "resources": {"limits": {"cpu": 0.5}},
        "env": [{"name": "DB_PASSWORD", "value": None}],
    }
    spec = {
        "containers": [container, {"name": "proxy", "args": ["-v"]}],
        "nodeSelector": {"disk": "fast"},
        "volumes": "x",
    }
    template = {
        "metadata": {
            "labels": {"repo-name": "forged", "team": "t"},
            "annotations": {"a": "b"},
        },
        "spec": spec,
    }
    secret_refs = {
        "auth_header_ref": {"name": "login", "key": "header"},
        "custom_ca_ref": {"name": "ca", "key": "pem"},
    }
    data_dir = write_tables(
        tmp_path,
        repos=[
            awkward.make_repo("a/main", url="u", **secret_refs),
            awkward.make_repo("a/broken"),
        ],
    )
    templates = [
        ("a", "main", json.dumps(template)),
        ("a", "broken", "{"),
        ("a", "unknown", "{}"),
    ]
    pq.write_table(
        make_arrow_table(
            "repo_namespace string, repo_name string, template string", templates
        ),
        tmp_path / "own",
    )

    JOBS["build_sync_jobs"](
        spark,
        data_dir,
        data_dir,
        templates_dir=f"{data_dir}/own",
        image="i",
        database_args="--db",
    )
    jobs = {
        row["repo_name"]: row
        for row in collect_records(read_table(spark, data_dir, "sync_jobs"))
    }
    assert {name: job["bad_template"] for name, job in jobs.items()} == {
        "main": False,
        "broken": True,
    }
    secrets = {
        "DB_PASSWORD": {"name": "mongodb", "key": "mongodb-root-password"},
        "AUTHORIZATION_HEADER": {"name": "a-apprepo-main", "key": "header"},
    }
    sync_container = container | {
        "name": "sync",
        "image": "i",
        "command": ["/chart-sync"],
        "args": ["sync", "--db", "--namespace=a", "main", "u"],
        "env": container["env"]
        + [
            {"name": name, "valueFrom": {"secretKeyRef": key}}
            for name, key in secrets.items()
        ],
        "volumeMounts": [
            {
                "name": "ca",
                "mountPath": "/usr/local/share/ca-certificates",
                "readOnly": True,
            }
        ],
    }
    volume = {
        "name": "ca",
        "secret": {
            "secretName": "a-apprepo-main",
            "items": [{"key": "pem", "path": "ca.crt"}],
        },
    }
    assert json.loads(jobs["main"]["definition"])["spec"]["jobTemplate"]["spec"][
        "template"
    ] == {
        "metadata": {
            "labels": {"repo-name": "main", "repo-namespace": "a", "team": "t"},
            "annotations": {"a": "b"},
        },
        "spec": spec
        | {
            "restartPolicy": "OnFailure",
            "containers": [sync_container, spec["containers"][1]],
            "volumes": [volume],
        },
    }
