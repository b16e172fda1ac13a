"""Wide, deeply nested and very large documents are processed without truncation."""

import json
from hashlib import sha256

import pytest

from chartroom.jobs import JOBS
from chartroom.operators import differences
from chartroom.operators.value_changes import diff_values
from chartroom.sources.tables import read_table
from tests import awkward
from tests.expected import expected_rows
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    collect_records,
    write_tables,
)

N_ENTRIES = 4000


def make_settings_yaml(even_value: int) -> str:
    return "".join(
        f"key{number}: {{size: {0 if number % 2 else even_value}}}\n"
        for number in range(N_ENTRIES)
    )


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    numbers = range(N_ENTRIES)
    index = "entries:\n  web:\n" + "".join(
        f"  - version: 1.{number}.0\n" for number in numbers
    )
    manifest = "".join(
        awkward.make_manifest("Service", f"web{number}") for number in numbers
    )
    schema = json.dumps(
        {
            "properties": {
                f"key{number}": {"type": "string", "form": True} for number in numbers
            }
        }
    )
    release = awkward.revision(
        "a/shop", 1, config=make_settings_yaml(3), manifest=manifest
    )
    return write_tables(
        tmp_path_factory.mktemp("large"),
        **{
            **awkward.TABLES,
            "index_fetches": [{"fetch_id": 1, **awkward.make_fetch("a/main", index)}],
            "chart_files": [
                awkward.files("a/main", "web", "1.0.0", values=make_settings_yaml(1)),
                awkward.files(
                    "a/main",
                    "web",
                    "2.0.0",
                    values=make_settings_yaml(2),
                    schema=schema,
                ),
            ],
            "releases": [release],
            "release_ops": [
                awkward.make_operation(
                    "upgrade", "a/shop", op_id=1, values_yaml=make_settings_yaml(4)
                )
            ],
        },
    )


@pytest.fixture(scope="module")
def reports(spark, large_dir, in_background):
    return in_background(lambda job: collect_records(JOBS[job](spark, large_dir)))


@pytest.mark.parametrize(
    "job",
    [
        "rank_versions",
        "catalog_changes",
        "manifest_objects",
        "flatten_values",
        "diff_values",
        "rebase_conflicts",
        "form_params",
    ],
)
def test_job_matches_brute_force(reports, large_dir, job):
    expected = expected_rows(large_dir, job)
    assert len(expected) >= N_ENTRIES / 2
    assert_same_rows(reports[job].result(), expected)


def test_flatten_and_diff_handle_many_aliases_and_deep_nesting(spark, tmp_path):
    long_text = "x" * 20_000
    configs = {
        "aliased": f"a: &block {long_text}\nb: [{', '.join(['*block'] * 200)}]",
        "deep": "a: " + "[" * 1100 + "]" * 1100,
    }
    releases = [
        awkward.revision(f"a/{name}", 1, config=text) for name, text in configs.items()
    ]
    upgrades = [
        awkward.make_operation(
            "upgrade", f"a/{name}", op_id=len(name), values_yaml=text + "\nc: 1"
        )
        for name, text in configs.items()
    ]
    input_dir = write_tables(
        tmp_path, releases=releases, release_ops=upgrades, chart_files=[]
    )
    nodes_df = JOBS["flatten_values"](spark, input_dir).select(
        "release_name", "path", "value_json", "n_children"
    )
    expected = [
        *(
            ("aliased", "", None, 2),
            ("aliased", "/b", None, 200),
            ("deep", "", None, 1),
        ),
        *(
            ("aliased", path, f'"{long_text}"', None)
            for path in ["/a", *(f"/b/{index}" for index in range(200))]
        ),
        *(
            ("deep", "/a" + "/0" * depth, None, int(depth < 1099))
            for depth in range(1100)
        ),
    ]
    assert_same_rows(nodes_df, expected)
    assert_same_rows(
        JOBS["diff_values"](spark, input_dir),
        [(op_id, "/c", "add", None, "1") for op_id in (4, 7)],
    )


@pytest.fixture(scope="module")
def aliased_dir(spark, tmp_path_factory):
    """Write a release and a request whose YAML values expand from a few hundred bytes to twelve million nodes."""
    nested_yaml = awkward.make_nested_alias_yaml(7)
    enum_properties = dict.fromkeys(
        ["l2", "l6"], {"enum": [json.loads(expanded_alias_json(2))]}
    )
    schema = json.dumps(
        {
            "properties": {
                "size": {"form": True, "maximum": 2},
                "l0": {"form": True},
                **enum_properties,
            }
        }
    )
    tables = {
        "chart_files": [
            awkward.files("a/main", "web", "1.0.0", values="size: 1"),
            awkward.files(
                "a/main", "web", "2.0.0", values="size: 1\ntag: new", schema=schema
            ),
        ],
        "releases": [awkward.revision("a/shop", 1, config=nested_yaml + "size: 2")],
        "release_ops": [
            awkward.make_operation(
                "upgrade", "a/shop", op_id=1, values_yaml=nested_yaml + "size: 3"
            )
        ],
    }
    return write_tables(tmp_path_factory.mktemp("aliased"), **(awkward.TABLES | tables))


def expanded_alias_json(level: int, leaf: str = "1") -> str:
    return (
        f"[{','.join([expanded_alias_json(level - 1, leaf) if level else leaf] * 10)}]"
    )


def test_unchanged_aliased_subtrees_are_not_expanded_or_reported(spark, aliased_dir):
    assert_same_rows(
        JOBS["diff_values"](spark, aliased_dir), [(1, "/size", "replace", "2", "3")]
    )
    params_df = JOBS["form_params"](spark, aliased_dir).select("path", "value_json")
    assert_same_rows(params_df, [("/size", "3"), ("/l0", expanded_alias_json(0))])


def test_rebase_preserves_aliased_subtrees(spark, aliased_dir):
    expected_json = (
        "{"
        + "".join(f'"l{level}":{expanded_alias_json(level)},' for level in range(7))
        + '"size":2,"tag":"new"}'
    )
    rebased_df = JOBS["rebase_values"](spark, aliased_dir).selectExpr(
        "n_changes", "sha2(values_json, 256)"
    )
    assert_same_rows(rebased_df, [(8, sha256(expected_json.encode()).hexdigest())])


def test_aliased_subtrees_are_validated_only_to_schema_depth(spark, aliased_dir):
    assert_same_rows(
        JOBS["validate_values"](spark, aliased_dir),
        [(1, "invalid", ["/l6 enum", "/size maximum"])],
    )
    assert collect_column(JOBS["upgrade_plan"](spark, aliased_dir), "violations") == [1]


@pytest.mark.parametrize("inline_bytes", [0, 1 << 20])
def test_diff_reports_subtree_change_at_every_alias(spark, monkeypatch, inline_bytes):
    monkeypatch.setattr(differences, "_INLINE_BYTES", inline_bytes)
    long_text = "x" * 2000
    old, new = (f"a: &a {{text: {long_text}, n: {n}}}\nb: [*a, *a]" for n in (1, 2))
    pairs = [
        (1, old, new),
        (2, old, old.replace("*a]", "5]")),
        (3, f"t: {long_text}", f"t: {long_text}y"),
        (4, old, "["),
    ]
    expected = [
        *((1, f"{path}/n", "replace", "1", "2") for path in ("/a", "/b/0", "/b/1")),
        (2, "/b/1", "replace", f'{{"n":1,"text":"{long_text}"}}', "5"),
        (3, "/t", "replace", f'"{long_text}"', f'"{long_text}y"'),
        (4, "", "invalid", None, None),
    ]
    assert_same_rows(
        diff_values(
            make_df(spark, "id int, old_text string, new_text string", pairs), ["id"]
        ),
        expected,
    )


def test_oversized_readme_fails_only_its_own_package(spark, tmp_path):
    packages = {
        "huge": awkward.make_padded_package(2100, path="web/README.md"),
        "replaced": awkward.make_padded_package(
            800, ("WEB/readme.md", "short"), path="web/README.md"
        ),
        "chunked": awkward.make_package(("web/README.md", "a" + "é" * (5 << 20) + "z")),
    }
    table_dir = write_tables(
        tmp_path,
        charts=[
            awkward.make_chart(
                "a/main",
                "web",
                *(awkward.version(name, url=f"{name}.tgz") for name in packages),
            )
        ],
        downloads=[
            (f"{awkward.REPO_URL}{name}.tgz", 200, None, content)
            for name, content in packages.items()
        ],
        chart_files=[],
    )
    chart_files_df = JOBS["sync_chart_files"](spark, table_dir, table_dir)
    readmes_df = chart_files_df.selectExpr(
        "version", "length(readme)", "replace(readme, 'é')"
    )
    assert_same_rows(
        readmes_df, [("replaced", 5, "short"), ("chunked", (5 << 20) + 2, "az")]
    )
    (failure,) = collect_records(read_table(spark, table_dir, "failed_packages"))
    assert (
        failure["version"] == "huge"
        and f"web/README.md they have {2100 << 20} bytes" in failure["problem"]
    )


def test_extracts_readme_from_package_over_one_gib(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        charts=[
            awkward.make_chart("a/main", "web", awkward.version("1.0.0", url="web.tgz"))
        ],
        downloads=[
            (
                awkward.REPO_URL + "web.tgz",
                200,
                None,
                awkward.make_padded_package(1100, ("web/README.md", "hello")),
            )
        ],
        chart_files=[],
    )
    assert collect_column(JOBS["sync_chart_files"](spark, input_dir), "readme") == [
        "hello"
    ]


def test_large_archive_member_is_listed_once_and_stored_in_chunks(spark, tmp_path):
    table_dir = write_tables(
        tmp_path,
        downloads=[
            ("web.tgz", 200, None, awkward.make_padded_package(9, ("web/empty", "")))
        ],
    )
    expected = [
        (
            "web.tgz",
            0,
            "web/padding",
            9 << 20,
            sha256(bytes(9 << 20)).hexdigest(),
            False,
        ),
        ("web.tgz", 1, "web/empty", 0, sha256().hexdigest(), False),
    ]
    assert_same_rows(JOBS["unpack_packages"](spark, table_dir, table_dir), expected)
    chunks_df = read_table(spark, table_dir, "package_members").selectExpr(
        "ordinal", "chunk", "length(content)"
    )
    assert_same_rows(
        chunks_df, [(0, 0, 4 << 20), (0, 1, 4 << 20), (0, 2, 1 << 20), (1, 0, 0)]
    )
