"""Tests for user-supplied regular expressions in searches and schemas. The input strings are synthetic."""

import json
import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from chartroom.jobs import JOBS
from chartroom.operators.search import search_charts
from chartroom.sources.tables import read_table, read_tables
from tests import awkward
from tests.support import (
    assert_same_rows,
    collect_column,
    explain_plan,
    collect_records,
    write_tables,
)

BASE64 = "^([A-Za-z0-9+/=]|\n)*$"
LONG_VALUE = "QUJD" * 25_000
# Alternates characters of one and two UTF-16 code units, which makes Java recurse even for a bounded quantifier.
MIXED_WIDTH_VALUE = "a😀" * 20_000
# Catastrophic backtracking: this pattern requires a backtracking engine and would take 2 ** 60 steps on this input.
ENDLESS, TRAP = r"^(a|a)+\1$", "a" * 60 + "?"
SCHEMA = {
    "properties": {
        "bundle": {"pattern": BASE64},
        "name": {"pattern": "^[a-z]+$"},
        "note": {"pattern": "^.{1,65536}$"},
        "token": {"pattern": r"^\S+$"},
        "nested": {"pattern": "^(a+)+$"},
        "twice": {"pattern": ENDLESS},
        "negated": {"not": {"pattern": ENDLESS}},
        "keyed": {"not": {"patternProperties": {ENDLESS: False}}},
    },
    "patternProperties": {"^(Q|U|J|D)+$": {"type": "null"}},
    "additionalProperties": False,
}
# Each case is (values, violations from quick validation, violations from full validation).
VALUES = [
    ({"bundle": LONG_VALUE, "name": "abc"}, [], []),
    ({"bundle": LONG_VALUE + "!"}, ["/bundle pattern"], ["/bundle pattern"]),
    ({"name": "abc\n"}, ["/name pattern"], ["/name pattern"]),
    ({"name": "abc\r"}, ["/name pattern"], ["/name pattern"]),
    ({LONG_VALUE: 1}, [], [f"/{LONG_VALUE} type"]),
    ({"note": MIXED_WIDTH_VALUE, "token": "a\x85b", "twice": "aaa"}, [], []),
    ({"note": MIXED_WIDTH_VALUE * 2}, ["/note pattern"], ["/note pattern"]),
    ({"token": "a\xa0b"}, ["/token pattern"], ["/token pattern"]),
    ({"nested": TRAP}, ["/nested pattern"], ["/nested pattern"]),
    ({"twice": TRAP}, ["/twice pattern"], ["/twice pattern"]),
    ({"negated": TRAP}, [], ["/negated not", "/negated pattern"]),
    ({"keyed": {TRAP: 1}}, [], ["/keyed not", f"/keyed/{TRAP} pattern"]),
]
# Exclude the long-key case: parameters arrive in JSON pages, and Spark cannot parse a JSON key that long.
PARAMETERS = {n: case for n, case in enumerate(VALUES) if LONG_VALUE not in case[0]}
SEARCHES = {
    r"(\w|\s)*!": ["loud"],
    r"^(\w|\s)*$": ["loud", "quiet", "trap", "uneven", "web"],
    "[[:upper:]]eb": ["web"],
    "(?P<n>web)": ["web"],
    "{{ name": ["web"],
    "^(word )+\\z": ["quiet"],
    "(web": [],
    "(?P<chart_name>web)": ["web"],
    r"(e)v\g1": ["uneven"],
    "^.{30000,65000}$": ["uneven"],
    r"^(a+)+\?$": ["trap"],
    "^(a|aa)+$": [],
    ENDLESS: [None],
}


@pytest.fixture(scope="module")
def pattern_dir(spark, tmp_path_factory):
    descriptions = {
        "loud": "word " * 4000 + "!",
        "quiet": "word " * 1000,
        "web": "Web 2 {{ name }} server",
    }
    descriptions |= {"trap": TRAP, "uneven": MIXED_WIDTH_VALUE}
    versions = awkward.version("2.0.0", None, "2"), awkward.version("1.0.0", None, "1")
    configs = [json.dumps(values) for values, _, _ in VALUES]
    service_plan = {
        "metadata": {"name": "plan"},
        "spec": {"instanceCreateParameterSchema": SCHEMA},
    }
    specs = {
        n: {"clusterServicePlanRef": {"name": "plan"}, "parameters": case[0]}
        for n, case in PARAMETERS.items()
    }
    instances = [
        {"metadata": {"name": f"i{n}", "namespace": "a"}, "spec": spec}
        for n, spec in specs.items()
    ]
    instance_pages = [
        (n, "ServiceInstance", json.dumps({"items": [item]}))
        for n, item in enumerate(instances, 1)
    ]
    tables = {
        "charts": [
            awkward.make_chart(
                "a/main",
                name,
                versions[0] | {"digest": name},
                versions[1],
                description=text,
            )
            for name, text in descriptions.items()
        ],
        "catalog_requests": [
            {"request_id": n, "action": "search", "pattern": pattern}
            for n, pattern in enumerate(SEARCHES)
        ],
        "chart_files": [
            awkward.files("a/main", "web", "2.0.0", schema=json.dumps(SCHEMA))
        ],
        "release_ops": [
            awkward.make_operation("install", "a/new", op_id=n, values_yaml=text)
            for n, text in enumerate(configs)
        ],
        "releases": [
            awkward.revision(f"a/r{n}", 1, config=text)
            for n, text in enumerate(configs)
        ],
        "cluster_lists": [
            (0, "ClusterServicePlan", json.dumps({"items": [service_plan]})),
            *instance_pages,
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("patterns"), **(awkward.TABLES | tables)
    )


@pytest.fixture(scope="module")
def reports(spark, pattern_dir, in_background):
    return in_background(lambda job: collect_records(JOBS[job](spark, pattern_dir)))


def test_failed_searches_are_written_with_failure_reason(spark, pattern_dir, tmp_path):
    JOBS["search_charts"](spark, pattern_dir, str(tmp_path))
    expected = [
        ("(web", "", "invalid", "missing )"),
        (ENDLESS, "", "abandoned", "ran out of time on the chart a/main/trap"),
    ]
    assert_same_rows(read_table(spark, str(tmp_path), "failed_searches"), expected)


def test_validation_distinguishes_regex_timeout_from_mismatch(
    spark, pattern_dir, tmp_path
):
    JOBS["validate_values"](spark, pattern_dir, str(tmp_path))
    violations_df = read_table(spark, str(tmp_path), "value_violations").where(
        "path IN ('/nested', '/twice')"
    )
    expected = [
        'must match "^(a+)+$"',
        f"could not be checked in time against {json.dumps(ENDLESS)}",
    ]
    assert_same_rows(collect_column(violations_df, "message"), expected)


def test_pattern_without_trigrams_filters_candidate_pairs_before_shuffle(
    spark, sample_dir
):
    charts_df, requests_df = read_tables(
        spark, sample_dir, "charts", "catalog_requests"
    )
    plan_lines = explain_plan(
        search_charts(charts_df, requests_df.where("action = 'search'")).answers
    ).splitlines()
    assert not any("Python" in line for line in plan_lines)
    union_index = next(
        index for index, line in enumerate(plan_lines) if "Union" in line
    )
    block_join_index = next(
        index
        for index, line in enumerate(plan_lines)
        if "Join" in line and "block" in line
    )
    post_join_lines = [
        line
        for line in plan_lines[union_index:block_join_index]
        if not line.lstrip().startswith(":")
    ]
    assert sum(
        "Exchange" in line for line in plan_lines[:union_index]
    ) == 1 and not any("Exchange" in line for line in post_join_lines)


@pytest.fixture(
    params=[("web", "^w.b$"), ("web(x|y)*", "^(w|e|b)+$")], ids=["cheap", "costly"]
)
def web_searches(spark, tmp_path, request):
    """Return the input directory and expected rows for patterns with and without a trigram, each in two scopes."""
    chart_keys = [("a/main", "web"), ("b/main", "web"), ("b/main", "queue")]
    charts = [
        awkward.make_chart(repo, name, awkward.version("1.0.0", digest=name))
        for repo, name in chart_keys
    ]
    scopes = [{}, {"repo_namespace": "b", "repo_name": "main"}]
    searches = [
        {"action": "search", "pattern": pattern, **scope}
        for pattern in request.param
        for scope in scopes
    ]
    requests = [{"request_id": n, **search} for n, search in enumerate(searches)]
    matches = [
        ("", "a", "main", "web", "1.0.0"),
        ("b/main", "b", "main", "web", "1.0.0"),
    ]
    expected = [(pattern, *row) for pattern in request.param for row in matches]
    return write_tables(tmp_path, charts=charts, catalog_requests=requests), expected


def test_search_broadcasts_only_hash_slots_even_for_small_inputs(
    spark, web_searches, monkeypatch
):
    (input_dir, expected), plans = web_searches, []

    def write_and_record(writer, path, original_write=DataFrameWriter.parquet):
        plans.append(explain_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    assert_same_rows(JOBS["search_charts"](spark, input_dir), expected)
    broadcast_joins = re.findall(r"Broadcast\w+Join .*", "\n".join(plans))
    assert len(broadcast_joins) == 1 and "[slot#" in broadcast_joins[0]


def test_trigram_hash_collisions_do_not_change_results(
    spark, web_searches, monkeypatch
):
    input_dir, expected = web_searches
    monkeypatch.setattr("chartroom.operators.search.TRIGRAM_SLOTS", 1)
    assert_same_rows(JOBS["search_charts"](spark, input_dir), expected)
