"""Compare the values jobs with brute-force references on random documents, edits and schemas with ambiguous keys."""

import json
import random

import pytest
import yaml

from chartroom.jobs import JOBS
from tests import awkward
from tests.bruteforce import documents, values
from tests.bruteforce.schemas import is_valid
from tests.bruteforce.tables import Tables
from tests.support import assert_same_rows, collect_records, write_tables

N_CASES = 400
KEYS = [
    "a",
    "b",
    "0",
    "",
    "a/b",
    "~#0",
    "a.b",
    "items",
    "properties",
    "required",
    "dependencies",
    "é",
]
SCALARS = [None, True, False, 0, 2, 2.5, -3, "", "a", "ab", "two\nlines", "- é: #"]
TYPES = ["object", "array", "string", "number", "integer", "boolean", "null"]


class RandomCaseGenerator(random.Random):
    def some(self, factory, most: int = 3, least: int = 0) -> list:
        return [factory() for _ in range(self.randint(least, most))]

    def key(self) -> str:
        return self.choice(KEYS[:2] * 4 + KEYS)

    def mapping(self, factory) -> dict:
        return dict(self.some(lambda: (self.key(), factory()), most=4))

    def value(self, depth: int = 2):
        container_factories = [self.some, self.mapping] * (depth > 0)
        make_container = self.choice([*container_factories, None, None])
        return (
            make_container(lambda: self.value(depth - 1))
            if make_container
            else self.choice(SCALARS)
        )

    def document(self) -> str:
        dump_options = {
            "default_flow_style": self.choice([False, None]),
            "indent": self.choice([2, 4]),
        }
        return yaml.safe_dump(
            self.mapping(self.value),
            sort_keys=False,
            allow_unicode=True,
            **dump_options,
        )

    def edit(self) -> dict:
        path = self.some(lambda: self.choice([self.key(), self.key(), "1"]), least=1)
        return awkward.edit(
            self.choice(["set", "delete"]), path, json.dumps(self.value(1))
        )

    def schema(self, depth: int = 3):
        def make_subschema():
            return (
                self.schema(depth - 1)
                if self.random() < 0.9
                else self.choice([True, False])
            )

        assertions = {
            "type": lambda: self.choice(TYPES),
            "enum": lambda: self.some(lambda: self.value(1), most=6),
            "const": lambda: self.value(0),
            "pattern": lambda: self.choice(["^a", "b$"]),
            "required": lambda: self.some(self.key, most=1),
            "uniqueItems": lambda: True,
            **dict.fromkeys(
                [
                    "minimum",
                    "exclusiveMinimum",
                    "minLength",
                    "minItems",
                    "minProperties",
                ],
                lambda: 1,
            ),
            **dict.fromkeys(
                ["maximum", "multipleOf", "maxLength", "maxItems", "maxProperties"],
                lambda: 2,
            ),
        }
        applicators = {
            "properties": lambda: self.mapping(make_subschema),
            "patternProperties": lambda: {"^a": make_subschema()},
            "dependencies": lambda: {
                self.key(): self.choice([make_subschema(), [self.key()]])
            },
            "items": lambda: self.choice(
                [make_subschema(), self.some(make_subschema), {"$ref": "#"}]
            ),
            **dict.fromkeys(
                ["allOf", "anyOf", "oneOf"], lambda: self.some(make_subschema, least=1)
            ),
            **dict.fromkeys(
                [
                    "additionalProperties",
                    "additionalItems",
                    "contains",
                    "propertyNames",
                ],
                make_subschema,
            ),
            **dict.fromkeys(["not", "if", "then", "else"], make_subschema),
        }
        keywords = self.sample(list(assertions), 1)
        if depth:
            keywords += [
                self.choice(["properties", "items"]),
                *self.sample(list(applicators), self.randint(0, 2)),
            ]
        return {keyword: (assertions | applicators)[keyword]() for keyword in keywords}


@pytest.fixture(scope="module")
def random_dir(spark, tmp_path_factory):
    """For each case, write a chart with two versions, a release of the older version and an upgrade request."""
    generator = RandomCaseGenerator(7)
    tables = {
        **awkward.TABLES,
        "charts": [],
        "chart_files": [],
        "releases": [],
        "release_ops": [],
    }
    for case_id in range(N_CASES):
        name = f"c{case_id}"
        path = f"a/r{case_id}"
        schema = json.dumps(generator.schema())
        versions = [awkward.version(version, app="1") for version in ("2.0.0", "1.0.0")]
        old_defaults, new_defaults, config, requested_values = (
            generator.document() for _ in range(4)
        )
        request = {
            "op_id": case_id,
            "chart_name": name,
            "values_yaml": requested_values,
            "edits": generator.some(generator.edit),
        }
        tables["charts"].append(awkward.make_chart("a/main", name, *versions))
        tables["chart_files"].append(
            awkward.files("a/main", name, "1.0.0", values=old_defaults)
        )
        tables["chart_files"].append(
            awkward.files("a/main", name, "2.0.0", values=new_defaults, schema=schema)
        )
        tables["releases"].append(
            awkward.revision(
                path, 1, chart_name=name, chart_values=old_defaults, config=config
            )
        )
        tables["release_ops"].append(awkward.make_operation("upgrade", path, **request))
    return write_tables(tmp_path_factory.mktemp("random"), **tables)


@pytest.fixture(scope="module")
def reports(spark, random_dir, in_background):
    return in_background(lambda job: collect_records(JOBS[job](spark, random_dir)))


def as_json(values_yaml: str) -> str:
    return documents.canonical(documents.load_values(values_yaml))


@pytest.mark.parametrize(
    "job",
    [
        "flatten_values",
        "patch_values",
        "diff_values",
        "diff_values_text",
        "rebase_values",
        "rebase_conflicts",
        "customised_settings",
        "validate_values",
    ],
)
def test_job_matches_brute_force(reports, random_dir, job):
    expected = list(getattr(values, job)(Tables(random_dir)))
    assert len(expected) > N_CASES / 10
    assert_same_rows(reports[job].result(), expected)


@pytest.mark.parametrize("job", ["render_values"])
def test_values_round_trip_through_flatten_and_render(reports, random_dir, job):
    rendered = [
        (row["release_name"], row["values_json"], as_json(row["values_yaml"]))
        for row in reports[job].result()
    ]
    expected = [
        (row.release_name, as_json(row.config), as_json(row.config))
        for row in Tables(random_dir).releases
    ]
    assert_same_rows(rendered, expected)


@pytest.mark.parametrize("job", ["validate_values_full_schema"])
def test_full_validation_matches_recursive_validator(reports, random_dir, job):
    tables = Tables(random_dir)
    schemas = {
        row.chart_name: documents.load_json(row.schema_json)
        for row in tables.chart_files
        if row.schema_json
    }
    expected = {
        op.op_id: is_valid(
            documents.load_values(op.values_yaml),
            schemas[op.chart_name],
            schemas[op.chart_name],
        )
        for op in tables.release_ops
    }
    assert N_CASES / 5 < sum(expected.values()) < N_CASES * 4 / 5
    assert_same_rows(
        [(row["op_id"], row["verdict"] == "valid") for row in reports[job].result()],
        expected.items(),
    )
