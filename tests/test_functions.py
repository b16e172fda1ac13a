import json
import random
import re
from datetime import UTC, datetime

from pyspark.sql.functions import col, lit

from chartroom.functions.errors import status_code
from chartroom.functions.json_objects import (
    is_json_object,
    json_number,
    parse_json_object,
    json_string,
    to_json_string,
)
from chartroom.functions.times import parse_instant, utc_date
from chartroom.functions.urls import package_url, resolve_url
from chartroom.functions.versions import is_parsable, is_strict, version_sort_key
from chartroom.operators.search import required_trigrams
from tests.support import collect_column, evaluate, make_df

# RFC 3986, section 5.4: references resolved against the base URI http://a/b/c/d;p?q.
RESOLVED_LINKS = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/../g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g/../h": "http://a/b/c/h",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
}


def assert_cases(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, list(cases)))) == cases


def test_versions_sort_by_precedence(spark):
    expected_order = (
        "0.9 1.0.0-2 1.0.0-10 1.0.0-RC1 1.0.0-alpha 1.0.0-alpha.1 1.0.0-alpha.beta 1.0.0-alpha-x 1.0.0-beta "
        "1.0.0-beta.2 1.0.0-beta.11 1.0.0-rc.1 1.0.0 v1.9.0+build 1.10 2016.03.1 18446744073709551616"
    ).split()
    versions_df = make_df(
        spark, "version string", [(version,) for version in sorted(expected_order)]
    )
    assert (
        collect_column(versions_df.orderBy(version_sort_key(col("version"))), "version")
        == expected_order
    )


def test_lenient_and_strict_version_validation(spark):
    parsable = {
        "1.2.3": True,
        "v1.2.3-0a.0+01": True,
        "1.0": False,
        "01.2.3": False,
        "1.2.3-rc.01": False,
    }
    unparsable = dict.fromkeys(
        [None, "", "nightly", "1.2.3.4", "1.2.3\n", " 1.2.3", "1.2.3-", "V1", "١.٢.٣"],
        False,
    )
    assert_cases(spark, is_strict, parsable | unparsable)
    assert_cases(spark, is_parsable, dict.fromkeys(parsable, True) | unparsable)


def test_resolve_url_follows_rfc_3986(spark):
    assert_cases(
        spark, lambda link: resolve_url(lit("http://a/b/c/d;p?q"), link), RESOLVED_LINKS
    )


def test_relative_package_urls_are_appended_to_repo_url(spark):
    cases = {
        "web.tgz": "http://host/team/web.tgz",
        "../../../web.tgz": "http://host/web.tgz",
        "a b/./web.tgz": "http://host/team/a b/web.tgz",
        "/pool/../web.tgz": "/pool/../web.tgz",
        "s3://bucket/web.tgz": "s3://bucket/web.tgz",
        None: None,
    }
    for repo_url in ("http://host/team", "http://host/team//"):
        assert_cases(
            spark, lambda url, base_url=repo_url: package_url(lit(base_url), url), cases
        )


def test_parse_instant_requires_timezone_and_truncates_to_microseconds(spark):
    instant = datetime(2024, 2, 29, 23, 0, 0, 999999, tzinfo=UTC)
    unparsable = dict.fromkeys(
        ["2024-03-01", "2024-03-01T00:00:00", "2023-02-29T00:00:00Z", "", None]
    )
    assert_cases(
        spark,
        parse_instant,
        {"2024-03-01t01:00:00.999999999+02:00": instant, **unparsable},
    )
    assert_cases(
        spark,
        lambda text: utc_date(parse_instant(text)).cast("string"),
        {"1969-12-31T23:59:59.5Z": "1969-12-31"},
    )


def test_only_well_formed_json_objects_are_accepted(spark):
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "5",
        "{",
        "{}}",
        "{},{}",
        "{} x",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":"\n"}',
    ]
    invalid += [
        '{"a":{"b":1}',
        '{"a":{"b":1},}',
        '{"a":{"b":1x}}',
        '{"a":{"b":01}}',
        '{"a":{"b":1}]',
        '{"a":{"b":}}',
    ]
    valid = [" {} ", '{"a":1,"a":[{}]}', '{"a":{"b":1}}', '{"a":{"b":"text"}}']
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_cases(spark, is_json_object, cases)
    assert_cases(
        spark,
        lambda text: parse_json_object(text, "a struct<b double>").isNotNull(),
        cases,
    )


def test_json_number_parses_only_numeric_literals(spark):
    assert_cases(
        spark,
        json_number,
        {
            "-1.5": -1.5,
            "1e+21": 1e21,
            **dict.fromkeys(['"5"', "true", "null", "[1]", None]),
        },
    )


def test_json_strings_round_trip(spark):
    texts = ["", "plain", "null", 'quote " and \\u001F', "\x1f\x0b\n\x7f/🙂"]
    literals = {text: json.dumps(text, ensure_ascii=False) for text in texts}
    assert_cases(spark, to_json_string, literals)
    assert_cases(
        spark,
        json_string,
        {literal: text for text, literal in literals.items()}
        | {"5": None, '["a"]': None},
    )


def test_error_messages_map_to_status_codes(spark):
    cases = {
        "a release named web already exists": 409,
        "Unauthorized: secret not found": 403,
        "no revision for release web": 404,
        'Release "web" failed': 422,
        "release web\nfailed": 418,
        None: 418,
    }
    assert_cases(spark, lambda message: status_code(message, default=418), cases)


def test_required_trigrams_are_extracted_from_patterns(spark):
    cases = {
        "cache": [["cac", "ach", "che"]],
        "^prox(y|ies)$": [["pro", "rox"]],
        "web|queue": [["web"], ["que", "ueu", "eue"]],
        r"[0-9]{2} node\.?": [[" no", "nod", "ode"]],
        "ab|cache": None,
        "(?i)cache": None,
        "": None,
        "(unclosed": None,
    }
    assert_cases(spark, required_trigrams, cases)


def test_trigram_filter_has_no_false_negatives(spark):
    regex_fragments = [
        "a",
        "b",
        "ab",
        "aba",
        "bb",
        "|",
        "?",
        "*",
        "+",
        "{0,2}",
        ".",
        "[ab]",
        "[^|]",
        "(a|bab)",
        r"\.",
        r"\|",
        "(",
        ")",
    ]
    rng = random.Random(1)
    patterns = list(
        {
            "".join(rng.choices(regex_fragments, k=rng.randint(1, 6)))
            for _ in range(3000)
        }
    )
    texts = ["".join(rng.choices("aab.|b", k=rng.randint(0, 8))) for _ in range(200)]
    indexable_count = 0
    for pattern, trigrams in zip(
        patterns, evaluate(spark, required_trigrams, patterns)
    ):
        try:
            matches = list(filter(re.compile(pattern).search, texts))
        except re.error:
            continue
        for text in matches if trigrams else []:
            assert any(
                all(trigram in text for trigram in alternative)
                for alternative in trigrams
            ), pattern
        indexable_count += trigrams is not None
    assert indexable_count > 200
