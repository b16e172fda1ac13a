"""Tests for the format helpers that process individual column values. Malformed inputs are synthetic."""

import gzip
import json
import struct
import tarfile
import tracemalloc
from itertools import islice
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartroom.formats.archives import stream_members
from chartroom.formats.edits import common_line_count, apply_edits, parse_valid_edits
from chartroom.formats.images import read_image_header
from chartroom.formats.json_text import (
    _loads_bottom_up,
    canonical_json,
    read_json,
    summarise_nodes,
)
from chartroom.formats.yaml_text import (
    canonical_json_to_yaml,
    json_as_yaml,
    read_documents,
    read_mapping,
)
from chartroom.functions.nodes import stream_nodes, stream_subtrees, stream_summaries
from tests.awkward import (
    make_nested_alias_yaml,
    make_package,
    make_padded_package,
    make_png,
)
from tests.bruteforce import documents, values

scalars = (
    st.none()
    | st.booleans()
    | st.text()
    | st.floats(allow_nan=False, allow_infinity=False)
)
trees = st.recursive(
    scalars,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(), inner, max_size=3),
)

sample_keys = st.sampled_from(["a", "b", "0", "1", "7"])
small_trees = st.recursive(
    st.none() | st.just("x"),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(sample_keys, inner),
    max_leaves=8,
)
edits = st.fixed_dictionaries(
    {
        "op": st.sampled_from(["set", "delete"]),
        "path": st.lists(sample_keys, max_size=4),
        "value_json": small_trees.map(json.dumps),
    }
)


@pytest.mark.parametrize(
    ("spelling", "expected"),
    [
        ("yes", '"yes"'),
        ("2024-03-01", '"2024-03-01"'),
        ("1_000", '"1_000"'),
        ("tRUE", '"tRUE"'),
        ("TRUE", "true"),
        ("~", "null"),
        ("'~'", '"~"'),
        ("010", "10"),
        ("0o10", "8"),
        ("0x1f", "31"),
        ("1.10", "1.1"),
        ("-0.0", "0"),
        ("1e21", "1e+21"),
        ("1e20", "100000000000000000000"),
        ("0.000001", "0.000001"),
        ("0.00000015", "1.5e-7"),
        ("9007199254740993", "9007199254740992"),
        ("!!str 010", '"010"'),
        ("!!int '7'", "7"),
    ],
)
def test_scalars_follow_yaml_core_schema(spelling, expected):
    assert canonical_json(read_mapping(f"key: {spelling}")["key"]) == expected


def test_numbers_preserve_source_text():
    assert (
        read_mapping("version: 1.10")
        == read_mapping('{"version": 1.10}')
        == {"version": "1.10"}
    )


@pytest.mark.parametrize(
    "text",
    [
        "a: [",
        "- a",
        "text",
        "a: 1\n---\nb: 2",
        "a: *nowhere",
        "a: &x [*x]",
        "[a]: 1",
        "a: .nan",
    ],
)
def test_invalid_values_documents_are_rejected(text):
    with pytest.raises(ValueError):
        canonical_json(read_mapping(text))


def test_anchors_are_scoped_to_their_document():
    with pytest.raises(ValueError):
        read_documents("a: &x 1\n---\nb: *x")


def measure_peak_memory(fn) -> int:
    tracemalloc.start()
    try:
        fn()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_exponential_aliases_stream_in_bounded_memory_but_exceed_cell_size_limit():
    levels = [f"l{n}: &l{n} [{', '.join([f'*l{n - 1}'] * 9)}]" for n in range(1, 12)]
    text = "\n".join(["l0: &l0 [x]", *levels])

    def stream_many_rows():
        assert (
            sum(row[1] is not None for row in islice(stream_nodes(text), 50_000))
            == 50_000
        )

    assert measure_peak_memory(stream_many_rows) < 200_000
    with pytest.raises(ValueError, match="one cell"):
        read_mapping(text)


@pytest.mark.parametrize("depth", [1_100, 30_000])
def test_deeply_nested_documents_are_parsed(depth):
    text = '{"a":[' * depth + '1,"]"' + "]}" * depth
    assert canonical_json(read_mapping(text)) == text
    with pytest.raises(ValueError):
        read_json(text[:-1])


def test_deeply_nested_yaml_round_trips():
    text = '{"a":' * 1_100 + "1" + "}" * 1_100
    assert canonical_json(read_mapping(json_as_yaml(text))) == text


@given(trees)
def test_bottom_up_parser_matches_read_json(tree):
    assert _loads_bottom_up(json.dumps(tree)) == read_json(json.dumps(tree))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a: "x\x85y"', {"a": "x\x85y"}),
        ("a\u2029: x\u2028y # note\u2028more", {"a\u2029": "x\u2028y"}),
        ("a: &x.y/é one\nb: [*x.y/é]", {"a": "one", "b": ["one"]}),
        (
            "a: ls *.txt && cat &a.b\nb: ' *.\x85'",
            {"a": "ls *.txt && cat &a.b", "b": " *.\x85"},
        ),
    ],
)
def test_yaml_1_1_special_characters_are_parsed_literally(text, expected):
    assert read_mapping(text) == expected


@given(trees)
def test_canonical_json_matches_reference_implementation(tree):
    assert canonical_json(read_json(json.dumps(tree))) == documents.canonical(tree)


@given(st.dictionaries(st.text(), trees, max_size=3))
def test_yaml_round_trips(tree):
    yaml_text = json_as_yaml(json.dumps(tree))
    assert documents.canonical(documents.load_values(yaml_text)) == documents.canonical(
        tree
    )
    assert canonical_json(read_mapping(yaml_text)) == documents.canonical(tree)


@given(st.dictionaries(sample_keys, small_trees), st.lists(edits, max_size=5))
def test_edits_match_recursive_reference_implementation(tree, changes):
    document = read_json(json.dumps(tree))
    result = apply_edits(document, parse_valid_edits(changes))
    assert canonical_json(result) == documents.canonical(
        values.patch_document(tree, changes)
    )
    assert canonical_json(document) == documents.canonical(tree)


@given(st.lists(small_trees, max_size=12), st.integers(0, 12))
def test_summaries_are_equal_iff_subtrees_are_equal(subtrees, limit):
    root = read_json(json.dumps({"all": subtrees}))
    summaries = summarise_nodes(root, limit)
    pairs = {(canonical_json(node), summaries[id(node)]) for node in root["all"]}
    assert len(pairs) == len(dict(pairs)) == len({summary for _, summary in pairs})
    assert all((text == summary) == (len(text) <= limit) for text, summary in pairs)


def test_ten_million_aliased_nodes_are_summarised_streamed_and_edited_in_bounded_memory():
    root = read_mapping(make_nested_alias_yaml(7))
    change = {"op": "set", "path": ["l6", *"9999999"], "value_json": "2"}

    def edit_one_alias():
        text = canonical_json(apply_edits(root, parse_valid_edits([change])))
        assert (
            text.endswith("1,2]]]]]]]}")
            and text.count(",2") == 1
            and len(text) > 24_000_000
        )

    assert sum(1 for _ in stream_summaries(root, folds=True)) < 2000
    assert (
        measure_peak_memory(lambda: all(islice(stream_subtrees(root, 1024), 50_000)))
        < 200_000
    )
    assert measure_peak_memory(edit_one_alias) < 40_000_000


def test_yaml_serialization_memory_is_proportional_to_input_size():
    text = json.dumps({"a": ["ab"] * 100_000}, separators=(",", ":"))
    assert measure_peak_memory(lambda: canonical_json_to_yaml(text)) < 6 * len(text)


@given(st.lists(sample_keys, max_size=80), st.lists(sample_keys, max_size=80))
def test_common_line_count_matches_reference_lcs_length(old, new):
    for block_size in (1, 3, 100):
        with patch("chartroom.formats.edits.LINES_PER_BLOCK", block_size):
            assert common_line_count(old, new) == values.lcs_length(old, new)


@pytest.mark.parametrize("length", [100, 600, 1100])
def test_truncated_tar_in_valid_gzip_is_rejected(length):
    tar_bytes = gzip.decompress(make_package(("a", "x" * 200), ("b", "y")))
    with pytest.raises(ValueError, match="corrupt"):
        list(stream_members(gzip.compress(tar_bytes[:length])))


@pytest.mark.parametrize("size", [2**80, -512])
@pytest.mark.parametrize("kind", [tarfile.REGTYPE, tarfile.XHDTYPE])
def test_tar_header_with_invalid_size_is_rejected(size, kind):
    member = tarfile.TarInfo("a")
    member.size, member.type = size, kind
    tar_bytes = tarfile.TarInfo("first").tobuf() + member.tobuf(tarfile.GNU_FORMAT)
    with pytest.raises(ValueError, match="corrupt"):
        list(stream_members(gzip.compress(tar_bytes + bytes(1024))))


def test_large_archive_member_is_read_in_bounded_memory():
    content = make_padded_package(128, ("web/README.md", "hello"))

    def read_all_members():
        assert [sum(map(len, member.chunks)) for member in stream_members(content)] == [
            128 << 20,
            5,
        ]

    assert measure_peak_memory(read_all_members) < 32 << 20


def test_jpeg_dimensions_ignore_embedded_thumbnail():
    def make_frame_header(width: int, height: int) -> bytes:
        return b"\xff\xc0\x00\x0b\x08" + struct.pack(">HH", height, width)

    thumbnail = b"\xff\xe1\x00\x0b" + make_frame_header(1, 1)
    assert read_image_header(b"\xff\xd8" + thumbnail + make_frame_header(640, 480)) == (
        "image/jpeg",
        640,
        480,
    )


@pytest.mark.parametrize(
    "content",
    [
        None,
        b"not-an-image",
        make_png(1, 1)[:23],
        b"GIF89a\0\0\1\0",
        b"\xff\xd8\xff\xe0\0\0",
    ],
)
def test_invalid_images_are_rejected(content):
    with pytest.raises(ValueError):
        read_image_header(content)
