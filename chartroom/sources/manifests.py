"""Parse multi-document YAML manifests into the cluster objects they declare.

A manifest is parsed once into *entries*: its documents and their nested items. Views read entries
leniently, skipping any that are not objects; permission checks read them strictly.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, struct, transform, when

from chartroom.formats.json_text import canonical_json, scalar_text
from chartroom.formats.trees import Tree
from chartroom.formats.yaml_text import read_documents
from chartroom.functions.cells import convert_with_errors
from chartroom.functions.text import null_if_empty
from chartroom.scaling.parallelism import repartition_small_input

# Optional column in which a table caches its parsed ``manifest``.
PARSED_MANIFEST = "parsed_manifest"

_ENTRIES_SCHEMA = """array<struct<
    depth int, is_list boolean, api_version string, kind string, namespace string, name string,
    body string
>>"""


def parse_manifest_entries(manifest: Column | str, with_bodies: bool = False) -> Column:
    """Parse a manifest into a ``struct<value, error>`` holding its entries or the YAML parse error.

    ``with_bodies`` also renders each object as canonical JSON, which doubles the cost.
    """

    def parse_manifest(text: str | None) -> list[tuple]:
        documents = [
            document for document in read_documents(text or "") if document is not None
        ]
        return list(_iter_entries(documents, with_bodies))

    return convert_with_errors(parse_manifest, _ENTRIES_SCHEMA, manifest)


def with_parsed_manifest(
    df: DataFrame, passthrough_columns: Sequence[str], with_bodies: bool = False
) -> DataFrame:
    """Select ``passthrough_columns`` and the result of :func:`parse_manifest_entries`.

    An existing parsed manifest column is reused unless ``with_bodies`` is set.
    """
    if PARSED_MANIFEST in df.columns and not with_bodies:
        return df.select(*passthrough_columns, PARSED_MANIFEST)
    parsed = parse_manifest_entries("_text", with_bodies).alias(PARSED_MANIFEST)
    return repartition_small_input(
        df.select(*passthrough_columns, col("manifest").alias("_text"))
    ).select(*passthrough_columns, parsed)


def lenient_objects(entries: Column, default_namespace: Column) -> Column:
    """Return every entry that has a kind, flattening lists at any depth."""
    object_entries = F.filter(
        entries, lambda entry: (entry["kind"] != "") & ~entry["is_list"]
    )
    return _as_objects(object_entries, default_namespace)


def strict_objects(entries: Column, default_namespace: Column) -> Column:
    """Return the documents with lists flattened one level, or null if any document has no kind."""
    is_malformed = exists(
        entries, lambda entry: (entry["depth"] == 0) & (entry["kind"] == "")
    )
    object_entries = F.filter(
        entries,
        lambda entry: (entry["depth"] == 1)
        | ((entry["depth"] == 0) & ~entry["is_list"]),
    )
    return when(~is_malformed, _as_objects(object_entries, default_namespace))


def _as_objects(entries: Column, default_namespace: Column) -> Column:
    return transform(
        entries,
        lambda entry: struct(
            entry["api_version"].alias("api_version"),
            entry["kind"].alias("kind"),
            coalesce(null_if_empty(entry["namespace"]), default_namespace).alias(
                "object_namespace"
            ),
            entry["name"].alias("name"),
            entry["body"].alias("body"),
        ),
    )


def _iter_entries(documents: list[Tree], with_bodies: bool) -> Iterator[tuple]:
    stack = [(0, document) for document in reversed(documents)]
    while stack:
        depth, document = stack.pop()
        fields = _dict_or_empty(document)
        metadata = _dict_or_empty(fields.get("metadata"))
        kind = _get_text(fields, "kind")
        is_list = bool(kind) and isinstance(fields.get("items"), list)
        body = (
            canonical_json(fields, quote_non_finite=True)
            if with_bodies and not is_list
            else None
        )
        object_key = _get_text(metadata, "namespace"), _get_text(metadata, "name")
        yield depth, is_list, _get_text(fields, "apiVersion"), kind, *object_key, body
        if is_list:
            stack += [(depth + 1, item) for item in reversed(fields["items"])]


def _dict_or_empty(tree: Tree) -> dict:
    return tree if isinstance(tree, dict) else {}


def _get_text(mapping: dict, key: str) -> str:
    return scalar_text(mapping.get(key)) or ""
