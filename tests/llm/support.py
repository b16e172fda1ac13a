"""Synthetic corpora and single-machine reference implementations of the operators."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support import make_arrow_table

DOCS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VECTORS_SCHEMA = "vec_id long, embedding array<float>"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": LABELS_SCHEMA,
    "embeddings": VECTORS_SCHEMA,
    "conversations": TURNS_SCHEMA,
}

SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni ta to".split(),
    "bb": "ström berg holm gren dahl qvist lund sjö".split(),
    "cc": "zé que eau oux ille phé geo ryx".split(),
}
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def generate_words(rng: random.Random, n_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(generate_words(rng, n_words, language)) + "."


def write_corpus(data_dir: Path, **tables: list) -> str:
    """Write all corpus tables as Parquet, leaving unspecified tables empty, and return the directory."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).fetchall()


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
