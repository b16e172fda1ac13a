"""Inherently sequential document operations: applying edits and diffing lines."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from chartroom.formats.json_text import canonical_json, read_json
from chartroom.formats.trees import Tree, RawJson

LINES_PER_BLOCK = 1 << 14


class Edit(NamedTuple):
    """A 'set' or 'delete' operation at a non-empty path."""

    op: str
    path: list[str]
    value: Tree


def parse_valid_edits(records: Iterable[dict | None]) -> Iterator[Edit]:
    """Parse records with op, path and value_json fields into edits, skipping invalid records."""
    for record in filter(None, records):
        op, path = record.get("op"), record.get("path")
        try:
            value = read_json(record.get("value_json") or "") if op == "set" else None
            canonical_json(value)
        except ValueError:
            continue
        if op in ("set", "delete") and path and None not in path:
            yield Edit(op, path, value)


def apply_edits(document: dict, edits: Iterable[Edit]) -> dict:
    """Apply edits in order and return the updated document.

    Uses copy-on-write: a container is copied the first time an edit traverses it. The input document and other
    aliases of an edited node are left unchanged, and no aliases are expanded.
    """
    root, copies = dict(document), {}
    for edit in edits:
        _apply_edit(root, copies, *edit)
    return root


def common_line_count(old_lines: list[str], new_lines: list[str]) -> int:
    """Return the longest common subsequence (LCS) length, using the bit-parallel algorithm of Hyyrö (2004).

    The old lines are processed in blocks to bound memory usage. The only state passed between blocks
    is the carry from each new line's addition.
    """
    lcs_length, carries = 0, [0] * len(new_lines)
    for start in range(0, len(old_lines), LINES_PER_BLOCK):
        block = old_lines[start : start + LINES_PER_BLOCK]
        match_masks = defaultdict(int)
        for bit_index, line in enumerate(block):
            match_masks[line] |= 1 << bit_index
        unmatched = block_mask = (1 << len(block)) - 1
        for line_index, line in enumerate(new_lines):
            matched = unmatched & match_masks.get(line, 0)
            total = unmatched + matched + carries[line_index]
            unmatched, carries[line_index] = (
                total | (unmatched - matched)
            ) & block_mask, total >> len(block)
        lcs_length += len(block) - unmatched.bit_count()
    return lcs_length


def _apply_edit(
    root: dict, copies: dict[int, Tree], op: str, path: list[str], value: Tree
) -> None:
    parent = root
    for depth, step in enumerate(path, start=1):
        child_key = _resolve_path_step(parent, step)
        if child_key is None:
            return
        exists = (
            child_key in parent if isinstance(parent, dict) else child_key < len(parent)
        )
        if not exists or parent[child_key] is None or depth == len(path):
            break
        child = (
            read_json(parent[child_key])
            if type(parent[child_key]) is RawJson
            else parent[child_key]
        )
        if isinstance(child, dict | list) and id(child) not in copies:
            child = parent[child_key] = child.copy()
            copies[id(child)] = child
        parent = child

    if op == "delete":
        if exists and depth == len(path):
            del parent[child_key]
        return
    for key in reversed(path[depth:]):
        value = {key: value}
    if isinstance(parent, list) and not exists:
        parent.append(value)
    else:
        parent[child_key] = value


def _resolve_path_step(parent: Tree, step: str) -> str | int | None:
    if isinstance(parent, dict):
        return step
    if isinstance(parent, list) and step.isascii() and step.isdigit():
        return int(step)
    return None
