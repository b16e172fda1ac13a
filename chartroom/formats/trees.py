"""Parsed document trees, with iterative traversal to support arbitrary nesting depth.

An alias references the same object as its anchor, so memory usage scales with the source text, not the expanded tree.
"""

from collections.abc import Container, Iterator


class Literal(str):
    """The source text of a number or boolean, preserved so that ``1.10`` can still be read as a string."""


class RawJson(str):
    """A subtree that is already serialized as canonical JSON and is passed through unchanged."""


Tree = dict | list | str | bool | None
PathStep = str | int | None

# Maximum size of a single Spark column value, and the approximate per-node overhead excluding its text.
MAX_CELL_BYTES = 2**31 - 1
_NODE_BYTES = 128


def walk(
    tree: Tree, pruned_ids: Container[int] = ()
) -> Iterator[tuple[PathStep, Tree, bool]]:
    """Yield (key or index, node, is_end) in canonical order. Containers are yielded before and after their children.

    A container whose ``id`` is in ``pruned_ids`` when it is reached is yielded once, like a scalar, and not traversed.
    """
    stack = [(None, None, iter([(None, tree)]))]
    while True:
        for step, node in stack[-1][2]:
            node_type = type(node)
            if (node_type is dict or node_type is list) and id(node) not in pruned_ids:
                yield step, node, False
                stack.append(
                    (
                        step,
                        node,
                        enumerate(node) if node_type is list else _sorted_members(node),
                    )
                )
                break
            yield step, node, True
        else:
            step, node, _ = stack.pop()
            if not stack:
                return
            yield step, node, True


def iter_distinct_containers(tree: dict | list) -> Iterator[dict | list]:
    """Yield each container once in post-order, even if multiple aliases reference it."""
    seen = set()
    stack = [(tree, iter(get_children(tree)))]
    while stack:
        for node in stack[-1][1]:
            if isinstance(node, dict | list) and id(node) not in seen:
                seen.add(id(node))
                stack.append((node, iter(get_children(node))))
                break
        else:
            yield stack.pop()[0]


def get_children(container: dict | list):
    return container.values() if isinstance(container, dict) else container


def estimate_expanded_bytes(tree: dict | list) -> int:
    """Estimate a tree's fully expanded size as a Spark column value, without expanding its aliases."""
    sizes: dict[int, int] = {}
    for container in iter_distinct_containers(tree):
        key_bytes = sum(map(len, container)) if isinstance(container, dict) else 0
        child_sizes = (
            len(node) if isinstance(node, str) else sizes.get(id(node), 0)
            for node in get_children(container)
        )
        sizes[id(container)] = (
            key_bytes + sum(child_sizes) + _NODE_BYTES * len(container)
        )
    return sizes[id(tree)]


def estimate_nested_bytes(tree: dict | list) -> int:
    """Estimate a tree's size when containers at every depth store both their own text and their children's."""
    total = depth = 0
    for step, node, is_end in walk(tree):
        total += (
            2
            * depth
            * (len(str(step)) + (len(node) if isinstance(node, str) else 0) + 2)
        )
        if isinstance(node, dict | list):
            depth += -1 if is_end else 1
    return total


def sorted_keys(mapping: dict) -> list[str]:
    """Return the keys in canonical order, sorted by UTF-16 code unit."""
    if "".join(mapping).isascii():
        return sorted(mapping)
    return sorted(mapping, key=lambda key: key.encode("utf-16-be"))


def _sorted_members(mapping: dict) -> Iterator[tuple[str, Tree]]:
    keys = sorted_keys(mapping)
    return zip(keys, map(mapping.get, keys))
