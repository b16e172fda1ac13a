"""Streaming ``lag`` that handles late and duplicate rows by keeping each key's events in Spark's state store.

A key's events are stored in sorted chunks of bounded length. Adjacent chunks overlap by one event, so a new event's
predecessor and successor are always in the same chunk. A batch reads and writes only the chunks it inserts into,
regardless of the length of the history.

To limit skew, no task processes a whole key. Events are first sorted within *slices* of consecutive ids. Only the first
and last event of each slice are added to the key-level state, which links the first to its predecessor in an earlier slice.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    from_json,
    isnotnull,
    isnull,
    shiftright,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from chartroom.scaling.ordering import SLICE_BITS

EVENTS_PER_LIST = 64

_Event = Row("owner", "id", "value", "previous_id", "previous", "is_end")
_OUTPUT_SCHEMA = "owner string, id bigint, value string, previous_id bigint, previous string, is_end boolean"


def with_previous(
    events: DataFrame, key: Sequence[str], id_col: str, slice_bits: int = SLICE_BITS
) -> DataFrame:
    """Deduplicate a stream and add ``previous``, a struct of the value columns of the key's preceding event by id.

    An event is re-emitted whenever a late event becomes its predecessor, so upsert the result by ``id_col``.
    The id must be a non-null integer, and rows with the same id must be exact duplicates. The stream must run in
    append mode on RocksDB, and ``slice_bits`` must not change between runs.
    """
    key_schema = events.select(*key).schema
    value_schema = events.drop(*key, id_col).schema
    current_slice, previous_slice = (
        shiftright(name, slice_bits) for name in ("id", "previous_id")
    )
    serialized = events.select(
        to_json(struct(*key)).alias("owner"),
        col(id_col).cast("bigint").alias("id"),
        to_json(struct(*value_schema.names)).alias("value"),
    )
    per_slice = _apply_stateful_processor(
        serialized.withColumn("slice", current_slice),
        _PredecessorProcessor(passes_slices=False),
    )
    # Route slice endpoints to their key's "ends" group. A predecessor found within the slice passes through in a separate row.
    routes = when(col("is_end"), "ends"), when(
        isnotnull("previous"), current_slice.cast("string")
    )
    routed = per_slice.withColumn("slice", explode(array_compact(array(*routes))))
    cross_slice = _apply_stateful_processor(
        routed, _PredecessorProcessor(passes_slices=True)
    )
    is_slice_start = isnull("previous") | (previous_slice != current_slice)
    deserialized = cross_slice.where(~col("is_end") | is_slice_start).select(
        from_json("owner", key_schema).alias("owner"),
        col("id").alias(id_col),
        *(from_json(name, value_schema).alias(name) for name in ("value", "previous")),
    )
    return deserialized.select("owner.*", id_col, "value.*", "previous")


def _apply_stateful_processor(
    events: DataFrame, processor: StatefulProcessor
) -> DataFrame:
    # Use the Row API: most groups are small, so building a pandas DataFrame for each would cost far more than sorting it.
    return events.groupBy("owner", "slice").transformWithState(
        processor, _OUTPUT_SCHEMA, "append", "none"
    )


class _PredecessorProcessor(StatefulProcessor):
    """Inserts (id, value) events into their group's chunks and emits those with a new predecessor.

    Within a slice, ``is_end`` flags the events that are now first or last. Across slices (``passes_slices``), it
    flags every event emitted by the "ends" group, and rows of other groups pass through unflagged.
    """

    def __init__(self, passes_slices: bool):
        self._passes_slices = passes_slices

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._joints = handle.getValueState("joints", "ids array<bigint>")
        self._lists = handle.getMapState("lists", "joint string", "events string")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        event_key, group = key
        if self._passes_slices and group != "ends":
            return (
                _Event(
                    event_key, row.id, row.value, row.previous_id, row.previous, False
                )
                for row in rows
            )
        batch_events = {row.id: row.value for row in rows}
        return (
            _Event(event_key, *fields, is_end or self._passes_slices)
            for *fields, is_end in self.insert(batch_events)
        )

    def insert(self, batch_events: dict[int, str]) -> Iterator[tuple]:
        """Insert events and yield (id, value, previous id, previous value, is_end) for each with a new predecessor.

        A chunk *boundary*, stored in the ``joints`` state, is the id of the event that two adjacent chunks share.
        """
        boundary_state = self._joints.get()
        boundaries = list(boundary_state[0]) if boundary_state else []
        new_boundaries = []
        for chunk_index, event_ids in groupby(
            sorted(batch_events), lambda event_id: bisect_left(boundaries, event_id)
        ):
            chunk_key = str(boundaries[chunk_index - 1]) if chunk_index else ""
            stored_events = dict(
                json.loads((self._lists.getValue((chunk_key,)) or ["[]"])[0])
            )
            new_events = {
                event_id: batch_events[event_id]
                for event_id in event_ids
                if event_id not in stored_events
            }
            if not new_events:
                continue
            events = sorted((stored_events | new_events).items())
            endpoint_ids = {
                events[0][0] if chunk_index == 0 else None,
                events[-1][0] if chunk_index == len(boundaries) else None,
            }
            for previous, event in pairwise([(events[0][0], None), *events]):
                if previous[0] in new_events or event[0] in new_events:
                    yield *event, *previous, event[0] in endpoint_ids
            new_boundaries += self._store(chunk_key, events)
        if new_boundaries:
            self._joints.update((sorted(boundaries + new_boundaries),))

    def _store(self, chunk_key: str, events: list[tuple[int, str]]) -> list[int]:
        """Write a chunk to state, splitting it if it exceeds twice the target length, and return the new boundaries."""
        offsets = [
            0,
            *range(EVENTS_PER_LIST, len(events) - EVENTS_PER_LIST, EVENTS_PER_LIST),
        ]
        for start, end in pairwise([*offsets, len(events)]):
            self._lists.updateValue(
                (str(events[start][0]) if start else chunk_key,),
                (json.dumps(events[start : end + 1]),),
            )
        return [events[offset][0] for offset in offsets[1:]]

    def close(self) -> None:
        """No resources to release."""
