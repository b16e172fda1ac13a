"""The bridge from Spark columns to the per-cell helpers in :mod:`chartroom.formats`."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, isnull, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

# Parsed cells are many times larger than their text, so results leave in small batches.
_INPUT_BYTES_PER_BATCH = 1 << 20
_OUTPUT_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_ROW = 256
_ROWS_PER_CHUNK = 512


def convert_with_errors(
    convert: Callable, result_type: str, *columns: Column | str
) -> Column:
    """Apply ``convert`` to text or binary columns, giving ``struct<value, error>``.

    A cell that ``convert`` rejects with a ``ValueError`` gets a null value and the reason, so one
    bad document never fails a job. Equal cells within a batch are converted once, which makes a
    text that a third of all rows share nearly free.

    Spark 4.1 cannot plan a Python call whose argument has one lambda nested in another. Put such an
    argument in a column of its own that is also used elsewhere, so that it is not inlined.
    """
    spark_type = DataType.fromDDL(f"struct<value: {result_type}, error: string>")
    arrow_type = to_arrow_type(spark_type)

    def attempt(cells: tuple) -> tuple:
        try:
            return convert(*cells), None
        except ValueError as error:
            return None, str(error)

    def attempt_all(distinct: dict) -> pa.Array:
        # Parsing allocates so fast that the cycle collector would take a quarter of the time.
        gc.disable()
        try:
            return pa.array([attempt(cells) for cells in distinct], arrow_type)
        finally:
            gc.enable()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for distinct, places in _iter_deduplicated_chunks(batch):
                yield attempt_all(distinct).take(places)

    run.__name__ = convert.__name__.lstrip("_")
    arguments = struct(*columns)
    # The flag stops the optimizer from copying the call into every filter on its result.
    return arrow_udf(run, spark_type).asNondeterministic()(arguments)


def flat_map_rows(
    rows: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    expand: Callable[..., Iterable[tuple]],
    result_columns: str,
) -> DataFrame:
    """The ``key`` of each row with every tuple that ``expand`` yields for its cells in ``columns``.

    The tuples leave in small batches as they are made, so one cell may give far more than a cell can hold.
    """
    fields = StructType.fromDDL(result_columns)
    arrow_type = to_arrow_type(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (
                [cell.as_py() for cell in row]
                for row in zip(*batch.select(columns).columns)
            )
            for owners, results in _iter_output_chunks(
                (owner, expand(*row)) for owner, row in enumerate(cells)
            ):
                keys = batch.select(key).take(pa.array(owners, pa.int32()))
                yield pa.record_batch(
                    [*keys.columns, *pa.array(results, arrow_type).flatten()],
                    [*key, *fields.names],
                )

    run.__name__ = expand.__name__.lstrip("_")
    return rows.select(*key, *columns).mapInArrow(
        run, StructType([*rows.select(*key).schema.toNullable(), *fields])
    )


def flat_map_groups(
    heads: DataFrame,
    members: DataFrame,
    key: Sequence[str],
    expand: Callable[..., Iterable[tuple]],
    result_columns: str,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Like :func:`expand_cells`, for a document that has any number of rows to be worked into it.

    Each key has one row in ``heads``. ``expand`` gets its other cells, and then an iterator over the key's
    ``members`` as dicts. Spark sorts those by ``order``, where they are the struct ``member``, and they are streamed.
    """
    fields = StructType.fromDDL(result_columns)
    key_fields = heads.select(*key).schema.toNullable()
    arrow_types = to_arrow_type(key_fields), to_arrow_type(fields)

    def expand_each(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, Iterable[tuple]]]:
        chunks = (
            batch.slice(at, _ROWS_PER_CHUNK)
            for batch in batches
            for at in range(0, len(batch), _ROWS_PER_CHUNK)
        )
        for owner, rows in groupby(
            (row for chunk in chunks for row in chunk.to_pylist()),
            lambda row: row["key"],
        ):
            yield owner, expand(
                *next(rows)["head"].values(), (row["member"] for row in rows)
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_output_chunks(expand_each(batches)):
            keys, results = map(pa.array, chunk, arrow_types)
            yield pa.record_batch(
                [*keys.flatten(), *results.flatten()], [*key, *fields.names]
            )

    def boxed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            struct(*key).alias("key"), struct(*rows.drop(*key).columns).alias(name)
        )

    run.__name__ = expand.__name__.lstrip("_")
    return (
        boxed(heads, "head")
        .unionByName(boxed(members, "member"), allowMissingColumns=True)
        .repartition("key")
        .sortWithinPartitions("key", isnull("head"), *order)
        .mapInArrow(run, StructType([*key_fields, *fields]))
    )


def _iter_output_chunks(
    expansions: Iterable[tuple[object, Iterable[tuple]]],
) -> Iterator[tuple[list, list[tuple]]]:
    """From (owner, its results) to lists of the results, a few megabytes at a time, with the owner of each."""
    owners, results, size = [], [], 0
    for owner, expansion in expansions:
        for result in expansion:
            owners.append(owner)
            results.append(result)
            size += _BYTES_PER_ROW + _text_size(result)
            if size >= _OUTPUT_BYTES_PER_BATCH:
                yield owners, results
                owners, results, size = [], [], 0
    if results:
        yield owners, results


def _text_size(values: Iterable) -> int:
    size = 0
    for value in values:
        if type(value) is str or type(value) is bytes:
            size += len(value)
        elif type(value) is list:
            size += sum(map(_text_size, value))
    return size


def _iter_deduplicated_chunks(
    batch: pa.StructArray,
) -> Iterator[tuple[dict, list[int]]]:
    """Cut a batch into chunks: the distinct rows of each, and which of them every row is."""
    distinct, places, size = {}, [], 0
    for cells in zip(*(column.to_pylist() for column in batch.flatten())):
        places.append(distinct.setdefault(cells, len(distinct)))
        size += sum(len(cell) for cell in cells if cell)
        if size >= _INPUT_BYTES_PER_BATCH:
            yield distinct, places
            distinct, places, size = {}, [], 0
    if places:
        yield distinct, places
