"""Shared DataFrame helpers for deduplicating by id, adding columns and sampling training data."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from chartroom.scaling.keyed import split_hot_keys

_DRAWS = 1 << 53


def unused_name(stem: str) -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{stem}_{uuid.uuid4().hex[:8]}"


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of that name."""
    temp_column = unused_name("fields")
    with_struct = df.withColumn(temp_column, fields)
    return with_struct.withColumns(
        {
            name: with_struct[temp_column][name]
            for name in with_struct.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the one whose JSON representation sorts first.

    Duplicates are detected from the id column alone, so a table with unique ids is never shuffled in full.
    """
    unique, duplicates = split_hot_keys(
        df.where(col(id_column).isNotNull()), [id_column], 1
    )
    if duplicates is None:
        return unique
    keyed_rows = duplicates.select(col(id_column).alias("id"), struct("*").alias("row"))
    return unique.union(
        keyed_rows.groupBy("id")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(_DRAWS)) / _DRAWS


def balanced_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Return a stratified sample of at most ``max_rows`` distinct (text, label) rows, with an equal quota per label.

    A label with fewer rows than its quota keeps them all. Rows with a null text or label are dropped.
    Sampling is deterministic, based on text hashes. Raises ``ValueError`` if there are more than ``max_rows`` labels.
    """
    labelled = labelled.select("text", "label").where(col("label").isNotNull())
    label_counts = labelled.groupBy("label").count().limit(max_rows + 1).collect()
    if len(label_counts) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold every label")
    if not label_counts:
        return labelled
    fractions = {
        label: max_rows / len(label_counts) / count for label, count in label_counts
    }
    label_fraction = map_from_arrays(
        lit(list(fractions)), lit(list(fractions.values()))
    )[col("label")]
    # The first filter does not need the label, so it is pushed down to the scan, before any join shuffles the texts.
    sampled = labelled.where(uniform("text") < max(fractions.values())).where(
        uniform("text") < label_fraction
    )
    return (
        sampled.where(col("text").isNotNull())
        .distinct()
        .orderBy(uniform("text", "label"), "label")
        .limit(max_rows)
    )
