"""Helpers for building small test tables and comparing results as multisets of rows."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartroom.plans.statements import load_job_statements
from chartroom.sources.schemas import TABLE_SCHEMAS


def make_arrow_table(schema: str, records: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    rows = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    unknown_columns = {name for record in rows for name in record} - set(
        arrow_schema.names
    )
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(rows, arrow_schema)


def make_df(spark: SparkSession, schema: str, records: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_tables(data_dir: Path, **tables: list) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), data_dir / f"{name}.parquet")
    return str(data_dir)


def append_log_file(data_dir: Path, log_name: str, rows: pa.Table) -> None:
    """Append rows to a log table as a new Parquet part file."""
    log_dir = data_dir / f"{log_name}.parquet"
    log_dir.mkdir(exist_ok=True)
    pq.write_table(rows, log_dir / f"part-{len(list(log_dir.iterdir()))}.parquet")


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, name: str) -> list:
    return [record[name] for record in collect_records(df.select(name))]


def evaluate(spark: SparkSession, column_fn, *input_columns: list) -> list:
    """Apply a column function to lists of strings, one list per argument, and return the result for each row."""
    names = [f"argument{i}" for i in range(len(input_columns))]
    df = make_df(
        spark,
        ", ".join(f"{name} string" for name in names),
        list(zip(*input_columns, strict=True)),
    )
    return collect_column(
        df.select(column_fn(*(df[name] for name in names)).alias("value")), "value"
    )


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan that ``explain`` would print."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@cache
def sql_result(data_dir: str, job: str, statement: str | None = None) -> list[dict]:
    """Run the job's SQL (or ``statement``, if given) in DuckDB and return the rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return (
            conn.sql(statement or load_job_statements()[job])
            .to_arrow_table()
            .to_pylist()
        )


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames, or iterables of dicts or tuples, contain the same rows in any order."""
    actual, expected = _to_multiset(actual), _to_multiset(expected)
    extra, missing = (
        sorted(rows.elements(), key=repr)
        for rows in (actual - expected, expected - actual)
    )
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected rows, such as {extra[:3]}\n{len(missing)} missing rows, such as {missing[:3]}"


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_multiset(rows) -> Counter:
    return Counter(
        map(
            _to_hashable, collect_records(rows) if isinstance(rows, DataFrame) else rows
        )
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value
