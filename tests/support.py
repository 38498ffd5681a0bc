"""Helpers shared by the tests."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askhouse.definitions import with_current_records


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    fields = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order but counting duplicates."""
    assert Counter(collect_tuples(actual)) == Counter(expected)


def rows_on_disk(folder: str) -> int:
    """Count the rows in all Parquet files under a folder, including obsolete files."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def executed_plan_nodes(df: DataFrame) -> Iterator[Any]:
    """Yield the nodes of a collected DataFrame's executed physical plan."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))


def count_shuffled_rows(df: DataFrame, column: str = "") -> int:
    """Count the rows shuffled to collect `df`, limited to exchanges with `column` if given."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in executed_plan_nodes(df)
        if node.nodeName() == "Exchange" and f"{column}#" in node.output().toString()
    )


def connect_duckdb(archive: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet file in the archive."""
    connection = duckdb.connect()
    for path in Path(archive).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def query_archive(archive: str, query: str) -> list[tuple]:
    """Run a SQL query against the archive's current records and return the rows."""
    return connect_duckdb(archive).sql(with_current_records(query)).fetchall()


def assert_matches_sql(result: DataFrame, archive: str, query: str) -> None:
    """Assert that column names, types and rows match the SQL query (floats with rtol=1e-9)."""
    actual, expected = (
        result.toArrow(),
        connect_duckdb(archive).sql(query).to_arrow_table(),
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in float_columns:
        np.testing.assert_allclose(actual[name], expected[name], rtol=1e-9, atol=1e-15)
