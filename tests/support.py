"""Helpers for building small test tables and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlight.plans import sql
from wardlight.session import temporary_settings
from wardlight.sources import tables

TABLES = [value for value in vars(tables).values() if isinstance(value, tables.Table)]


def create_arrow_table(rows: Iterable[Sequence | Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns omitted from a mapping are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def texts(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    """Create an ``(n, text)`` DataFrame with the values numbered from 0."""
    return create_df(spark, enumerate(values), "n bigint, text string")


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable[str | None],
) -> list:
    """Apply a column function to each string and return the results in input order."""
    return [
        row[1]
        for row in sorted(
            texts(spark, values).select("n", column_fn(F.col("text"))).collect()
        )
    ]


def lines(spark: SparkSession, *line_texts: str) -> DataFrame:
    """Create a DataFrame of numbered file lines, reversed to expose any reliance on row order."""
    return create_df(
        spark,
        reversed(list(enumerate(line_texts, 7))),
        "line_no bigint, line_text string",
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence | Mapping]) -> str:
    """Write all tables to a data directory and return its path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            create_arrow_table(rows_by_table.get(table.name, ()), table.schema),
            table.path(str(data_dir)),
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, sorted with nulls first."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_executions(count: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - count), count
        )
        return [executions.apply(n) for n in range(executions.size())]

    last_execution_id = max(
        (query.executionId() for query in get_latest_executions(1)), default=-1
    )
    # Disable adaptive query execution so each operator appears only once in a plan description.
    with override_conf(spark, "spark.sql.adaptive.enabled", "false"):
        yield plans
    plans += [
        query.physicalPlanDescription()
        for query in get_latest_executions(100)
        if query.executionId() > last_execution_id
    ]


def get_scanned_columns(plans: Iterable[str], table_name: str) -> list[list[str]]:
    """Return the columns read by each scan of a table in the recorded plans."""
    scans = re.findall(
        r"Location: (.*)\n(?:.+\n)*?ReadSchema: struct<(.*)>", "\n".join(plans)
    )
    return [
        re.findall(r"(\w+):", schema)
        for location, schema in scans
        if f"/{table_name}.parquet" in location
    ]


def override_conf(spark: SparkSession, key: str, value: str) -> AbstractContextManager:
    return temporary_settings(spark, {key: value})


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(table.path(data_dir))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(statement))


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return run_sql(sql.build_statement(name), data_dir)


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats to nine digits."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for index, (actual_value, expected_value) in enumerate(pairs):
            use_tolerance = name in float_columns and None not in (
                actual_value,
                expected_value,
            )
            is_match = (
                math.isclose(actual_value, expected_value, abs_tol=1e-12)
                if use_tolerance
                else actual_value == expected_value
            )
            assert is_match, (
                name,
                actual.slice(index, 1).to_pylist(),
                expected.slice(index, 1).to_pylist(),
            )
