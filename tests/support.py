"""Test data builders and assertion helpers."""

import json
import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmill.schemas import CARD, TABLES

START = datetime(2025, 1, 1, tzinfo=UTC)

# Make Spark plan small inputs like large ones: many partitions and no automatic broadcast joins.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "65536",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
}


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame; ``schema`` is a table name from ``TABLES`` or a DDL string."""
    struct = TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(struct, rows), struct)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def collect_column(df: DataFrame, name: str) -> list:
    return [value for (value,) in collect_sorted_rows(df.select(name))]


def product(product_id: Any, **fields: Any) -> dict:
    """Build a product record that passes the quality checks, then apply ``fields`` as overrides."""
    defaults = {"name": "Kettle", "description": "Boils water quickly", "price": 100}
    return {"id": product_id, **defaults, **fields}


def card_payload(*cards: Any) -> str:
    return json.dumps({"data": {"products": cards}}, ensure_ascii=False)


def make_response(
    response_id: int, nm_id: int, body: str | None = "{}", **fields: Any
) -> dict:
    defaults = {
        "source": CARD,
        "attempt": 1,
        "status": 200,
        "fetched_at": at(response_id),
    }
    return {
        "response_id": response_id,
        "nm_id": nm_id,
        "body": body,
        **defaults,
        **fields,
    }


def make_listing(
    response_id: int, cat_id: int, page: int, ids: Iterable, **fields: Any
) -> dict:
    return {
        "response_id": response_id,
        "cat_id": cat_id,
        "page": page,
        "region_rank": 0,
        "fetched_at": at(response_id),
        "status": 200,
        "content_type": "application/json",
        "body": card_payload(*[{"id": product_id} for product_id in ids]),
        **fields,
    }


def record(
    record_id: int, product_id: int | None, minute: float, **fields: Any
) -> dict:
    metadata = {"record_id": record_id, "crawl_id": 1, "fetched_at": at(minute)}
    return metadata | product(product_id, **fields)


def write_feed(path: Path, lines: Iterable[Mapping | str]) -> Path:
    texts = [line if isinstance(line, str) else json.dumps(line) for line in lines]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in texts), encoding="utf-8")
    return path


def read_folder_lines(folder: Path, encoding: str = "utf-8") -> list[str]:
    text = "".join(
        part.read_bytes().decode(encoding) for part in sorted(folder.glob("part-*"))
    )
    return text.split("\n")[:-1]


def read_folder_files(folder: os.PathLike, pattern: str = "*") -> dict[Path, bytes]:
    return {
        file: file.read_bytes()
        for file in Path(folder).rglob(pattern)
        if file.is_file()
    }


def explain_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of the block's queries."""

    def get_recent_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList(max(0, store.executionsCount() - 100), 100)
        return {
            execution.executionId(): execution
            for execution in map(recent.apply, range(recent.size()))
        }

    plans = []
    last_id = max(get_recent_executions(), default=-1)
    with settings(spark, {"spark.sql.ui.explainMode": "simple"}):
        yield plans
    plans += [
        run.physicalPlanDescription()
        for run_id, run in get_recent_executions().items()
        if run_id > last_id
    ]


def steps_up_to_join(plans: Iterable[str], scan_text: str) -> list[list[str]]:
    """List the operators above each file scan containing ``scan_text``, through the first join."""
    paths = []
    for plan in plans:
        ancestors = {}
        for indent, operator, details in re.findall(
            r"(?m)^([ :+-]*)(?:\*\(\d+\) )?(\w+)(.*)", plan
        ):
            ancestors = {
                depth: name for depth, name in ancestors.items() if depth < len(indent)
            }
            if operator == "FileScan" and scan_text in details:
                names = list(reversed(ancestors.values()))
                join_indices = [
                    i for i, name in enumerate(names) if name.endswith("Join")
                ]
                paths += [names[: i + 1] for i in join_indices[:1]]
            ancestors[len(indent)] = operator
    return paths


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(sql: str, tables: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = tables / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected.column_names
    assert_close_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def assert_close_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(expected)


def _close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_close, left, right))
    return left == right and type(left) is type(right)


def _sort_key(value: Any) -> tuple:
    if isinstance(value, Mapping):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return (1, [_sort_key(element) for element in value])
    return (0,) if value is None else (1, value)
