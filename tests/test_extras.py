"""Test that feed fields outside the declared schema round-trip unchanged."""

import json
import tracemalloc

import pyarrow as pa
from pyspark.sql.types import StructType

from cardmill.jobs import maintain, reshape
from cardmill.jobs.load import LoadOptions, load_products, load_runs
from cardmill.operators import extras
from cardmill.sources.dataset import ProductDataset
from cardmill.sources.layout import OVERFLOW_FIELD
from tests.support import (
    executed_plans,
    make_df,
    product,
    record,
    collect_sorted_rows,
    write_feed,
)

# Column names reserved by Spark or this library.
INTERNAL_COLUMNS = (
    "_turn _metadata _file _folder _first _update run_id overflow action row x_turn .x"
).split()

MEMBERS = {
    1: {name: index for index, name in enumerate(INTERNAL_COLUMNS)},
    2: {"box": {"a": 1}, "list": [{"a": 1}, {"a": 1, "b": 2}], "note": None},
    3: {
        "box": {"a": 1, "b": None},
        "list": [None, {"a": None, "b": 2}],
        "note": "null",
    },
    4: {"box": {"a": 1, "b": 2}, "list": [], "_turn": None},
    5: {"box": {}, "list": None},
    6: {},
}


def collect_members(dataset):
    df = dataset.read()
    rows = collect_sorted_rows(df.select("id", extras.extra_fields_map(df.schema)))
    return {
        product_id: {name: json.loads(text) for name, text in fields}
        for product_id, fields in rows
    }


def test_maintenance_preserves_reserved_names_nulls_and_missing_fields(spark, tmp_path):
    dataset = ProductDataset(spark, tmp_path / "dataset")
    records_by_run = {}
    for product_id, fields in MEMBERS.items():
        records_by_run.setdefault(product_id % 2, []).append(
            product(product_id, **fields)
        )
    for run_id, records in records_by_run.items():
        write_feed(tmp_path / "runs" / f"run-{run_id}", records)
    load_runs(spark, tmp_path / "runs", dataset.folder, LoadOptions(keep_extras=True))
    assert collect_members(dataset) == MEMBERS
    df = dataset.read()
    note_col = extras.extra_field_json(df.schema, "note")
    assert collect_sorted_rows(df.select("id", "run_id", "box.a", note_col)) == [
        (1, 1, None, None),
        (2, 0, 1, "null"),
        (3, 1, 1, '"null"'),
        (4, 0, 1, None),
        (5, 1, None, None),
        (6, 0, None, None),
    ]

    recrawl_df = make_df(
        spark, "product_records", [record(1, 1, 0, price=5), record(2, 2, 0, price=5)]
    )
    maintain.upsert_products(recrawl_df, dataset.folder)
    maintain.compact_dataset(spark, dataset.folder)
    reshape.repartition_dataset(spark, dataset.folder, ["_metadata", "note"])
    assert dataset.layout().partition_by == ("x_metadata", "note")
    assert collect_members(dataset) == MEMBERS


def test_load_partitions_by_undeclared_field(spark, tmp_path, caplog):
    def append_records(records):
        feed_path = write_feed(tmp_path / "feed", records)
        load_products(
            spark, feed_path, tmp_path / "dataset", partition_by=["_zone"], append=True
        )

    append_records([product(1, _zone=77, other="dropped"), product(2, _zone=5)])
    assert "under null" not in caplog.text
    append_records([product(3, _zone=77), product(4), product(5, _zone=["x"])])
    assert "2 valid lines have no usable 'x_zone'" in caplog.text

    df = ProductDataset(spark, tmp_path / "dataset").read()
    assert df.columns[-2:] == ["shard", "x_zone"]
    assert collect_sorted_rows(df, "id", "x_zone") == [
        (1, 77),
        (2, 5),
        (3, 77),
        (4, None),
        (5, None),
    ]


def test_project_raw_does_not_materialize_full_batch_as_python_objects(monkeypatch):
    monkeypatch.setattr(extras.F, "arrow_udf", lambda return_type: lambda func: func)
    fields = {f"member {index}": "x" * 20 for index in range(20)}
    lines = pa.array([json.dumps(fields), None] * 4_000)
    schema = StructType([OVERFLOW_FIELD])
    tracemalloc.start()
    try:
        projected = extras.project_raw(lines, schema)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected_row = {
        OVERFLOW_FIELD.name: [
            (name, json.dumps(value)) for name, value in fields.items()
        ]
    }
    assert projected.to_pylist() == [expected_row, None] * 4_000
    assert peak_bytes < lines.nbytes


def test_fallback_parsing_uses_one_python_worker_at_a_time(spark, tmp_path):
    nested_json = (
        json.dumps(product(1, a=1))[:-1]
        + ', "sources": '
        + "[" * 1_100
        + "]" * 1_100
        + "}"
    )
    feed_path = write_feed(tmp_path / "feed.jsonl", [nested_json])
    with executed_plans(spark) as plans:
        load_products(spark, feed_path, tmp_path / "dataset", keep_extras=True)
    assert collect_members(ProductDataset(spark, tmp_path / "dataset")) == {1: {"a": 1}}
    assert (
        max(plan.split("Initial Plan")[0].count("ArrowEvalPython") for plan in plans)
        == 1
    )
