"""Tests for legacy datasets written by pandas, which infers a separate schema for each run."""

import json
import math
from itertools import count

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cardmill.errors import DatasetError, InputError
from cardmill.functions.conversions import common_type, converted
from cardmill.jobs import maintain, reshape
from cardmill.jobs.load import load_products
from cardmill.operators.extras import extra_fields_map
from cardmill.schemas import RAW_DATASET
from cardmill.sources import dataset as dataset_module
from cardmill.sources import footers
from cardmill.sources.dataset import ProductDataset
from cardmill.sources.storage import Location
from tests.support import (
    collect_column,
    read_folder_files,
    make_df,
    product,
    record,
    collect_sorted_rows,
    write_feed,
)

RUNS = [
    [product(1, sale_price=90, brand="A", rating=5, root=7)],
    [product(2, sale_price=80, brand="B", rating=4.5), product(3, sale_price=None)],
    [product(4, sale_price=None, brand=None, rating=None)],
    [product("5", price="100", sale_price="7.0", brand=12)],
]
EXPECTED_ROWS = [
    (1, 90, "A", 5.0),
    (2, 80, "B", 4.5),
    (3, None, None, None),
    (4, None, None, None),
    (5, 7, "12", None),
]


def write_legacy_dataset(spark, folder, runs, partition_cols_by_run=()):
    """Write each run to its own Parquet part files, with optional per-run partition columns."""
    folder.mkdir(exist_ok=True)
    for run_index, run in enumerate(runs):
        table = pa.Table.from_pandas(
            pd.DataFrame(run).assign(shard=run_index), preserve_index=False
        )
        write_options = {"basename_template": f"part-{run_index}-{{i}}.parquet"}
        pq.write_to_dataset(
            table,
            folder,
            partition_cols_by_run[run_index] if partition_cols_by_run else None,
            **write_options,
        )
    ids = [str(row["id"]) for run in runs for row in run]
    pq.write_table(pa.table({"id": ids}), folder / "state.parquet")
    return ProductDataset(spark, folder)


def loaded(dataset):
    return collect_sorted_rows(dataset.read(), "id", "sale_price", "brand", "rating")


def test_mixed_schema_dataset_supports_read_append_upsert_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(footers, "_FOOTERS_PER_TASK", 1)
    dataset = write_legacy_dataset(spark, tmp_path / "a dataset", RUNS)
    assert dataset.read().schema == RAW_DATASET and loaded(dataset) == EXPECTED_ROWS

    files_before = read_folder_files(dataset.folder)
    feed_path = write_feed(tmp_path / "feed", [product(5), product(6, sale_price=60)])
    assert load_products(spark, feed_path, dataset.folder, append=True).appended == 1
    assert files_before.items() < read_folder_files(dataset.folder).items()
    monkeypatch.delattr(dataset_module, "take_census")
    assert loaded(dataset) == [*EXPECTED_ROWS, (6, 60, None, None)]

    old_record = record(3, 1, 0, crawl_id=0, price=0)
    recrawl = [record(1, 3, 0, sale_price=30), record(2, 4, 0), old_record]
    recrawl = make_df(spark, "product_records", recrawl)
    assert collect_sorted_rows(maintain.upsert_products(recrawl, dataset.folder)) == [
        (3, "updated")
    ]
    maintain.retire_gone_products(recrawl, dataset.folder, recent_crawls=1)
    expected = [
        EXPECTED_ROWS[1],
        (3, 30, None, None),
        *EXPECTED_ROWS[3:],
        (6, 60, None, None),
    ]
    assert loaded(dataset) == expected

    maintain.compact_dataset(spark, dataset.folder)
    assert loaded(dataset) == expected and not dataset.layout().foreign
    assert collect_column(dataset.loaded_ids(), "id") == [*"23456"]


def test_preserves_undeclared_columns_of_any_name_or_type(spark, tmp_path):
    runs = [
        [
            product(
                1,
                root=1,
                weight=2,
                tags=[],
                box={"w": 1},
                note=["x"],
                Price=5,
                _metadata=1,
            )
        ],
        [
            product(
                2,
                weight=2.5,
                tags=["a"],
                box={"h": None},
                note="y",
                run_id="r",
                big=2**63,
            )
        ],
    ]
    dataset = write_legacy_dataset(spark, tmp_path / "dataset", runs)
    feed_path = write_feed(
        tmp_path / "feed", [product(3, weight=3, Price=6, _metadata=2)]
    )
    load_products(spark, feed_path, dataset.folder, append=True, keep_extras=True)

    def collect_prices_and_extras():
        df = dataset.read()
        rows = collect_sorted_rows(
            df.select("id", "price", extra_fields_map(df.schema))
        )
        return [
            (price, {name: json.loads(text) for name, text in fields})
            for _, price, fields in rows
        ]

    first_extras = {
        "weight": 2,
        "tags": [],
        "box": {"h": None, "w": 1},
        "note": '["x"]',
    }
    second_extras = {
        "weight": 2.5,
        "tags": ["a"],
        "box": {"h": None, "w": None},
        "note": "y",
    }
    expected = [
        (100, first_extras | {"Price": 5, "_metadata": 1}),
        (100, second_extras | {"run_id": "r", "big": 2**63}),
        (100, {"weight": 3, "Price": 6, "_metadata": 2}),
    ]
    assert collect_prices_and_extras() == expected
    reshape.unify_dataset_types(spark, dataset.folder)
    assert collect_prices_and_extras() == expected and len(dataset.census()) == 1


def test_reads_partitions_with_different_path_encodings_and_columns(spark, tmp_path):
    brands = ["Чайка", "a/b c+d", "", None, "plain"]
    runs = [
        [
            product(product_id, brand=brand, root=1)
            for product_id, brand in enumerate(brands, 1)
        ],
        [product(6, brand="B", category_id=10**15), product(7, category_id=None)],
    ]
    dataset = write_legacy_dataset(
        spark, tmp_path / "dataset", runs, [["brand"], ["category_id"]]
    )
    feed_path = write_feed(tmp_path / "feed", [product(8, brand="plain")])
    load_products(spark, feed_path, dataset.folder, append=True)

    assert dataset.layout().partition_by == ("brand",)
    assert collect_sorted_rows(dataset.read(), "id", "brand", "category_id") == [
        *[(product_id, brand, None) for product_id, brand in enumerate(brands, 1)],
        *[(6, "B", 10**15), (7, None, None), (8, "plain", None)],
    ]
    assert collect_column(dataset.read_partition(brand="plain"), "id") == [5, 8]


def test_unify_types_rewrites_only_mismatched_files_and_is_idempotent(spark, tmp_path):
    dataset = write_legacy_dataset(spark, tmp_path / "dataset", RUNS)
    make_df(spark, "products", [product(6, shard=0)]).write.parquet(
        str(dataset.folder), "append"
    )
    (tmp_path / "dataset" / "part-1-0.parquet").rename(
        tmp_path / "dataset" / "odd [name]"
    )
    unchanged_files = read_folder_files(
        dataset.folder, "*snappy.parquet"
    ) | read_folder_files(dataset.folder, "state.parquet")

    report_df = reshape.unify_dataset_types(spark, dataset.folder)

    assert collect_sorted_rows(report_df, "rewritten", "rows") == [
        (False, 1),
        *[(True, 1)] * 3,
        (True, 2),
    ]
    assert "sale_price:void" in "".join(collect_column(report_df, "schema"))
    assert unchanged_files.items() < read_folder_files(dataset.folder).items()
    assert [file_group.schema for file_group in dataset.census()] == [RAW_DATASET]
    assert loaded(dataset) == [*EXPECTED_ROWS, (6, None, None, None)]

    files_before = read_folder_files(dataset.folder)
    assert collect_column(
        reshape.unify_dataset_types(spark, dataset.folder), "rewritten"
    ) == [False]
    assert read_folder_files(dataset.folder) == files_before


@pytest.mark.parametrize("moves", [0, 3])
def test_unify_types_recovers_after_interruption(spark, tmp_path, monkeypatch, moves):
    dataset = write_legacy_dataset(spark, tmp_path / "dataset", RUNS)
    original_move = Location.move_to
    move_counter = count()

    def move_or_interrupt(source, target):
        if next(move_counter) == moves:
            raise InterruptedError
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", move_or_interrupt)
    with pytest.raises(InterruptedError):
        reshape.unify_dataset_types(spark, dataset.folder)
    reshape.unify_dataset_types(spark, dataset.folder)
    assert loaded(dataset) == EXPECTED_ROWS


def test_raises_on_missing_dataset_or_corrupt_parquet_file(spark, tmp_path):
    with pytest.raises(InputError):
        reshape.unify_dataset_types(spark, tmp_path / "dataset")
    dataset = write_legacy_dataset(spark, tmp_path / "dataset", RUNS)
    (tmp_path / "dataset" / "part-9.parquet").write_text(
        "cut short, made up for the test"
    )
    with pytest.raises(DatasetError, match="part-9"):
        dataset.read()


@pytest.mark.parametrize(
    ("first", "second", "common"),
    [
        ("int", "bigint", "bigint"),
        ("bigint", "float", "double"),
        ("void", "boolean", "boolean"),
        ("boolean", "bigint", "string"),
        ("decimal(20,0)", "bigint", "string"),
        (
            "array<struct<b:void>>",
            "array<struct<a:int,b:date>>",
            "array<struct<a:int,b:date>>",
        ),
    ],
)
@pytest.mark.usefixtures("spark")
def test_common_types(first, second, common):
    first = DataType.fromDDL(first)
    second = DataType.fromDDL(second)
    assert (
        common_type(first, second)
        == common_type(second, first)
        == DataType.fromDDL(common)
    )


def test_double_to_bigint_conversion_is_exact_or_null(spark):
    expected = {
        2.0**63: None,
        -(2.0**63): -(2**63),
        2.0**62: 2**62,
        1.5: None,
        -1e30: None,
    }
    expected |= {math.inf: None, math.nan: None, -3.0: -3}
    df = make_df(spark, "key int, x double", enumerate(expected))
    bigint_col = converted(F.col("x"), *map(DataType.fromDDL, ["double", "bigint"]))
    assert collect_sorted_rows(df.select("key", bigint_col)) == list(
        enumerate(expected.values())
    )
