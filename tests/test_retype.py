"""Test that extra columns adapt to schema drift in the feed while preserving field values."""

import json
from datetime import date

import pytest
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType

from cardmill import cli
from cardmill.jobs import maintain, reshape
from cardmill.jobs.load import load_products
from cardmill.operators import extras
from cardmill.sources.dataset import ProductDataset
from cardmill.sources.layout import OVERFLOW_FIELD, build_extra_field
from tests.support import (
    read_folder_files,
    make_df,
    product,
    record,
    collect_sorted_rows,
    write_feed,
)

EARLY_MEMBERS = {
    1: {"zone": 1, "weight": 2, "rare": "x", "Weight": {"a": 1}},
    2: {"zone": 2, "weight": 3, "Weight": {"a": 2}},
}
LATE_MEMBERS = {
    3: {"zone": "n", "weight": 0.5, 'a."b`': [1], "Weight": {"a": 1, "b": "ё"}},
    4: {"zone": "s", "weight": 2**53 + 1, 'a."b`': [], "Weight": {"a": 1, "b": None}},
    5: {"zone": "w", "weight": None, 'a."b`': [2, 3]},
}


def load(dataset, tmp_path, extras_by_id):
    feed = write_feed(
        tmp_path / "feed",
        [product(key, **fields) for key, fields in extras_by_id.items()],
    )
    options = {"keep_extras": True, "partition_by": ["zone"], "append": True}
    load_products(dataset.spark, feed, dataset.folder, **options)


def collect_members(df):
    rows = collect_sorted_rows(df.select("id", extras.extra_fields_map(df.schema)))
    return {
        key: {name: json.loads(text) for name, text in fields} for key, fields in rows
    }


@pytest.fixture
def drifted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(extras, "TYPED_COLUMNS", 4)
    dataset = ProductDataset(spark, tmp_path / "dataset")
    for extras_by_id in (EARLY_MEMBERS, LATE_MEMBERS):
        load(dataset, tmp_path, extras_by_id)
    return dataset


def test_retype_promotes_drifted_and_new_fields_and_demotes_rare_fields(
    spark, tmp_path, drifted, monkeypatch
):
    records = [
        record(1, 1, 0),
        *(record(key, key, 1, crawl_id=2) for key in range(2, 6)),
    ]
    maintain.retire_gone_products(
        make_df(spark, "product_records", records), drifted.folder, 1
    )

    def raise_interrupted(*args):
        raise InterruptedError

    original_files = read_folder_files(drifted.folder)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(reshape, "write_table", raise_interrupted)
        reshape.retype_extras(spark, drifted.folder)
    assert read_folder_files(drifted.folder) == original_files

    assert collect_sorted_rows(reshape.retype_extras(spark, drifted.folder)) == [
        ("Weight", "struct<a:bigint>", "struct<a:bigint,b:string>"),
        ('a."b`', None, "array<bigint>"),
        ("rare", "string", None),
        ("weight", "bigint", "double"),
    ]
    df = drifted.read()
    assert (
        collect_members(df) | collect_members(drifted.read_archive())
        == EARLY_MEMBERS | LATE_MEMBERS
    )
    assert collect_sorted_rows(df.select("id", "zone", "weight", "Weight_2.b")) == [
        (2, 2, 3.0, None),
        (3, None, 0.5, "ё"),
        (4, None, None, None),
        (5, None, None, None),
    ]

    retyped_files = read_folder_files(drifted.folder)
    assert cli.main(["retype-extras", "--dataset", str(drifted.folder)]) == 0
    assert read_folder_files(drifted.folder) == retyped_files

    load(drifted, tmp_path, {2: {"weight": 9}, 6: {"weight": 1.5}})
    assert collect_sorted_rows(drifted.read().filter("weight > 1"), "id", "weight") == [
        (2, 3.0),
        (6, 1.5),
    ]


def test_profile_reports_overflow_counts(drifted, capsys):
    assert collect_sorted_rows(extras.profile_extra_fields(drifted.read())) == [
        ("Weight", "object", 4, 2),
        ('a."b`', "array", 3, 3),
        ("rare", "string", 1, 0),
        ("weight", "null", 1, 1),
        ("weight", "number", 4, 1),
        ("zone", "number", 2, 0),
        ("zone", "string", 3, 3),
    ]
    assert cli.main(["members", "--dataset", str(drifted.folder)]) == 0
    assert "Weight" in capsys.readouterr().out


def test_schema_evolution_preserves_non_json_column_types(spark):
    day = date(2025, 1, 2)
    old_schema = StructType(
        [
            StructField("id", LongType()),
            build_extra_field("day", DateType()),
            OVERFLOW_FIELD,
        ]
    )
    df = spark.createDataFrame(
        [(1, day, {"new": "true"}), (2, None, {"day": '"x"'})], old_schema
    )
    new_schema = extras.evolve_schema(df, old_schema, ())
    assert list(new_schema) == [*old_schema, build_extra_field("new", BooleanType())]
    assert collect_sorted_rows(
        extras.migrate_to_schema(df, old_schema, new_schema, ())
    ) == [(1, day, None, True), (2, None, [("day", '"x"')], None)]


def test_dataset_without_extras_is_not_rewritten(spark, tmp_path):
    load_products(
        spark, write_feed(tmp_path / "feed", [product(1, x=1)]), tmp_path / "dataset"
    )
    original_files = read_folder_files(tmp_path / "dataset")
    assert reshape.retype_extras(spark, tmp_path / "dataset").isEmpty()
    assert read_folder_files(tmp_path / "dataset") == original_files
