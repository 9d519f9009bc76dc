"""Tests for lossy type conversions on another writer's files. The bad values are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cardmill.cli import main
from cardmill.functions.conversions import conversion_error
from cardmill.jobs import maintain, reshape
from tests.support import (
    read_folder_files,
    make_df,
    explain_plan,
    product,
    record,
    collect_sorted_rows,
)
from tests.test_inherited import write_legacy_dataset

RUNS = [
    [product(1, sale_price=90, weight=2**53 + 1), product(2, sale_price=80, weight=3)],
    [
        product(3, sale_price=12.5, root=2.0**60, weight=0.5),
        product(4, sale_price=None, root=7.0),
    ],
    [product("5", sale_price="free"), product("six", sale_price="60")],
]
UNCONVERTED = [
    (None, "id", "string", "six", "unfit"),
    (1, "weight", "bigint", str(2**53 + 1), "rounded"),
    (3, "root", "double", float(2**60), "imprecise"),
    (3, "sale_price", "double", 12.5, "unfit"),
    (5, "sale_price", "string", "free", "unfit"),
]


def unconverted(df):
    return [
        (
            *id_and_column,
            stored_type,
            float(value) if stored_type == "double" else value,
            error,
        )
        for *id_and_column, stored_type, value, error in collect_sorted_rows(
            df.drop("file")
        )
    ]


def test_conversion_error_classifies_individual_values(spark):
    cases = [
        ("double", "long", 7.0, None),
        ("double", "long", None, None),
        ("double", "long", 2.0**53 - 1, None),
        ("double", "long", -(2.0**53), "imprecise"),
        ("float", "long", 2.0**24, "imprecise"),
        ("double", "long", 2.0**63, "unfit"),
        ("double", "long", float("nan"), "unfit"),
        ("decimal(20)", "long", Decimal(2**63), "unfit"),
        ("long", "double", 2**60, None),
        ("long", "double", None, None),
        ("long", "double", 2**63 - 1, "rounded"),
        ("string", "long", "", "unfit"),
        ("boolean", "long", True, "unfit"),
        ("array<long>", "string", [1], None),
        ("array<long>", "array<double>", [], None),
        ("array<double>", "array<long>", [2.0**53, None, 0.5], "unfit"),
        (
            "struct<a:array<long>>",
            "struct<a:array<double>,b:int>",
            {"a": [2**53 + 1]},
            "rounded",
        ),
    ]
    schema = ", ".join(f"c{i} {case[0]}" for i, case in enumerate(cases))
    error_cols = [
        conversion_error(
            F.col(f"c{i}"), DataType.fromDDL(stored_type), DataType.fromDDL(target_type)
        )
        for i, (stored_type, target_type, _, _) in enumerate(cases)
    ]
    df = make_df(spark, schema, [tuple(case[2] for case in cases)])
    assert df.select(F.array(*error_cols)).first()[0] == [case[3] for case in cases]


def test_audit_counts_and_lists_conversion_errors_without_modifying_files(
    spark, tmp_path
):
    dataset = write_legacy_dataset(spark, tmp_path / "dataset", RUNS)
    files_before = read_folder_files(dataset.folder)
    profile = collect_sorted_rows(reshape.audit_stored_types(spark, dataset.folder))
    assert [row for row in profile if row[0] in ("root", "sale_price")] == [
        ("root", "double", "bigint", 1, 2, 2, 1, 0, 0),
        ("root", "void", "bigint", 2, 4, 0, 0, 0, 0),
        ("sale_price", "bigint", "bigint", 1, 2, 2, 0, 0, 0),
        ("sale_price", "double", "bigint", 1, 2, 1, 0, 0, 1),
        ("sale_price", "string", "bigint", 1, 2, 2, 0, 0, 1),
    ]
    output_dir = str(tmp_path / "values")
    assert (
        main(["audit-types", "--dataset", str(dataset.folder), "--output", output_dir])
        == 0
    )
    assert unconverted(spark.read.parquet(output_dir)) == UNCONVERTED
    plan = explain_plan(dataset.unconverted_values())
    assert "Exchange" not in plan and "description:string" not in plan
    assert read_folder_files(dataset.folder) == files_before


def test_rewrites_preserve_unconverted_values_without_duplicates(spark, tmp_path):
    dataset = write_legacy_dataset(spark, tmp_path / "dataset", RUNS)
    maintain.upsert_products(
        make_df(spark, "product_records", [record(1, 4, 0)]), dataset.folder
    )
    assert (
        unconverted(spark.read.parquet(str(dataset.unconverted_folder)))
        == UNCONVERTED[2:4]
    )
    assert unconverted(dataset.unconverted_values()) == UNCONVERTED
    for _ in range(2):
        reshape.unify_dataset_types(spark, dataset.folder)
        assert unconverted(dataset.unconverted_values()) == UNCONVERTED
    assert dataset.layout().foreign == ()


def test_repartition_keeps_unconverted_values_with_partition_columns_and_case_collisions(
    spark, tmp_path
):
    run = [
        product(1, root="none", color="a", Color="b", sale_price=0.5),
        product(2, root="7"),
    ]
    dataset = write_legacy_dataset(spark, tmp_path / "dataset", [run], [["root"]])
    reshape.repartition_dataset(spark, dataset.folder, ["shard"])
    assert unconverted(dataset.unconverted_values()) == [
        (1, "root", "string", "none", "unfit"),
        (1, "sale_price", "double", 0.5, "unfit"),
    ]
