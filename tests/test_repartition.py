"""Tests for dataset repartitioning, where any string must round-trip as a partition value."""

import pytest
from pyspark.sql import functions as F

from cardmill.errors import ConfigurationError, DatasetError
from cardmill.functions.folder_names import (
    encode_folder_name,
    decode_folder_name,
    unencodable_value,
)
from cardmill.jobs import maintain
from cardmill.jobs.load import load_products
from cardmill.jobs.reshape import repartition_dataset
from cardmill.schemas import RAW_DATASET
from cardmill.sources.dataset import ProductDataset
from tests.support import (
    collect_column,
    read_folder_files,
    make_df,
    explain_plan,
    product,
    record,
    collect_sorted_rows,
    write_feed,
)

BRANDS = [
    None,
    "",
    " ",
    "~",
    "~~",
    "+",
    "007",
    "7",
    "Acme",
    "ACME",
    "Acme ",
    "a/b=c%41",
    "..",
    "*?[{\\:",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{GRINNING FACE}\0\n",
    "__HIVE_DEFAULT_PARTITION__",
    "null",
    "Я" * 5_000,
    "Я" * 5_000 + "!",
]


@pytest.fixture
def load(spark, tmp_path):
    def load_feed(lines, **options):
        load_products(
            spark, write_feed(tmp_path / "feed", lines), tmp_path / "dataset", **options
        )
        return ProductDataset(spark, tmp_path / "dataset")

    return load_feed


def test_repartition_creates_one_folder_per_value_and_round_trips(spark, load):
    lines = [
        product(product_id, brand=brand)
        for product_id, brand in enumerate(BRANDS * 2, 1)
    ]
    dataset = load(lines, partition_by=["shard"])
    rows_before = collect_sorted_rows(dataset.read())
    folders_before = dataset.data_entries()
    state_before = read_folder_files(dataset.state_folder)

    repartition_dataset(spark, dataset.folder, ["brand"])
    assert (
        dataset.read().schema == RAW_DATASET
        and collect_sorted_rows(dataset.read()) == rows_before
    )
    assert len(dataset.data_entries()) == len(BRANDS)
    assert {"brand=007", "brand=Acme+", "brand=~"} < set(dataset.data_entries())
    for brand in (None, "", BRANDS[-1]):
        assert (
            collect_column(dataset.read_partition(brand=brand), "brand") == [brand] * 2
        )
    assert "PartitionFilters: []" not in explain_plan(dataset.read_partition(brand=""))

    for partition_by in ([], ["shard"]):
        repartition_dataset(spark, dataset.folder, partition_by)
    assert (collect_sorted_rows(dataset.read()), dataset.data_entries()) == (
        rows_before,
        folders_before,
    )
    assert read_folder_files(dataset.state_folder) == state_before


def test_append_upsert_and_compaction_respect_exact_folders(spark, load):
    load(
        [product(1, brand=""), product(2)],
        partition_by=["brand", "shard"],
        exact_folders=True,
    )
    dataset = load([product(1), product(3, brand=BRANDS[-1])], append=True)
    recrawl = make_df(spark, "product_records", [record(1, 2, 0, brand="")])
    maintain.upsert_products(recrawl, dataset.folder)
    maintain.compact_dataset(spark, dataset.folder, keep_layout=True)
    assert collect_sorted_rows(dataset.read(), "id", "brand") == [
        (1, ""),
        (2, ""),
        (3, BRANDS[-1]),
    ]


def test_invalid_or_lossy_repartition_leaves_dataset_unchanged(spark, load):
    dataset = load([product(1, brand="")])
    before = read_folder_files(dataset.folder)
    for invalid_columns in (["region"], ["brand", "brand"], RAW_DATASET.names):
        with pytest.raises(ConfigurationError):
            repartition_dataset(spark, dataset.folder, invalid_columns)
    with pytest.raises(DatasetError, match="differs"):
        repartition_dataset(spark, dataset.folder, ["brand"], exact_folders=False)
    assert read_folder_files(dataset.folder) == before


def test_invalid_utf8_values_round_trip_with_distinct_folder_names(spark):
    text_col = F.col("raw").cast("string")
    decoded_col = decode_folder_name(
        encode_folder_name(text_col), unencodable_value(text_col)
    )
    df = make_df(spark, "raw binary", [(b"\xff",), (b"\xfe",), (b"\xef\xbf\xbd",)])
    result_df = df.select(
        "raw", encode_folder_name(text_col), decoded_col.cast("binary")
    )
    raw_values, folder_names, decoded_values = zip(*collect_sorted_rows(result_df))
    assert raw_values == decoded_values and len(set(folder_names)) == 3
