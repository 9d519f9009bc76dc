from contextlib import suppress
from itertools import count

import pyarrow.parquet as pq
import pytest

from cardmill.errors import DatasetError
from cardmill.jobs import maintain
from cardmill.jobs.load import load_products
from cardmill.schemas import RAW_DATASET
from cardmill.sources.dataset import ProductDataset
from cardmill.sources.layout import Layout
from cardmill.sources.state import IdState, read_state
from cardmill.sources.storage import Location, recover_interrupted_swap, patching
from tests.support import (
    collect_column,
    read_folder_files,
    make_df,
    product,
    record,
    collect_sorted_rows,
    write_feed,
)


def make_dataset(df, path):
    dataset = ProductDataset(df.sparkSession, path)
    dataset.append(df, df, Layout(RAW_DATASET), "snappy")
    return dataset


@pytest.fixture
def dataset(spark, tmp_path):
    rows = [product(1, shard=7, brand="Old"), product(2, shard=8), product(3, shard=9)]
    return make_dataset(make_df(spark, "products", rows), tmp_path / "dataset")


@pytest.fixture
def recrawl(spark):
    records = [
        record(5, 1, minute=2, price=150),
        record(6, 1, minute=1, price=999),
        record(7, 1, minute=3, price=0),
        record(8, 2, minute=1),
        record(9, 4, minute=1),
    ]
    return make_df(spark, "product_records", records * 2)


def test_upsert_updates_inserts_and_is_idempotent(dataset, recrawl):
    changes = maintain.upsert_products(recrawl, dataset.folder)

    assert collect_sorted_rows(changes) == [(1, "updated"), (4, "inserted")]
    *existing, inserted = collect_sorted_rows(
        dataset.read(), "id", "price", "brand", "shard"
    )
    assert existing == [(1, 150, None, 7), (2, 100, None, 8), (3, 100, None, 9)]
    assert inserted[:3] == (4, 100, None) and inserted[3] in range(10)
    assert collect_column(dataset.loaded_ids(), "id") == ["1", "2", "3", "4"]

    before = read_folder_files(dataset.folder)
    assert maintain.upsert_products(recrawl, dataset.folder).isEmpty()
    assert read_folder_files(dataset.folder) == before


def test_upsert_updates_all_rows_with_duplicate_id(spark, tmp_path, recrawl):
    df = make_df(spark, "products", [product(2, shard=1), product(2, shard=2, price=5)])
    dataset = make_dataset(df, tmp_path / "dataset")
    changes = maintain.upsert_products(recrawl.filter("id = 2"), dataset.folder)
    assert collect_sorted_rows(changes) == [(2, "updated")]
    assert collect_sorted_rows(dataset.read(), "price", "shard") == [(100, 1), (100, 2)]


def test_interrupted_upsert_leaves_dataset_unchanged(dataset, recrawl, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    before = read_folder_files(dataset.folder)
    monkeypatch.setattr(IdState, "extend", raise_interrupted)
    with pytest.raises(InterruptedError):
        maintain.upsert_products(recrawl, dataset.folder)
    assert read_folder_files(dataset.folder) == before


def load_feeds_sequentially(spark, tmp_path, feeds, **options):
    for lines in feeds:
        feed = write_feed(tmp_path / "feed.jsonl", lines)
        load_products(spark, feed, tmp_path / "loaded", append=True, **options)
    return ProductDataset(spark, tmp_path / "loaded")


def test_single_row_upsert_rewrites_only_affected_file(spark, tmp_path):
    feeds = [
        [product(1, brand="a/b"), product(2, brand="a/b")],
        [product(3), "{made up and cut"],
    ]
    dataset = load_feeds_sequentially(spark, tmp_path, feeds, partition_by=["brand"])
    before = read_folder_files(dataset.folder, "part-*")

    update_df = make_df(spark, "product_records", [record(1, 1, minute=1, brand="New")])
    maintain.upsert_products(update_df, dataset.folder)

    (rewritten,) = before.items() - read_folder_files(dataset.folder, "part-*").items()
    assert rewritten[0].parent.name == "brand=a%2Fb"
    assert collect_sorted_rows(dataset.read(), "id", "brand") == [
        (1, "New"),
        (2, "a/b"),
        (3, None),
    ]
    assert spark.read.parquet(str(dataset.quarantine_folder)).count() == 1


def test_patch_interrupted_at_any_move_recovers_to_old_or_new_files(
    spark, tmp_path, monkeypatch
):
    old_files = {"same": "1", "gone": "2", "meta/state/a": "3", "meta/notes": "4"}
    new_files = {"same": "1", "meta/state/a": "5", "meta/notes": "4", "deep/er/b": "6"}
    original_move_to = Location.move_to

    def write_files(folder, files):
        for name, text in files.items():
            (Location(spark, folder) / name).write_bytes(text.encode())

    def read_files(folder):
        files = read_folder_files(folder, "[!.]*")
        return {
            str(file.relative_to(folder)): data.decode() for file, data in files.items()
        }

    for allowed_moves in range(7):
        folder, move_counter = tmp_path / f"folder{allowed_moves}", count()
        write_files(folder, old_files)

        def move_or_interrupt(source, target):
            if next(move_counter) == allowed_moves:
                raise InterruptedError
            original_move_to(source, target)

        monkeypatch.setattr(Location, "move_to", move_or_interrupt)
        with suppress(InterruptedError), patching(Location(spark, folder)) as patch:
            write_files(patch.added, dict(new_files.items() - old_files.items()))
            patch.retired += ["gone", "meta/state"]
        assert read_files(folder) in (old_files, new_files, {})
        monkeypatch.undo()
        recover_interrupted_swap(Location(spark, folder))
        assert read_files(folder) == (new_files if allowed_moves else old_files)


def test_retired_products_are_archived_and_can_be_reloaded(spark, tmp_path):
    dataset = load_feeds_sequentially(
        spark, tmp_path, [[product(1), product(2)], [product(3), product(4)]]
    )
    unaffected_files = dataset.files_holding(make_df(spark, "id long", [(3,)]))
    records = [
        record(1, 1, minute=0, crawl_id=1),
        record(2, 1, minute=0, crawl_id=9, name=None, price=None),
        record(3, 2, minute=0, crawl_id=5, price=0),
        record(4, 3, minute=0, crawl_id=9),
        record(5, 99, minute=0, crawl_id=1),
    ]
    for _ in range(2):
        records_df = make_df(spark, "product_records", records * 2)
        last_seen_df = maintain.retire_gone_products(
            records_df, dataset.folder, recent_crawls=2
        )
        assert collect_sorted_rows(last_seen_df) == [
            (1, 1, True),
            (2, 5, False),
            (3, 9, False),
            (99, 1, True),
        ]
        assert collect_column(dataset.read(), "id") == [2, 3, 4]
        assert collect_column(dataset.read_archive(), "id") == [1]
        assert collect_column(dataset.loaded_ids(), "id") == ["2", "3", "4"]
    assert collect_column(dataset.read(unaffected_files), "id") == [3, 4]
    assert load_feeds_sequentially(spark, tmp_path, [[product(1)]]).read().count() == 4


def test_compaction_writes_one_file_per_fragmented_shard_below_target_size(
    spark, tmp_path, data_folder
):
    products = spark.read.parquet(str(data_folder / "sf0.01" / "products.parquet"))
    dataset = make_dataset(products.repartition(150), tmp_path / "dataset")
    report = maintain.compact_dataset(spark, dataset.folder, target_file_bytes=100_000)
    assert collect_column(report, "files") == [1] * 10
    assert pq.read_table(dataset.folder).num_rows == products.count()


@pytest.mark.parametrize("partition_by", [(), ("brand",)])
def test_compaction_with_keep_layout_preserves_layout_and_quarantine(
    spark, tmp_path, partition_by
):
    feeds = [[product(1, brand="A"), "{made up and cut"], [product(2, brand="A")]]
    dataset = load_feeds_sequentially(spark, tmp_path, feeds, partition_by=partition_by)

    maintain.compact_dataset(spark, dataset.folder, keep_layout=True)

    assert len(dataset.read().inputFiles()) == 1
    assert spark.read.parquet(str(dataset.quarantine_folder)).count() == 1
    load_feeds_sequentially(
        spark, tmp_path, [[product(2), product(3)]], partition_by=partition_by
    )
    assert collect_sorted_rows(dataset.read(), "id", "brand") == [
        (1, "A"),
        (2, "A"),
        (3, None),
    ]


def test_compaction_preserves_all_rows_and_splits_only_large_shards(spark, tmp_path):
    df = spark.range(3_000).selectExpr(
        "id",
        "sha2(string(id), 512) AS description",
        "IF(id % 7 = 0, NULL, 'Kettle') AS name",
        "IF(id < 2900, 0, id % 2 + 1) AS shard",
    )
    dataset = make_dataset(df.repartition(20), tmp_path / "dataset")
    rows_before = collect_sorted_rows(dataset.read())
    state_before = collect_sorted_rows(dataset.loaded_ids())

    report = maintain.compact_dataset(spark, dataset.folder, target_file_bytes=150_000)

    assert dataset.read().schema == RAW_DATASET
    assert (
        collect_sorted_rows(dataset.read()),
        collect_sorted_rows(dataset.loaded_ids()),
    ) == (rows_before, state_before)
    large_shard, *small_shards = collect_sorted_rows(report)
    assert large_shard[:5] == (0, 2_900, 0, 2_899, 2_900 * 128) and large_shard[5] in (
        3,
        4,
    )
    assert small_shards == [
        (1, 50, 2_900, 2_998, 6_400, 1),
        (2, 50, 2_901, 2_999, 6_400, 1),
    ]
    assert (
        len(list((tmp_path / "dataset").glob("shard=*/part-*"))) == large_shard[5] + 2
    )


def test_compaction_aborts_swap_on_data_mismatch(spark, dataset, monkeypatch):
    monkeypatch.setattr(
        maintain, "_into_files", lambda df, *_: df.replace("Old", "Damaged")
    )
    before = read_folder_files(dataset.folder)
    with pytest.raises(DatasetError, match="differs"):
        maintain.compact_dataset(spark, dataset.folder)
    assert read_folder_files(dataset.folder) == before


def test_in_place_state_merge_deduplicates_ids_and_is_idempotent(spark, tmp_path):
    path = tmp_path / "state"
    written_ids = make_df(spark, "id long", [(123,), (2,), (10,)])
    make_df(spark, "id string", zip(["0123", "2", "2", None])).write.parquet(str(path))

    merged_df = maintain.save_merged_state(written_ids, path)

    assert collect_sorted_rows(merged_df) == [
        ("0123", False),
        ("10", True),
        ("123", True),
        ("2", False),
    ]
    assert [row.id for row in spark.read.parquet(str(path)).collect()] == [
        "0123",
        "10",
        "123",
        "2",
    ]
    before = read_folder_files(path)
    assert maintain.save_merged_state(written_ids, path).filter("added").isEmpty()
    assert read_folder_files(path) == before


def test_missing_or_invalid_state_reads_as_empty(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    make_df(spark, "other long", [(1,)]).write.parquet(str(tmp_path / "without_id"))
    make_df(spark, "id long", [(1,), (1,), (None,)]).write.parquet(
        str(tmp_path / "numeric")
    )
    for name in ("missing", "empty", "without_id"):
        assert read_state(spark, tmp_path / name).isEmpty()
    assert collect_sorted_rows(read_state(spark, tmp_path / "numeric")) == [("1",)]
