"""Test the bucketed ID state: lookups that avoid shuffling it, rebucketing and file compaction."""

import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardmill.jobs.load import load_products, load_runs
from cardmill.sources import state as state_module
from cardmill.sources.buckets import parse_bucket_id
from cardmill.sources.dataset import ProductDataset
from cardmill.sources.state import FILES_PER_TIER, IdState, read_state
from cardmill.sources.storage import Location
from tests.support import (
    collect_column,
    executed_plans,
    read_folder_files,
    make_df,
    explain_plan,
    product,
    collect_sorted_rows,
    steps_up_to_join,
    write_feed,
)


@pytest.fixture
def state(spark, tmp_path):
    return IdState(Location(spark, tmp_path / "it's a 100% state"))


def read_ids_by_file(folder):
    return {
        file.name: pq.read_table(file)["id"].to_pylist()
        for file in read_folder_files(folder, "part-*")
    }


def test_append_does_not_shuffle_or_broadcast_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state_module, "BUCKET_BYTES", 8_000)
    dataset = ProductDataset(spark, tmp_path / "dataset")
    first_feed = write_feed(tmp_path / "first", map(product, range(1, 2_001)))
    load_products(spark, first_feed, dataset.folder)
    files_before = read_ids_by_file(dataset.state_folder)
    assert len(files_before) == 4

    with executed_plans(spark) as plans:
        second_feed = write_feed(tmp_path / "second", map(product, range(1_990, 2_004)))
        assert (
            load_products(spark, second_feed, dataset.folder, append=True).appended == 3
        )
    plan_paths = steps_up_to_join(plans, "Bucketed: true")
    assert plan_paths and not any(
        "Exchange" in node or node == "Sort" for path in plan_paths for node in path
    )
    assert read_ids_by_file(dataset.state_folder) | files_before == read_ids_by_file(
        dataset.state_folder
    )
    assert spark.catalog.listTables() == []


def test_unbucketed_state_is_migrated_and_rebucketed_on_growth(
    spark, state, monkeypatch
):
    monkeypatch.setattr(state_module, "BUCKET_BYTES", 20_000)
    make_df(spark, "id string", zip(["1", "1", "02", "3", None])).write.parquet(
        str(state.folder)
    )
    df = make_df(
        spark, "id long, row string", [(1, "a"), (2, "b"), (2, "c"), (None, "d")]
    )
    assert collect_sorted_rows(state.unknown(df, 4)) == [
        (None, "d"),
        (2, "b"),
        (2, "c"),
    ]
    assert list(read_ids_by_file(state.folder).values()) == [["02", "1", "3"]]

    state.extend(state.unknown(spark.range(10_000), 10_000))
    ids_by_file = read_ids_by_file(state.folder)
    assert len({parse_bucket_id(name) for name in ids_by_file}) >= 8
    assert all(ids == sorted(ids) for ids in ids_by_file.values())
    assert Counter(sum(ids_by_file.values(), [])) == Counter(
        ["02", *map(str, range(10_000))]
    )
    assert collect_column(state.unknown(spark.range(10_002), 10_002), "id") == [
        10_000,
        10_001,
    ]


def test_small_lookup_uses_bucket_pruning(spark, state, monkeypatch):
    monkeypatch.setattr(state_module, "BUCKET_BYTES", 10_000)
    state.replace(spark.range(10_000), 10_000)
    df = make_df(
        spark, "id long, row string", [(5, "a"), (-1, "b"), (-1, "c"), (None, "d")]
    )
    buckets_df = make_df(spark, "id string", zip(["5", "-1"])).selectExpr(
        "pmod(hash(id), 16) AS bucket"
    )
    expected_buckets = set(collect_column(buckets_df, "bucket"))
    for file in read_folder_files(state.folder, "part-*"):
        if parse_bucket_id(file.name) not in expected_buckets:
            file.write_bytes(b"spoilt for the test")

    unmatched_df = state.unknown(df, 4)
    assert f"SelectedBucketsCount: {len(expected_buckets)} out of 16" in explain_plan(
        unmatched_df
    )
    assert collect_sorted_rows(unmatched_df) == [(None, "d"), (-1, "b"), (-1, "c")]
    assert collect_sorted_rows(state.unknown(df.filter("id IS NULL"), 1)) == [
        (None, "d")
    ]


def test_many_appends_keep_state_compact_and_sorted_and_preserve_data_files(
    spark, tmp_path
):
    dataset = ProductDataset(spark, tmp_path / "dataset")
    for run_id in range(1, 201):
        write_feed(
            tmp_path / f"landing{run_id // 198}" / f"run-{run_id}", [product(run_id)]
        )
    load_runs(spark, tmp_path / "landing0", dataset.folder)
    initial_data_files = dataset.data_files()
    load_runs(spark, tmp_path / "landing1", dataset.folder)

    ids_per_file = sorted(read_ids_by_file(dataset.state_folder).values())
    assert ids_per_file == [sorted(map(str, range(1, 198))), ["198"], ["199"], ["200"]]
    assert len(initial_data_files) == 197 and set(initial_data_files) < set(
        dataset.data_files()
    )


def add_file(state, ids):
    name = f"part-00000-{uuid.uuid4()}_00000.c000.snappy.parquet"
    pq.write_table(pa.table({"id": sorted(map(str, ids))}), f"{state.folder}/{name}")


def test_compaction_preserves_higher_tier_files(spark, state):
    state.replace(spark.range(100_000))
    large_files = read_ids_by_file(state.folder)
    for i in range(1, 2 * FILES_PER_TIER + 1):
        add_file(state, [-i])
        state.merge_tiers()
        assert len(read_folder_files(state.folder, "part-*")) <= FILES_PER_TIER
    assert large_files.keys() < read_ids_by_file(state.folder).keys()
    assert read_state(spark, state.folder).count() == 100_000 + 2 * FILES_PER_TIER


def test_compaction_interrupted_between_moves_preserves_all_ids(
    spark, tmp_path, monkeypatch
):
    dataset = ProductDataset(spark, tmp_path / "dataset")
    original_move = Location.move_to
    load_products(spark, write_feed(tmp_path / "feed", [product(1)]), dataset.folder)
    for product_id in range(2, FILES_PER_TIER + 1):
        add_file(dataset.state, [product_id])

    def move_then_interrupt(source, target):
        original_move(source, target)
        if source.name.startswith("part-"):
            raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Location, "move_to", move_then_interrupt)
        dataset.state.merge_tiers()
    assert not dataset.recover()
    assert list(read_ids_by_file(dataset.state_folder).values()) == [[*"12345678"]]
