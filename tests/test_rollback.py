"""Rolling back a run must produce the same dataset as loading only the remaining runs."""

import random

import pytest

from cardmill.errors import DatasetError
from cardmill.jobs.load import LoadOptions, load_products, load_runs
from cardmill.jobs.maintain import rollback_load_run
from cardmill.sources.dataset import ProductDataset
from cardmill.sources.state import IdState
from tests.support import (
    collect_column,
    read_folder_files,
    product,
    collect_sorted_rows,
    write_feed,
)


def loaded(spark, folder, runs, options=None):
    for run_id, lines in runs.items():
        write_feed(folder / "runs" / f"run-{run_id}.jsonl", lines)
    load_runs(spark, folder / "runs", folder / "dataset", options)
    return ProductDataset(spark, folder / "dataset")


def content(dataset):
    return collect_sorted_rows(dataset.read()), collect_sorted_rows(
        dataset.loaded_ids()
    )


def test_out_of_order_rollbacks_match_loading_remaining_runs(spark, tmp_path):
    rng = random.Random(4)
    options = LoadOptions(keep_extras=True, partition_by=["shard"])

    def make_random_product():
        return product(rng.randrange(60), price=rng.randrange(4), tag=rng.randrange(99))

    runs = {
        run_id: [make_random_product() for _ in range(30)] for run_id in (1, 2, 3, 10)
    }
    dataset = loaded(spark, tmp_path, runs, options)
    for run_id in (3, 2):
        rollback_load_run(spark, dataset.folder, run_id, tmp_path / "runs")
        del runs[run_id]
    assert content(dataset) == content(
        loaded(spark, tmp_path / "without", runs, options)
    )


def test_rollback_reports_counts_preserves_other_files_and_allows_reload(
    spark, tmp_path, monkeypatch
):
    runs = {
        1: [product(1)],
        2: [*map(product, (1, 2, 3))],
        3: [product(3, price=0), product(2)],
    }
    dataset = loaded(spark, tmp_path, runs)
    files_before = read_folder_files(dataset.folder)

    def roll_back():
        return rollback_load_run(spark, dataset.folder, 2, tmp_path / "runs")

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(IdState, "remove", raise_interrupted)
        roll_back()
    assert read_folder_files(dataset.folder) == files_before

    rollback = roll_back()
    assert (rollback.kept, rollback.replaced, rollback.removed) == (1, 1, 1)
    assert collect_column(rollback.withdrawn, "id") == [2, 3]
    assert collect_sorted_rows(dataset.read(), "id", "shard", "run_id") == [
        (1, 0, 1),
        (2, 0, 3),
    ]
    files_after = read_folder_files(dataset.folder)
    assert all(
        "run_id2" in file.name for file in files_before.keys() - files_after.keys()
    )

    assert str(roll_back()) == "kept 2, replaced 0 and removed 0 rows"
    assert read_folder_files(dataset.folder) == files_after
    corrected_feed = write_feed(tmp_path / "mended", runs[2])
    assert (
        load_products(spark, corrected_feed, dataset.folder, append=True).appended == 1
    )


def test_rollback_requires_run_id_on_rows(spark, tmp_path):
    dataset = loaded(spark, tmp_path, {5: [product(1)]})
    assert rollback_load_run(spark, dataset.folder, 5, tmp_path / "runs").removed == 1
    assert content(dataset) == ([], [])
    load_products(spark, tmp_path / "runs", dataset.folder)
    with pytest.raises(DatasetError, match="which run"):
        rollback_load_run(spark, dataset.folder, 5, tmp_path / "runs")
