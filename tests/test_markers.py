"""Test that a run is loaded only after every file listed in its completion marker has arrived."""

import json
import shutil

import pytest

from cardmill import cli
from cardmill.errors import InputError
from cardmill.sources.dataset import ProductDataset
from cardmill.sources.markers import mark_run, find_complete_runs
from cardmill.sources.storage import Location
from cardmill.streaming.products import stream_products
from tests.support import product, collect_sorted_rows, write_feed


def test_manifest_lists_run_files_and_is_immutable(spark, tmp_path):
    landing = Location(spark, tmp_path)
    part = write_feed(tmp_path / "run_id=7" / "a", ["{}"])
    (part.parent / "_SUCCESS").touch()
    for _ in range(2):
        assert cli.main(["mark-run", "--landing", str(tmp_path), "--run-id", "7"]) == 0
        assert json.loads((tmp_path / "run-7.done").read_text()) == {"run_id=7/a": 3}

    write_feed(part, ["{}", "{}"])
    with pytest.raises(InputError, match="already there"):
        mark_run(landing, 7)
    with pytest.raises(InputError, match="No run 8"):
        mark_run(landing, 8)


def test_complete_runs_require_marker_and_matching_file_sizes(spark, tmp_path, caplog):
    # The truncated manifest is synthetic.
    markers = {
        1: "",
        2: "ok",
        3: '{"run-3": 3}',
        4: '{"run-4": 4}',
        5: '{"run-5"',
        6: "",
    }
    for run_id in (*markers, 7):
        write_feed(tmp_path / f"run-{run_id}", ["{}"])
    for run_id, content in (markers | {8: "", 9: '{"run-1": 3}'}).items():
        (tmp_path / f"run-{run_id}.done").write_text(content)

    complete_runs = find_complete_runs(Location(spark, tmp_path), skip={6})
    assert complete_runs == {
        run_id: [f"{tmp_path}/run-{run_id}"] for run_id in (1, 2, 3)
    }
    assert [record.args[0] for record in caplog.records] == [4, 5, 9]


def test_stream_waits_for_part_file_that_arrives_after_marker(spark, tmp_path):
    staging = tmp_path / "written"
    landing = tmp_path / "landing"
    dataset = ProductDataset(spark, tmp_path / "dataset")

    def run_stream_and_collect():
        paths = landing, dataset.folder, tmp_path / "progress"
        stream_products(spark, *paths, wait_for_marker=True).awaitTermination()
        return collect_sorted_rows(dataset.read(), "id", "price", "shard", "run_id")

    write_feed(staging / "run-1" / "a.jsonl", [product(1, price=1), product(2)])
    late_part = write_feed(staging / "run-1" / "b[1].jsonl", [product(1, price=2)])
    write_feed(staging / "run-2.jsonl", [product(3)])
    for run_id in (1, 2):
        mark_run(Location(spark, staging), run_id)

    shutil.copytree(staging, landing, ignore=lambda *_: [late_part.name])
    assert run_stream_and_collect() == [(3, 100, 0, 2)]

    write_feed(landing / "run-1" / "stray.jsonl", [product(4)])
    shutil.copy(late_part, landing / "run-1")
    assert run_stream_and_collect() == [(1, 2, 2, 1), (2, 100, 1, 1), (3, 100, 0, 2)]
