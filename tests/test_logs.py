"""Tests for request log compaction. All responses are synthetic."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardmill.cli import main
from cardmill.errors import InputError
from cardmill.jobs import logs
from cardmill.jobs.crawl import fetch_responses
from cardmill.jobs.logs import LogCompaction, compact_log
from cardmill.sources import storage
from cardmill.sources.transport import Client, Reply
from tests.support import (
    executed_plans,
    read_folder_files,
    make_df,
    collect_sorted_rows,
)


def write_batches(folder, batches):
    folder.mkdir(exist_ok=True)
    for name, rows in batches.items():
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")


def answers(response_ids):
    """Build skewed response rows, half of which share one hot nm_id."""
    return [
        {"response_id": n, "nm_id": 500 if n % 2 else n, "body": f"[{n}]"}
        for n in response_ids
    ]


def test_compaction_merges_and_sorts_small_files_and_skips_large_files(spark, tmp_path):
    log = tmp_path / "log"
    write_batches(log, {f"part-{n}": answers(range(n, 1_000, 20)) for n in range(20)})
    write_batches(
        log, {"copy": answers([0, 1, 1]), "large": answers(range(1_000, 9_000))}
    )
    (log / "_draft").write_bytes(b"left by a lost task")
    large_file_content = (log / "large.parquet").read_bytes()

    result = compact_log(spark, log, target_file_bytes=12_000)
    parts = [pq.read_table(file).to_pylist() for file in sorted(log.glob("part-*"))]
    assert result == LogCompaction(
        merged=21, written=len(parts), answers=1_000, copies=3
    )
    expected = sorted(
        answers(range(1_000)), key=lambda row: (row["nm_id"], row["response_id"])
    )
    assert sum(parts, []) == expected and max(map(len, parts)) < 500
    assert (log / "large.parquet").read_bytes() == large_file_content


def test_highly_compressed_log_is_sorted_in_parallel_into_one_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "SORT_BYTES", 100_000)
    log = tmp_path / "log"
    rows = [row | {"body": "0" * 1_000} for row in answers(range(1_000))]
    write_batches(log, {"even": rows[::2], "odd": rows[1::2], "copies": rows[::10]})
    with executed_plans(spark) as plans:
        assert compact_log(spark, log) == LogCompaction(3, 1, answers=1_000, copies=100)
    (num_partitions,) = set(
        re.findall(r"rangepartitioning\(.*, (\d+)\)", "\n".join(plans))
    )
    assert int(num_partitions) >= 11
    (compacted_file,) = log.glob("part-*")
    expected = sorted(rows, key=lambda row: (row["nm_id"], row["response_id"]))
    assert pq.read_table(compacted_file).to_pylist() == expected


def test_listing_log_compaction_preserves_undeclared_columns_and_is_idempotent(
    spark, tmp_path
):
    log = tmp_path / "log"
    page = {"response_id": 1, "cat_id": 2, "page": 1}
    write_batches(log, {"a": [page], "b": [page | {"proxy.name": "x"}]})
    assert main(["compact-log", "--log", str(log)]) == 0
    assert collect_sorted_rows(spark.read.parquet(str(log))) == [
        (1, 2, 1, None),
        (1, 2, 1, "x"),
    ]
    before = read_folder_files(log)
    assert (
        compact_log(spark, log) == LogCompaction() and read_folder_files(log) == before
    )


def test_compaction_rejects_non_log_paths(spark, tmp_path):
    write_batches(tmp_path / "products", {"a": [{"id": 1}], "b": [{"id": 1}]})
    for name in ("products", "products/a.parquet", "nothing"):
        with pytest.raises(InputError):
            compact_log(spark, tmp_path / name)


def test_crawl_does_not_refetch_after_interrupted_compaction(
    spark, tmp_path, monkeypatch
):
    ids = make_df(spark, "nm_id long", [(1,), (2,)])
    log = tmp_path / "log"
    client = Client(lambda request, timeout_s: Reply(200, "{}"), 2, chains_per_batch=1)
    expected = collect_sorted_rows(fetch_responses(ids, log, client))

    def raise_interrupted(version, target):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(storage, "_finish_patch", raise_interrupted)
        compact_log(spark, log)
    assert collect_sorted_rows(fetch_responses(ids, log, client)) == expected
    assert len(read_folder_files(log, "part-*")) == 1
