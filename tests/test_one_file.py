"""Tests for distributed concatenation of part files and for reading the result in splits."""

import json
import random

import pytest
from pyspark.errors import SparkRuntimeException

from cardmill import cli
from cardmill.sources import id_files, one_file
from cardmill.sources.lines import write_lines
from cardmill.sources.storage import Location
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def in_small_blocks(monkeypatch):
    monkeypatch.setattr(one_file, "BLOCK_BYTES", 32_768)
    monkeypatch.delattr(Location, "join_files")


def write_parts(folder, sizes):
    folder.mkdir()
    parts = [random.Random(size).randbytes(size) for size in sizes]
    for part_number, content in enumerate(parts, 99_998):
        (folder / f"part-{part_number}").write_bytes(content)
    (folder / "_SUCCESS").write_text("no part")
    return b"".join(parts)


@pytest.mark.usefixtures("in_small_blocks")
def test_concat_handles_unaligned_block_and_part_boundaries(spark, tmp_path):
    folder = tmp_path / "100% of the parts"
    file = tmp_path / "one file"
    content = write_parts(folder, [32_768, 0, 1, 100_000, 7, 31_064])
    one_file.concat_part_files(Location(spark, folder), Location(spark, file))
    assert file.read_bytes() == content


@pytest.mark.usefixtures("in_small_blocks")
def test_truncated_part_leaves_existing_file_unchanged(spark, tmp_path, monkeypatch):
    file = tmp_path / "ids.txt"
    original_file_sizes = Location.file_sizes
    file.write_text("1\n")

    def inflate_file_sizes(folder):
        return {name: size + 1 for name, size in original_file_sizes(folder).items()}

    monkeypatch.setattr(Location, "file_sizes", inflate_file_sizes)
    with pytest.raises(OSError, match="Only 20 of the 22 bytes"):
        write_lines(
            spark.range(10, numPartitions=2).selectExpr("string(id)"),
            file,
            one_file=True,
        )
    assert file.read_text() == "1\n"


@pytest.mark.usefixtures("in_small_blocks", "like_a_cluster")
def test_multipart_json_array_round_trips_in_order(spark, tmp_path):
    file = tmp_path / "ids.json"
    ids = range(-300, 90_000, 3)
    id_files.export_ids(
        spark.range(-300, 90_000, 3), file, as_array=True, one_file=True
    )
    assert json.loads(file.read_text()) == list(ids)
    assert collect_sorted_rows(id_files.read_exported_ids(spark, file)) == list(
        zip(ids, range(len(ids)))
    )


def test_generate_ids_and_extract_support_single_file_output(spark, tmp_path):
    ids_file, log, feed = (tmp_path / name for name in ("ids.txt", "log", "feed.jsonl"))
    make_df(spark, "responses", []).write.parquet(str(log))
    for command in (
        ["generate-ids", "--count=40", f"--output={ids_file}"],
        ["extract", f"--ids={ids_file}", f"--log={log}", f"--feed={feed}"],
    ):
        assert cli.main([*command, "--one-file"]) == 0
    feed_ids = [json.loads(line)["id"] for line in feed.read_text().splitlines()]
    assert len(feed_ids) == 40 and sorted(feed_ids) == sorted(
        map(int, ids_file.read_text().split())
    )


def test_single_file_output_preserves_encoding(spark, tmp_path):
    lines = make_df(spark, "line string", [("чай",)]).union(
        make_df(spark, "line string", [("é",)])
    )
    assert write_lines(lines, tmp_path / "lines", "utf-16", one_file=True) == 2
    assert (tmp_path / "lines").read_bytes().decode("utf-16-le") == "чай\né\n"


@pytest.mark.parametrize(
    ("text", "ids"), [("[9, 2,\r\n 5]", [9, 2, 5]), ("3\n\n1\n", [3, 1]), ("[]", [])]
)
def test_reads_ids_exported_by_other_tools(spark, tmp_path, text, ids):
    (tmp_path / "ids").write_text(text)
    result_df = id_files.read_exported_ids(spark, tmp_path / "ids")
    assert collect_sorted_rows(result_df, "position", "id") == list(enumerate(ids))


def test_read_raises_on_invalid_id(spark, tmp_path):
    (tmp_path / "ids").write_text("[1, 2.5]")
    with pytest.raises(SparkRuntimeException, match=r"Not an id in .*: 2\.5"):
        id_files.read_exported_ids(spark, tmp_path / "ids").collect()
