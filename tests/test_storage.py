from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardmill.errors import ConfigurationError
from cardmill.session import CHECKPOINT_SETTING, shared_folder
from cardmill.sources import tables
from cardmill.sources.storage import (
    Location,
    recover_interrupted_swap,
    replacing,
    working_folder,
)
from cardmill.sources.tables import write_table
from tests.support import collect_column, explain_plan, collect_sorted_rows


def make_fake_cluster_session(conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_cluster_requires_and_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_cluster_session(
        {CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert [shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(ConfigurationError, match=CHECKPOINT_SETTING):
        shared_folder(make_fake_cluster_session({})[0])


def test_working_folder_is_cleaned_up_on_failure(spark):
    with pytest.raises(InterruptedError), working_folder(spark) as work_dir:
        (work_dir / "file").write_bytes(b"x")
        raise InterruptedError
    assert not work_dir.exists() and str(work_dir).startswith(shared_folder(spark))


def test_write_table_can_overwrite_its_source(spark, tmp_path):
    original_df = write_table(spark.range(3), tmp_path / "table")
    updated_df = write_table(
        original_df.selectExpr("id + 10 AS id"), tmp_path / "table"
    )
    assert collect_column(updated_df, "id") == [10, 11, 12]
    (previous_version,) = tmp_path.glob("_versions/table/*/old")
    assert collect_column(spark.read.parquet(str(previous_version)), "id") == [0, 1, 2]


def test_recovers_swap_interrupted_between_renames(spark, tmp_path, monkeypatch):
    target = Location(spark, tmp_path / "output")
    original_move = Location.move_to
    target.write_bytes(b"old")

    def interrupt_second_rename(source, destination):
        if source.name == "new":
            raise InterruptedError
        original_move(source, destination)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Location, "move_to", interrupt_second_rename)
        with replacing(target) as staged:
            staged.write_bytes(b"new")

    assert not target.exists()
    recover_interrupted_swap(target)
    assert Path(target).read_bytes() == b"new"


@pytest.mark.parametrize(("row_group_size", "is_spread"), [(100, True), (10, False)])
def test_read_table_repartitions_only_unsplittable_files(
    spark, tmp_path, monkeypatch, row_group_size, is_spread
):
    monkeypatch.setattr(tables, "MAX_BYTES_FOR_ONE_TASK", 0)
    file = tmp_path / "loaded_ids.parquet"
    pq.write_table(pa.table({"id": ["7"] * 100}), file, row_group_size=row_group_size)
    df = tables.read_table(spark, tmp_path, "loaded_ids")
    assert ("Exchange" in explain_plan(df)) == is_spread
    assert collect_sorted_rows(df) == [("7",)] * 100
