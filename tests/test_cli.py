import json

import pytest

from cardmill.cli import main
from cardmill.schemas import INFO
from cardmill.sources.dataset import ProductDataset
from tests.support import (
    card_payload,
    collect_column,
    make_df,
    read_folder_lines,
    make_listing,
    product,
    record,
    make_response,
    collect_sorted_rows,
    write_feed,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_discover_ingest_upsert_compact_and_load(spark, tmp_path, run):
    (tmp_path / "menu.json").write_text(
        json.dumps([{"id": 1, "name": "Pots", "shard": "pots"}])
    )
    responses = [
        make_response(1, 7, card_payload({"name": "Kettle", "priceU": 900})),
        make_response(2, 7, '{"description": "Boils water quickly"}', source=INFO),
    ]
    inputs = {
        "catalog_responses": [make_listing(1, 1, 1, [7, 8])],
        "responses": responses,
        "product_records": [record(1, 7, minute=0, price=800)],
    }
    for name, rows in inputs.items():
        make_df(spark, name, rows).write.parquet(str(tmp_path / name))
    write_feed(tmp_path / "more.jsonl", [product(7), product(9)])

    for command in (
        "discover --categories @menu.json --name POTS --log @catalog_responses --output @ids",
        "ingest --ids @ids --log @responses --feed @feed --dataset @dataset --mode lite",
        "upsert --records @product_records --dataset @dataset",
        "compact --dataset @dataset",
        "load --feed @more.jsonl --dataset @dataset --mode lite --partition-by shard --append",
    ):
        assert run(command) == 0
    dataset = ProductDataset(spark, tmp_path / "dataset")
    assert collect_sorted_rows(dataset.read(), "id", "price") == [(7, 800), (9, 100)]


def test_stream_repartition_rollback_and_unify_types(spark, tmp_path, run):
    for run_id in (1, 2):
        write_feed(
            tmp_path / "runs" / f"run-{run_id}", [product(7, price=run_id, brand="")]
        )
        (tmp_path / "runs" / f"run-{run_id}.done").touch()
    for command in (
        "stream --landing @runs --dataset @dataset --progress @progress --wait-for-marker",
        "repartition --dataset @dataset --partition-by brand",
        "rollback --dataset @dataset --landing @runs --run-id 1",
        "unify-types --dataset @dataset",
    ):
        assert run(command) == 0
    dataset = ProductDataset(spark, tmp_path / "dataset")
    assert collect_sorted_rows(dataset.read(), "id", "price", "brand") == [(7, 2, "")]


def test_generate_ids(tmp_path, run):
    for count in (5, 3):
        assert run(f"generate-ids --count {count} --output @ids") == 0
    assert len(read_folder_lines(tmp_path / "ids")) == 3


def test_query(spark, tmp_path, run):
    make_df(spark, "id_lines", [(1, "item/5")]).write.parquet(
        str(tmp_path / "id_lines.parquet")
    )
    assert run("query resolve_ids --tables @ --output @resolved") == 0
    assert collect_column(spark.read.parquet(str(tmp_path / "resolved")), "nm_id") == [
        5
    ]


def test_failed_job_exits_with_status_1(run, caplog):
    assert run("extract --ids @missing --log @log --feed @feed") == 1
    assert "Input not found" in caplog.text
