"""Tests for streaming jobs with out-of-order data, multiple batches, restarts and replays."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from cardmill.jobs.load import load_runs
from cardmill.queries import streams
from cardmill.queries.sql_files import read_sql
from cardmill.schemas import CONTENT, INFO, TABLES
from cardmill.sources.dataset import ProductDataset
from cardmill.sources.storage import Location
from cardmill.streaming import listings, prices, responses
from cardmill.streaming.keyed_table import KeyedTable, latest_by
from cardmill.streaming.products import stream_products
from cardmill.streaming.running import TriggerOptions
from tests.support import (
    arrow_table,
    at,
    card_payload,
    collect_column,
    executed_plans,
    make_df,
    make_listing,
    product,
    record,
    make_response,
    collect_sorted_rows,
    run_sql,
    steps_up_to_join,
    write_feed,
)

ONE_FILE_AT_A_TIME = TriggerOptions(files_per_batch=1)


def write_landing_file(folder: Path, table_name: str, rows) -> None:
    folder.mkdir(exist_ok=True)
    file_name = f"part-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(arrow_table(TABLES[table_name], rows), folder / file_name)


def assert_state_join_has_no_exchange(plans) -> None:
    """Assert that the state table (the only bucketed one) is joined with no shuffle or broadcast."""
    join_paths = steps_up_to_join(plans, "Bucketed: true")
    assert join_paths and not any(
        "Exchange" in step for steps in join_paths for step in steps
    )


def test_multipart_run_waits_for_marker_and_matches_batch_load(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    dataset = ProductDataset(spark, tmp_path / "dataset")

    def run_stream():
        paths = landing_dir, dataset.folder, tmp_path / "progress"
        stream_products(spark, *paths, wait_for_marker=True).awaitTermination()

    def fail_append(*args):
        raise InterruptedError

    write_feed(landing_dir / "run-1.jsonl", [product(1)])
    write_feed(
        landing_dir / "run-2" / "a.jsonl", [product(1, price=2), product(2, price=2)]
    )
    (landing_dir / "run-1.done").touch()
    run_stream()
    assert collect_column(dataset.read(), "id") == [1]

    # The truncated line is synthetic test data.
    write_feed(
        landing_dir / "run-2" / "b.jsonl", ["{cut", product(3), product(2, price=3)]
    )
    (landing_dir / "run-2.done").touch()
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(ProductDataset, "append_in_turn", fail_append)
        run_stream()
    with executed_plans(spark) as plans:
        run_stream()
    assert_state_join_has_no_exchange(plans)

    load_runs(spark, landing_dir, tmp_path / "at once")
    assert collect_sorted_rows(dataset.read()) == collect_sorted_rows(
        ProductDataset(spark, tmp_path / "at once").read()
    )
    assert collect_sorted_rows(dataset.read(), "id", "price", "shard") == [
        (1, 100, 0),
        (2, 3, 3),
        (3, 100, 2),
    ]
    assert spark.read.parquet(str(dataset.quarantine_folder)).count() == 1


def test_keyed_table_keeps_latest_value_and_tolerates_replays(spark, tmp_path):
    ddl = "key int, value string"
    schema = StructType.fromDDL(ddl)
    merge_fn = latest_by(["key"])
    table = KeyedTable(spark, tmp_path / "t", schema, merge_fn, rewrite_every=3)
    assert table.read().isEmpty()

    expected = {}
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        changes = {batch_id % 2: f"shared {batch_id}", 10 + batch_id: "own"}
        table.upsert(make_df(spark, ddl, changes.items()), batch_id)
        expected |= changes
        assert dict(collect_sorted_rows(table.read())) == expected

    make_df(spark, ddl, [(0, "never committed")]).write.parquet(
        str(tmp_path / "t" / "batch=5")
    )
    assert dict(collect_sorted_rows(table.read())) == expected
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_stream_loads_runs_incrementally_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    dataset = ProductDataset(spark, tmp_path / "dataset")

    def run_stream():
        stream_products(
            spark, landing_dir, dataset.folder, tmp_path / "progress"
        ).awaitTermination()

    def fail_before_state_merge(
        source, target, tag, original_merge=Location.merge_into
    ):
        if target.name == dataset.state_folder.name:
            raise InterruptedError
        original_merge(source, target, tag)

    write_feed(landing_dir / "run_id=9" / "a.jsonl", [product(1, price=1), product(2)])
    write_feed(landing_dir / "run_id=9" / "b.jsonl", [product(1, price=2)])
    write_feed(landing_dir / "run-10.jsonl", [product(1, price=3), product(3)])
    run_stream()

    # The truncated line is synthetic test data.
    write_feed(
        landing_dir / "run_id=11" / "a.jsonl",
        ['{"id": 5', product(2, price=4), product(4)],
    )
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Location, "merge_into", fail_before_state_merge)
        run_stream()
    run_stream()

    assert collect_sorted_rows(dataset.read(), "id", "price", "shard", "run_id") == [
        (1, 2, 2, 9),
        (2, 100, 1, 9),
        (3, 100, 1, 10),
        (4, 100, 1, 11),
    ]
    assert collect_column(dataset.loaded_ids(), "id") == ["1", "2", "3", "4"]
    assert collect_column(
        spark.read.parquet(str(dataset.quarantine_folder)), "line"
    ) == ['{"id": 5']


def test_late_info_card_overrides_content_description(spark, tmp_path):
    log_dir = tmp_path / "log"
    output_dir = tmp_path / "products"

    def run_stream_and_collect():
        responses.stream_extract_products(spark, log_dir, output_dir).awaitTermination()
        table = responses.extracted_products_table(spark, output_dir)
        return collect_sorted_rows(table.read(), "nm_id", "name", "description")

    early_responses = [
        make_response(5, 1, card_payload({"name": "Second try"}), attempt=2),
        make_response(6, 1, json.dumps({"text": "Content"}), source=CONTENT),
        make_response(7, 2, status=500),
    ]
    write_landing_file(log_dir, "responses", early_responses)
    assert run_stream_and_collect() == [(1, "Second try", "Content"), (2, None, None)]

    late_responses = [
        make_response(1, 1, json.dumps({"description": "Info"}), source=INFO),
        make_response(9, 1, card_payload({"name": "First try"})),
    ]
    write_landing_file(log_dir, "responses", [*late_responses, early_responses[0]])
    assert run_stream_and_collect() == [(1, "First try", "Info"), (2, None, None)]


def test_crawl_health_counts_late_and_duplicate_rows_once(spark, tmp_path):
    log_dir = tmp_path / "log"
    output_dir = tmp_path / "health"
    first_response = make_response(1, 1, fetched_at=at(0), elapsed_ms=10)
    write_landing_file(
        log_dir,
        "responses",
        [
            first_response,
            first_response,
            make_response(2, 1, fetched_at=at(100_000), status=429),
        ],
    )
    query = responses.stream_crawl_health(spark, log_dir, output_dir)
    query.awaitTermination()
    assert "rocksdb" in query.lastProgress.json

    write_landing_file(
        log_dir,
        "responses",
        [
            first_response,
            make_response(3, 1, "null", fetched_at=at(9.99), elapsed_ms=30),
        ],
    )
    write_landing_file(
        log_dir,
        "responses",
        [make_response(4, 1, fetched_at=at(10), status=429, error="reset")],
    )
    responses.stream_crawl_health(
        spark, log_dir, output_dir, ONE_FILE_AT_A_TIME
    ).awaitTermination()

    assert collect_sorted_rows(
        responses.crawl_health_table(spark, output_dir).read().drop("source")
    ) == [
        (at(0), 2, 0, 0, 0, 1, 1, 20.0),
        (at(10), 1, 1, 0, 0, 0, 0, None),
        (at(100_000), 1, 0, 1, 0, 0, 0, None),
    ]


def test_price_watch_does_not_depend_on_arrival_order(spark, tmp_path):
    rng = random.Random(11)
    ids = [1] * 60 + [rng.randint(-1, 40) for _ in range(90)] + [None]
    records = [
        record(record_id, product_id, rng.randint(0, 9), price=rng.randint(-1, 6))
        for record_id, product_id in enumerate(ids)
    ]
    shuffled_records = rng.sample(records * 2, 2 * len(records))
    for batch_index in range(3):
        write_landing_file(
            tmp_path / "records", "product_records", shuffled_records[batch_index::3]
        )
        query = prices.stream_price_watch(
            spark, tmp_path / "records", tmp_path / "watch"
        )
        query.awaitTermination()

    histories = {}
    for row in sorted(records, key=lambda row: (row["fetched_at"], row["record_id"])):
        if (row["id"] or 0) > 0 and row["price"] > 0:
            histories.setdefault(row["id"], []).append(row)
    expected = []
    for product_id, history in sorted(histories.items()):
        *_, previous_price, price = padded_prices = [
            None,
            *(row["price"] for row in history),
        ]
        price_dropped = price < (previous_price or 0)
        expected.append(
            (
                product_id,
                price,
                previous_price,
                min(padded_prices[1:]),
                history[-1]["fetched_at"],
                price_dropped,
            )
        )
    price_watch_df = prices.price_watch_table(spark, tmp_path / "watch").read()
    assert collect_sorted_rows(price_watch_df.drop("latest")) == expected


def test_discovered_id_is_emitted_once(spark, tmp_path):
    log_dir = tmp_path / "log"
    state_dir = tmp_path / "state"
    output_dir = tmp_path / "ids"
    write_landing_file(state_dir, "loaded_ids", zip(["2", "03", None]))
    for page in (
        make_listing(1, 1, 1, [1, "1", 2, 3, 0, -4]),
        make_listing(2, 2, 1, [3, 5], fetched_at=at(-1e6)),
    ):
        write_landing_file(
            log_dir,
            "catalog_responses",
            [page, page, make_listing(9, 1, 2, [6], status=429)],
        )
        with executed_plans(spark) as plans:
            listings.stream_discovered_ids(
                spark, log_dir, state_dir, output_dir
            ).awaitTermination()
        assert_state_join_has_no_exchange(plans)
    assert collect_sorted_rows(listings.read_discovered_ids(spark, output_dir)) == [
        (1, 1),
        (3, 1),
        (5, 2),
    ]


def test_discovered_ids_on_sample_tables(spark, data_folder):
    tables_dir = data_folder / "sf0.01"
    id_response_pairs = set(
        collect_sorted_rows(
            run_sql(read_sql("listed_ids"), tables_dir), "id", "response_id"
        )
    )
    loaded_ids = set(pq.read_table(tables_dir / "loaded_ids.parquet")["id"].to_pylist())
    new_ids = {
        product_id
        for product_id, _ in id_response_pairs
        if product_id > 0 and str(product_id) not in loaded_ids
    }

    discovered_rows = collect_sorted_rows(
        streams.stream_discovered_ids(spark, str(tables_dir))
    )

    assert [product_id for product_id, _ in discovered_rows] == sorted(new_ids)
    assert set(discovered_rows) <= id_response_pairs


def test_hot_key_is_deduplicated_within_partition():
    batches = [
        pa.record_batch({"id": [7, 7, n], "response_id": [n] * 3}) for n in range(1, 9)
    ]
    deduplicated = pa.Table.from_batches(listings.one_sighting_per_id(iter(batches)))
    assert collect_sorted_rows(deduplicated) == [
        (n, 1 if n == 7 else n) for n in range(1, 9)
    ]
