"""End-to-end extraction tests using synthetic transport responses."""

import json

import pytest

from cardmill.errors import ExtractionError
from cardmill.jobs.extract import collect_product_records, extract_to_jsonl
from cardmill.jobs.ingest import categories_to_dataset, ids_to_dataset
from cardmill.schemas import CARD, CONTENT, INFO, PRODUCT_FIELDS
from cardmill.sources.dataset import ProductDataset
from cardmill.sources.feeds import read_jsonl
from cardmill.sources.transport import Client, Reply
from tests.support import (
    card_payload,
    collect_column,
    make_df,
    read_folder_lines,
    make_listing,
    make_response,
    collect_sorted_rows,
)

KETTLE = {"id": 7, "name": "Чайник \N{HOT BEVERAGE}", "priceU": 900}
CONTENT_PAYLOAD = {
    "z": {"text": 'Two\nlines with "quotes" and {braces}'},
    "a": {"text": "Later"},
}


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """Write a response log: ID 7 is a product, 8 is merged into 7, and 9 returns a 404."""
    path = tmp_path_factory.mktemp("extract") / "log"
    responses = [
        make_response(1, 7, card_payload(KETTLE)),
        make_response(2, 7, "[]", source=INFO),
        make_response(
            3, 7, json.dumps(CONTENT_PAYLOAD, indent=2) + "\r\n", source=CONTENT
        ),
        make_response(4, 8, card_payload(KETTLE | {"priceU": 800})),
        make_response(5, 8, '{"description": "From the info card"}', source=INFO),
        make_response(6, 8, '{"description": "Not needed"}', source=CONTENT),
        make_response(7, 9, status=404),
    ]
    make_df(spark, "responses", responses).write.parquet(str(path))
    return path


def write_id_file(folder, *lines):
    (folder / "ids.txt").write_text("\n".join(lines))
    return folder / "ids.txt"


def test_feed_matches_extracted_records(spark, tmp_path, log):
    ids_path = write_id_file(tmp_path, "7", "", "8", "word", "9", "-7", "7")
    feed_path = tmp_path / "feed"
    extraction = extract_to_jsonl(spark, ids_path, feed_path, log, keep_order=True)

    assert (extraction.succeeded, extraction.failed) == (5, 0)
    assert collect_sorted_rows(extraction.records, "line_no", "nm_id", "id") == [
        (1, 7, 7),
        (3, 8, 7),
        (5, 9, 9),
        (6, -7, None),
        (7, 7, 7),
    ]
    feed_df = read_jsonl(spark, feed_path).select(*PRODUCT_FIELDS)
    assert collect_sorted_rows(feed_df) == collect_sorted_rows(
        extraction.records, *PRODUCT_FIELDS
    )
    assert collect_sorted_rows(spark.read.parquet(f"{feed_path}.rejected")) == [
        (4, "word")
    ]

    first, merged, not_found, negative, _ = records = [
        json.loads(line) for line in read_folder_lines(feed_path)
    ]
    assert all(set(record) == {*PRODUCT_FIELDS, "sources"} for record in records)
    assert KETTLE["name"] in read_folder_lines(feed_path)[0]
    assert json.dumps(first["sources"][CONTENT]) == json.dumps(CONTENT_PAYLOAD)
    assert first["sources"][INFO] == merged["sources"][CONTENT] == {}
    assert (
        not_found["sources"] == negative["sources"] == {CARD: {}, INFO: {}, CONTENT: {}}
    )


def test_output_encoding_escapes_unsupported_characters(spark, tmp_path, log):
    extract_to_jsonl(
        spark,
        write_id_file(tmp_path, "7"),
        tmp_path / "feed",
        log,
        output_encoding="cp1251",
    )
    (line,) = read_folder_lines(tmp_path / "feed", "cp1251")
    assert "Чайник" in line and json.loads(line)["name"] == KETTLE["name"]


def failing_for_id_2():
    def send(request, timeout_s):
        if request["nm_id"] == 2:
            raise ValueError("a bug")
        return Reply(200, '{"description": "Fetched just now"}')

    return send


def test_transport_error_skips_id_and_fails_job_after_writing(spark, tmp_path):
    ids_path = write_id_file(tmp_path, "1", "2", "2", "0")
    feed_path = tmp_path / "feed"
    log_path = tmp_path / "log"
    with pytest.raises(
        ExtractionError, match="2 lines failed and 2 were written.*a bug"
    ):
        extract_to_jsonl(
            spark,
            ids_path,
            feed_path,
            log_path,
            transport=failing_for_id_2(),
            max_concurrent=2,
        )
    assert {json.loads(line)["id"] for line in read_folder_lines(feed_path)} == {
        1,
        None,
    }
    assert set(collect_column(spark.read.parquet(str(log_path)), "nm_id")) == {1, 2}

    extraction = extract_to_jsonl(
        spark, ids_path, feed_path, log_path, allow_errors=True
    )
    assert (
        extraction.succeeded,
        extraction.failed,
        len(read_folder_lines(feed_path)),
    ) == (2, 2, 2)
    errors_df = extraction.warnings.filter("kind = 'raised_error'")
    assert collect_sorted_rows(errors_df, "nm_id", "line_no", "retry", "error") == [
        (2, 2, True, "ValueError: a bug")
    ]


def test_collect_product_records_preserves_input_order(spark, log, caplog):
    lines = [(30, "https://example.com/item/7"), (10, "9"), (2**40, ""), (20, "007")]
    records = collect_product_records(make_df(spark, "id_lines", lines), log).collect()
    assert [(r.position, r.line_no, r.id) for r in records] == [
        (0, 10, 9),
        (1, 20, 7),
        (2, 30, 7),
        (3, 2**40, None),
    ]
    assert records[1][2:] == records[2][2:] and records[3].card_api == "{}"
    assert "1 rows name no product id" in caplog.text
    assert "description for 1 ids" in caplog.text


def test_collect_product_records_raises_on_transport_error(spark, tmp_path):
    id_lines_df = make_df(spark, "line_no long, line long", [(1, 1), (2, 2)])
    with pytest.raises(ExtractionError, match="a bug"):
        collect_product_records(
            id_lines_df, tmp_path / "log", client=Client(failing_for_id_2())
        )


def test_ids_to_dataset(spark, tmp_path, log):
    ids_path = write_id_file(tmp_path, "7", "9", "7", "8")
    dataset = ProductDataset(spark, tmp_path / "dataset")
    extraction, summary = ids_to_dataset(
        spark, ids_path, log, tmp_path / "feed", dataset.folder
    )
    assert (extraction.succeeded, summary.rejected, summary.duplicates) == (4, 1, 2)
    assert collect_sorted_rows(dataset.read(), "id", "price", "shard") == [(7, 800, 2)]
    assert collect_column(dataset.loaded_ids(), "id") == ["7"]


def test_ids_to_dataset_reads_feed_with_output_encoding(spark, tmp_path, log):
    paths = (write_id_file(tmp_path, "7"), log, tmp_path / "feed", tmp_path / "dataset")
    ids_to_dataset(spark, *paths, output_encoding="cp1251")
    assert collect_column(ProductDataset(spark, paths[-1]).read(), "name") == [
        KETTLE["name"]
    ]


def test_extraction_writes_per_id_warnings_and_retry_list(spark, tmp_path):
    responses = [
        make_response(1, 1, card_payload(KETTLE)),
        make_response(2, 1, '{"description": "Complete"}', source=INFO),
        make_response(3, 2, card_payload()),
        make_response(4, 2, '{"text": "From the content"}', source=CONTENT),
        *[
            make_response(5 + n, 3, "[]", source=source)
            for n, source in enumerate((CARD, INFO, CONTENT))
        ],
        *[
            make_response(8 + n, 4, "{}", source=source)
            for n, source in enumerate((CARD, INFO))
        ],
        make_response(10, 5, "null"),
        make_response(11, 5, '{"description": "No card"}', source=INFO),
    ]
    make_df(spark, "responses", responses * 2).write.parquet(str(tmp_path / "log"))
    ids_path = write_id_file(tmp_path, "1", "2", "3", "4", "5", "0", "-6", "4", "0")
    feed_path = tmp_path / "feed"
    extract_to_jsonl(spark, ids_path, feed_path, tmp_path / "log")

    assert collect_sorted_rows(
        spark.read.parquet(f"{feed_path}.warnings"), "nm_id", "line_no", "kind", "retry"
    ) == [
        (-6, 7, "unresolvable_id", False),
        (0, 6, "unresolvable_id", False),
        (2, 2, "card_without_product", False),
        (2, 2, "info_failed", False),
        (3, 3, "missing_description", False),
        (4, 4, "content_failed", True),
        (4, 4, "missing_description", True),
        (5, 5, "card_failed", True),
    ]
    assert sorted(read_folder_lines(tmp_path / "feed.retry")) == ["4", "5"]


def test_deeply_nested_response_loads_without_warnings(spark, tmp_path):
    nested_json = "[" * 1_200 + "]" * 1_200
    responses = [
        make_response(1, 7, f'{card_payload(KETTLE)[:-1]}, "tree": {nested_json}}}'),
        make_response(
            2,
            7,
            f'{{"tree": {nested_json}, "description": "Beside a deep tree"}}',
            source=INFO,
        ),
    ]
    make_df(spark, "responses", responses).write.parquet(str(tmp_path / "log"))
    paths = (
        write_id_file(tmp_path, "7"),
        tmp_path / "log",
        tmp_path / "feed",
        tmp_path / "dataset",
    )
    extraction, _ = ids_to_dataset(spark, *paths)
    assert extraction.warnings.isEmpty()
    products_df = ProductDataset(spark, paths[-1]).read()
    assert collect_sorted_rows(products_df, "id", "price", "description") == [
        (7, 900, "Beside a deep tree")
    ]


def test_incremental_crawl_extracts_only_ids_missing_from_state(spark, tmp_path, log):
    dataset = ProductDataset(spark, tmp_path / "dataset")

    def run_crawl(page, product_ids):
        pages_df = make_df(
            spark, "catalog_responses", [make_listing(page, 1, page, product_ids)]
        )
        pages_df.write.parquet(str(tmp_path / "pages"), mode="append")
        selectors_df = make_df(spark, "category_selectors", [(1, 1, None)])
        categories_df = make_df(spark, "categories", [(0, 1, "Kettles", "kettles")])
        paths = (tmp_path / "pages", log, tmp_path / "handover", dataset.folder)
        result = categories_to_dataset(selectors_df, categories_df, *paths)
        summary = result.load
        return (
            result.discovered,
            result.skipped,
            summary.rejected,
            summary.duplicates,
            summary.appended,
        )

    assert run_crawl(1, [7, 0]) == (2, 1, 0, 0, 1)
    assert run_crawl(2, [7]) == (2, 2, 0, 0, 0)
    assert run_crawl(3, [9, 8]) == (4, 2, 1, 1, 0)
    assert read_folder_lines(tmp_path / "handover" / "new_ids") == ["8", "9"]
    assert collect_sorted_rows(dataset.read(), "id", "price") == [(7, 900)]
