"""Test reports against hand-computed results on small tables with ties, nulls and duplicates.

The malformed payloads and lines are synthetic test data.
"""

import json
import math
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from cardmill.queries import all_queries
from cardmill.schemas import CARD, INFO, TABLES
from cardmill.session import shared_folder
from tests.awkward_tables import write_empty_tables
from tests.support import (
    arrow_table,
    assert_close_rows,
    at,
    card_payload,
    make_listing,
    product,
    record,
    make_response,
    collect_sorted_rows,
)

CASES = {}
INDEX_TEXT = "Kettle\nBoils water quickly"


def register_case(
    name: str, expected: list[tuple], columns: str = "", **tables: list
) -> None:
    CASES[name] = (expected, columns.split(), tables)


def make_info_response(
    response_id: int, nm_id: int, host: int | None, **fields
) -> dict:
    return make_response(response_id, nm_id, source=INFO, host=host, **fields)


register_case(
    "category_rollup",
    [
        ("category", None, None, 1, 0, 0, 70, 70.0, 70, None),
        ("category", 1, 5, 2, 2, 0, 100, 150.0, 200, 0.25),
        ("parent", None, None, 1, 0, 0, 70, 70.0, 70, None),
        ("parent", 1, None, 2, 2, 0, 100, 150.0, 200, 0.25),
        ("total", None, None, 3, 2, 0, 70, 100.0, 200, 0.25),
    ],
    products=[
        product(1, category_id=5, category_parent_id=1, brand="a", sale_price=75),
        product(
            2, category_id=5, category_parent_id=1, brand="A", price=200, sale_price=201
        ),
        product(3, category_id=5, category_parent_id=1, brand="b", price=-1),
        product(4, price=70, sale_price=0),
    ],
)
register_case(
    "top_products_per_category",
    [(1, 1, 2), (1, 2, 4), (1, 3, 5), *[(2, rank, 9 + rank) for rank in range(1, 11)]],
    "category_id place id",
    products=[
        *[
            product(n, category_id=1, root=7, feedbacks=min(n, 2) * 5)
            for n in (1, 2, 3)
        ],
        *[product(n, category_id=1, root=0, feedbacks=1) for n in (4, 5)],
        product(6, category_id=1, feedbacks=0),
        product(7, feedbacks=99),
        *[product(n, category_id=2, feedbacks=3) for n in range(10, 22)],
    ],
)
register_case(
    "supplier_scorecard",
    [("A", 3, 2, 1, 9, 2.0, 0.5), ("a", 1, 0, None, 0, None, None)],
    products=[
        product(1, supplier="A", category_id=1, rating=5.0, feedbacks=1),
        product(2, supplier="A", category_id=2, rating=1.0, feedbacks=3),
        product(3, supplier="A", rating=0.0, feedbacks=5),
        product(4, category_id=1, price=700),
        product(5, supplier="a", rating=4.0, feedbacks=-2),
    ],
)
register_case(
    "brand_spellings",
    [
        ("A-B", "ab", "A-B", 1, 2),
        ("a b", "ab", "A-B", 1, 2),
        ("ÁB", "áb", "áb", 1, 3),
        ("áb", "áb", "áb", 2, 3),
    ],
    products=[
        product(n, brand=b)
        for n, b in enumerate(["a b", "A-B", "áb", "áb", "ÁB", "!", None])
    ],
)
register_case(
    "price_outliers",
    [
        (0, 100.0, "too_low"),
        (6, 100.0, "too_high"),
        (7, 100.0, "not_positive"),
        (9, None, "sale_above_price"),
    ],
    "id median_price reason",
    products=[
        *[
            product(n, category_id=1, price=price, sale_price=10)
            for n, price in enumerate([9, 10, 100, 100, 100, 1_000, 1_001, -5])
        ],
        product(8, category_id=2, price=10**9),
        product(9, category_id=2, sale_price=101),
    ],
)
VARIANTS = [
    product(3, root=1, price=50, feedbacks=2, category_id=8),
    product(2, root=1, price=-1, feedbacks=2, category_id=8, name="Lead"),
    product(1, root=1),
    product(4, root=2, price=-1),
    product(5, root=0),
]
register_case(
    "variant_groups",
    [(1, 3, [1, 2, 3], 50, 100, 2, "Lead", 1), (2, 1, [4], None, None, 4, "Kettle", 0)],
    products=VARIANTS,
)
register_case(
    "product_variants",
    [(1, 3, 2), (2, 3, 2), (3, 3, 2), (4, 1, 4)],
    "id variants lead_id",
    products=VARIANTS,
)
register_case(
    "product_families",
    [*[(n, 1, 4, 2) for n in range(1, 5)], (5, 5, 1, 0), (6, 6, 1, 0), (7, 7, 1, 0)],
    products=[
        product(4, root=1),
        product(3, root=1, supplier="S"),
        product(2, root=2, supplier="S"),
        product(1, root=2),
        product(5, root=0),
        product(6, root=0),
        product(7, supplier="s"),
    ],
)
register_case(
    "category_tree",
    [
        (1, 2, [2, 3], False, 3, 3),
        (2, 3, [3], False, 1, 4),
        (3, None, [], False, 0, 4),
        (4, None, [], False, 1, 1),
        (5, 6, [6], True, 1, 2),
        (6, 5, [5], True, 1, 2),
    ],
    products=[
        product(n, category_id=category_id, category_parent_id=parent_id)
        for n, (category_id, parent_id) in enumerate(
            [(1, 2), (1, 4), (1, None), (2, 3), (4, 4), (5, 6), (6, 5)]
        )
    ],
)
register_case(
    "resolve_id_redirects",
    [
        (1, 9, 2, False),
        (2, 9, 1, False),
        *[(n, None, None, True) for n in (3, 4, 5)],
        (6, 6, 0, False),
    ],
    payloads=[
        (n, requested_id, card_payload({"id": returned_id}))
        for n, (requested_id, returned_id) in enumerate(
            [(1, 7), (1, " 2 "), (2, 9.9), (3, 4), (4, 5), (5, 4), (6, -1)]
        )
    ],
)
FILL_RATES = {"id": 0.5, "name": 0.5, "price": 1.0, "description": 1.0}
register_case(
    "field_completeness",
    sorted(
        (crawl_id, field, share, previous_share)
        for field in TABLES["products"].names[:-1]
        for rate in [FILL_RATES.get(field, 0.0)]
        for crawl_id, share, previous_share in [
            (1, rate, None),
            (5, float(field in FILL_RATES), rate),
        ]
    ),
    "crawl_id field share previous_share",
    product_records=[
        *[record(1, 0, 0, name=" ", price=0)] * 2,
        record(2, None, 0, name=""),
        record(3, 1, 0, crawl_id=5),
    ],
)
PRICE_RECORDS = [
    record(9, 1, 0, sale_price=90),
    *[record(2, 1, 1, sale_price=90)] * 2,
    record(3, 1, 2, price=200, sale_price=90),
    record(4, 1, 2, price=200),
    record(5, 1, 3, price=0),
    record(6, 1, 4, sale_price=90),
    record(7, 1, 5, sale_price=50),
]
register_case(
    "price_history",
    [
        (1, 1, 100, 90, at(0), at(2), 2),
        (1, 2, 200, 90, at(2), at(2), 1),
        (1, 3, 200, None, at(2), at(4), 1),
        (1, 4, 100, 90, at(4), at(5), 1),
        (1, 5, 100, 50, at(5), None, 1),
    ],
    product_records=PRICE_RECORDS,
)
register_case(
    "inflated_discounts",
    [(1, 2, at(2), 100, 90, 200, 90, 0.45)],
    product_records=PRICE_RECORDS,
)
MINUTES_PER_DAY = 24 * 60
register_case(
    "recrawl_priority",
    [(1, 1, 10.0, 20.0, 1 - math.exp(-1)), (2, 0, 0.0, 0.0, 0.0)],
    product_records=[
        record(1, 1, 0),
        *[record(2, 1, 10 * MINUTES_PER_DAY, price=5)] * 2,
        record(3, 2, 30 * MINUTES_PER_DAY),
    ],
)
CRAWLS = [
    record(n, product_id, n, crawl_id=crawl_id, price=price, category_id=3)
    for n, (crawl_id, product_id, price) in enumerate(
        [
            (1, 1, 7),
            (1, 1, 100),
            (1, 2, 100),
            (1, 3, 5),
            (4, 1, 400),
            (4, 2, 100),
            (9, 1, 100),
            (9, 3, 50),
            (9, 4, 1),
        ]
    )
]
register_case(
    "category_price_index",
    [(3, 4, 2, 2.0, 200.0), (3, 9, 1, 0.25, 50.0)],
    product_records=CRAWLS,
)
register_case(
    "assortment_churn",
    [(1, 3, 3, 0, 0, 0), (4, 2, 0, 2, 0, 1), (9, 3, 1, 1, 1, 1)],
    product_records=CRAWLS * 2,
)
RECRAWL_TABLES = {
    "products": [product(1), product(2), product(3, brand="Old")],
    "product_records": [
        record(1, 1, 5, price=130, rating=4.0),
        record(2, 1, 4, name="Late and older"),
        record(3, 1, 6, price=0),
        *[record(4, 2, 0)] * 2,
        record(5, 3, 0),
        record(6, 4, 0),
    ],
}
register_case(
    "stale_fields",
    [(1, 1, at(5), ["price", "rating"], 30), (3, 5, at(0), ["brand"], 0)],
    **RECRAWL_TABLES,
)
register_case(
    "refresh_index_docs",
    [
        (1, "patch", INDEX_TEXT, 130.0),
        (3, "reembed", INDEX_TEXT, 100.0),
        (4, "insert", INDEX_TEXT, 100.0),
    ],
    "id action text_index price",
    **RECRAWL_TABLES,
)
register_case(
    "consolidate_records",
    [(1, "First", "", 150, 3, at(0), at(2))],
    "id name brand price records first_seen last_seen",
    product_records=[
        record(9, 1, 0, name="First", brand="Old"),
        *[record(1, 1, 2, name=None, brand="", price=150)] * 2,
        record(2, 1, 2, name="ab", price=0),
        record(3, 0, 0),
    ],
)
register_case(
    "refetch_queue",
    [(1, 2, at(1), "bad_name"), (4, 1, at(0), "bad_price")],
    product_records=[
        *[record(2, 1, 1, name="ab", description="")] * 2,
        *[
            record(n, product_id, 0, price=0)
            for n, product_id in enumerate([1, 2, 3, 4, -5], 3)
        ],
        record(9, 2, -1),
    ],
    loaded_ids=[("3",), ("04",), (None,)],
)
register_case(
    "state_reconciliation",
    [
        ("02", "missing_from_dataset", 2),
        ("2", "missing_from_state", 0),
        ("3", "repeated_in_state", 2),
    ],
    products=[product(1), product(2), product(3)],
    loaded_ids=list(zip(["1", "02", "02", "3", "3", None])),
)
register_case(
    "clean_catalog",
    [(1, 300, 2), (2, -5, 1)],
    "id price shard",
    product_records=[
        record(10, 1, 9),
        record(20, 0, 0),
        record(30, 2, 0, price=-5),
        record(40, 1, 0, price=300),
        record(50, 1, 0, description="short"),
    ],
)
LISTINGS = [
    *[make_listing(1, 10, 3, [1, "1", 2, 3, 0])] * 2,
    make_listing(2, 11, 2, [1, 4], region_rank=1),
    make_listing(3, 12, 1, [1, 5], content_type="text/html"),
]
register_case(
    "crawl_frontier",
    [(1, 2, 2, at(1)), (4, 1, 2, at(2))],
    catalog_responses=LISTINGS,
    loaded_ids=[("2",), ("4.0",), (None,)],
    responses=[make_response(1, 3, status=500)],
)
register_case(
    "category_coverage",
    [(10, 4, 3, 2, 1, 0.75), (11, 2, 1, 1, 0, 0.5), (12, 0, 0, 0, 1, None)],
    catalog_responses=LISTINGS,
    products=[
        product(n, category_id=c) for n, c in [(1, 10), (2, None), (3, 12), (9, 10)]
    ],
)
register_case(
    "write_jsonl",
    [(1, None, None), (7, 'Say "hi"', "Two\nlines")],
    "id name description",
    payloads=[
        (1, 1, '{"data": ', "[]", None),
        (
            2,
            2,
            card_payload({"id": 7, "name": ' Say "hi" '}),
            json.dumps({"description": "Two\nlines"}, indent=1),
        ),
    ],
)
register_case(
    "warning_report",
    [
        ("card_without_product", 1),
        ("failed_request", 2),
        ("malformed_line", 2),
        ("missing_description", 1),
        ("unresolvable_id", 0),
    ],
    id_lines=[(1, " "), (2, "item/5")],
    responses=[
        *[make_response(1, 1, "null")] * 2,
        make_response(2, 1, error="timeout"),
        make_response(3, 1, "[]"),
    ],
    payloads=[(1, 1, card_payload("text"), "{}", '{"text": "Found"}'), (2, 2, "{}")],
    feed_lines=[(n, 1, line) for n, line in enumerate(["", "{}", "[]", "{"])],
)
CARDS = {
    3: card_payload(),
    4: card_payload({"id": 0}),
    5: card_payload({"name": "Kettle"}),
    6: card_payload({"priceU": 1, "name": "ab"}),
    8: card_payload({"priceU": 1, "name": "Kettle"}),
}
register_case(
    "id_funnel",
    [
        ("bad_description", 0, 1),
        ("bad_id", 1, 4),
        ("bad_name", 1, 2),
        ("bad_price", 1, 3),
        ("card_failed", 1, 6),
        ("loadable", 1, 1),
        ("no_product", 1, 5),
        ("not_requested", 1, 7),
    ],
    id_lines=list(enumerate(["1", "2", "3", "4", "5", "6", "8", "8", "0", "word"])),
    responses=[
        make_response(1, 8, '{"description": "Long enough to load"}', source=INFO),
        make_response(2, 2, source=INFO),
        *[make_response(nm_id, nm_id, body) for nm_id, body in CARDS.items()],
    ],
)
register_case(
    "retry_yield",
    [
        (CARD, 1, 20, 3, 0.15, 0.75, 210, 19),
        (CARD, 2, 1, 1, 1.0, 1.0, None, None),
        (INFO, 1, 1, 0, 0.0, None, 7, 7),
    ],
    responses=[
        *[
            make_response(n, 1, status=200 if n <= 3 else 302, elapsed_ms=n)
            for n in range(1, 21)
        ]
        * 2,
        make_response(21, 1, attempt=2),
        make_response(22, 1, "null", source=INFO, elapsed_ms=7),
    ],
)
INFO_RESPONSES = [
    *[make_info_response(1, 14_300_001, 1)] * 2,
    make_info_response(2, 14_300_001, 1),
    make_info_response(3, 14_399_999, 2),
    make_info_response(4, 14_400_000, 2),
    make_info_response(5, 20_000_000, 2),
    make_info_response(6, 20_100_000, 1),
    make_info_response(7, 20_200_000, 2),
    make_info_response(8, 15_000_000, 9, status=404),
    make_info_response(9, 15_000_000, None),
]
register_case(
    "host_routing_audit",
    [(1, 1, 2, 1, 0.5), (1, 2, 1, 1, 0.5), (2, 1, 1, 1, 0.25), (2, 2, 3, 3, 0.75)],
    responses=INFO_RESPONSES,
)
register_case(
    "observed_host_ranges",
    [
        (143, 143, 1, 1, 1),
        (144, 200, 2, 2, 2),
        (201, 201, 1, 1, 1),
        (202, 202, 2, 1, 1),
    ],
    responses=INFO_RESPONSES,
)
register_case(
    "endpoint_outages",
    [(99, CARD, None, at(0), at(2), 3, 2)],
    responses=[
        make_response(99, 1, status=None, fetched_at=at(0)),
        *[make_response(1, 1, status=429), make_response(2, 2, error="timeout")] * 2,
        make_response(3, 2, status=404),
        *[make_response(4, 2, status=500), make_response(5, 2, status=503)] * 2,
        make_response(6, 2, status=500, host=1),
    ],
)
register_case(
    "id_space_yield",
    [(-10_000_000, 1, 0, 0.0), (0, 2, 1, 0.5)],
    responses=[
        *[make_response(n, 1, card_payload({})) for n in range(3)],
        make_response(3, 1),
        make_response(4, 9_999_999, card_payload("text")),
        make_response(5, 10_000_000, status=404),
        make_response(6, -1),
    ],
)


def run(spark, name, folder):
    _, columns, tables = CASES[name]
    write_empty_tables(folder)
    for table, rows in tables.items():
        pq.write_table(arrow_table(TABLES[table], rows), folder / f"{table}.parquet")
    return collect_sorted_rows(
        all_queries()[name](spark.newSession(), str(folder)), *columns
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected cases, run concurrently since each leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    ]
    shared_folder(spark)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run, spark, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(results, name):
    assert_close_rows(results[name].result(), CASES[name][0])
