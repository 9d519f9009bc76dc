import json

import pytest

from cardmill.errors import InputError
from cardmill.jobs import discover
from cardmill.operators import listings
from cardmill.operators.categories import find_categories
from cardmill.sources import id_files
from tests.support import make_df, read_folder_lines, make_listing, collect_sorted_rows

CATEGORIES = [
    (5, 3, "Shoes", "shoes-too"),
    (1, 1, "Shoes", "shoes"),
    (2, 2, "Одежда", "clothes"),
    (0, 2, "", "nameless"),
    (3, None, "Shoes", "idless"),
    (4, 4, "Hidden", None),
]


def test_load_categories_skips_invalid_entries(spark, tmp_path, caplog):
    entries = [
        {"id": 10, "name": "Boots", "shard": "boots"},
        {"name": "No id"},
        {"id": 11},
        {"id": 12, "name": ""},
        "just text",
        {"id": 1.5, "name": "Fraction"},
        {"id": 13, "name": " Sneakers", "shard": 5},
    ]
    (tmp_path / "menu.json").write_text(json.dumps(entries, indent=2))
    categories_df = discover.load_categories(
        spark, tmp_path / "menu.json", tmp_path / "skipped"
    )
    assert collect_sorted_rows(categories_df) == [
        (0, 10, "Boots", "boots"),
        (6, 13, " Sneakers", None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "skipped")), "pos", "reason"
    ) == [
        (1, "no_numeric_id"),
        (2, "no_name"),
        (3, "no_name"),
        (4, "not_object"),
        (5, "no_numeric_id"),
    ]
    assert "Skipped 2 category entries as no_name" in caplog.text


@pytest.mark.parametrize(
    ("body", "message"),
    [
        (None, "does not exist"),
        ("", "is not JSON"),
        ('{"id": 1}', "does not hold a JSON array"),
        ("[]", "has no valid category"),
    ],
)
def test_load_categories_raises_on_missing_or_invalid_file(
    spark, tmp_path, body, message
):
    if body is not None:
        (tmp_path / "menu.json").write_text(body)
    with pytest.raises(InputError, match=message):
        discover.load_categories(spark, tmp_path / "menu.json", tmp_path / "skipped")


def test_find_categories(spark):
    expected = {
        (2, "Shoes"): ("found", 1, "clothes"),
        (None, "ОДЕЖДА"): ("found", 1, "clothes"),
        (None, "sHOeS"): ("ambiguous", 2, "shoes"),
        (None, "Shoes "): ("not_found", 0, None),
        (99, "Shoes"): ("not_found", 0, None),
        (None, ""): ("no_selector", 0, None),
        (None, None): ("no_selector", 0, None),
    }
    selectors_df = make_df(
        spark, "category_selectors", [(n, *key) for n, key in enumerate(expected)]
    )
    result_df = find_categories(selectors_df, make_df(spark, "categories", CATEGORIES))
    outcomes = collect_sorted_rows(
        result_df, "selector_id", "outcome", "matches", "shard"
    )
    assert [row[1:] for row in outcomes] == list(expected.values())


def test_read_listing_pages_returns_success_flag_and_ids(spark, caplog):
    cases = [
        (
            make_listing(1, 1, 1, [100, "101", "007", 7, "bad", 9.5, None, 2**63]),
            True,
            [7, 100, 101],
        ),
        (
            make_listing(2, 1, 1, [1], content_type="Application/JSON; charset=utf-8"),
            True,
            [1],
        ),
        (
            make_listing(
                3, 1, 1, [], body='{"data": {"products": [5, [{"id": 1}], {}]}}'
            ),
            True,
            [],
        ),
        (make_listing(4, 1, 1, [], body='{"payload": {}}'), True, []),
        (make_listing(5, 1, 1, [], body="null"), True, []),
        (make_listing(6, 1, 1, [], body='{"data": '), False, []),
        (make_listing(7, 1, 1, [1], status=429), False, []),
        (make_listing(8, 1, 1, [1], content_type="text/html"), False, []),
        (make_listing(9, 1, 1, [1], status=None, content_type=None), False, []),
    ]
    pages_df = discover.read_listing_pages(
        make_df(spark, "catalog_responses", [c[0] for c in cases] * 2)
    )
    assert [row[-2:] for row in collect_sorted_rows(pages_df)] == [
        case[1:] for case in cases
    ]
    assert "Skipped 3 listed ids" in caplog.text


PAGES = [
    make_listing(1, 1, 1, [9, 5]),
    make_listing(2, 1, 1, [10, 2]),
    make_listing(3, 1, 1, [], status=503),
    make_listing(4, 1, 1, [99], region_rank=1),
    make_listing(5, 1, 2, []),
    make_listing(6, 1, 2, [7, 2], region_rank=1),
    make_listing(7, 1, 3, [], status=429),
    make_listing(8, 1, 3, [98], region_rank=1),
    make_listing(9, 1, 5, []),
    make_listing(10, 4, 1, [97]),
]


def test_fallback_region_is_used_only_for_empty_pages(spark):
    resolved_df = listings.resolve_catalog_pages(
        make_df(spark, "catalog_responses", PAGES)
    )
    assert [
        row[1:] for row in collect_sorted_rows(resolved_df.filter("cat_id = 1"))
    ] == [
        (1, True, 0, [2, 10]),
        (2, True, 1, [2, 7]),
        (3, False, None, []),
        (5, True, 0, []),
    ]


def test_pending_requests(spark):
    responses_df = make_df(
        spark, "catalog_responses", [*PAGES, make_listing(11, 3, 2_500, [1])]
    )
    pending_df = listings.pending_catalog_requests(
        make_df(spark, "categories", CATEGORIES), responses_df
    )
    assert collect_sorted_rows(pending_df, "cat_id", "page", "region_rank") == [
        *[(1, 3, 0), (1, 4, 0), (1, 5, 1), (2, 1, 0)],
        *[(3, page, 0) for page in range(1, 2_500)],
    ]


def test_discovery_reports_errors_and_continues(spark, tmp_path, caplog):
    log_path = tmp_path / "log"
    output_path = tmp_path / "ids"
    make_df(spark, "catalog_responses", PAGES).write.parquet(str(log_path))
    categories_df = make_df(spark, "categories", CATEGORIES)
    selector_rows = [(1, None, "shoes"), (2, 1, None), (3, 4, None), (4, 99, None)]
    selectors_df = make_df(spark, "category_selectors", selector_rows)

    discovered_df = discover.discover_product_ids(
        selectors_df, categories_df, log_path, output_path
    )

    assert collect_sorted_rows(discovered_df) == [(2, 0), (7, 1), (10, 2)]
    assert read_folder_lines(output_path) == ["2", "7", "10"]
    for message in (
        "match no category",
        "match several categories",
        "1 listing pages failed",
    ):
        assert message in caplog.text
    selector_issues_df = spark.read.parquet(f"{output_path}.selectors")
    assert collect_sorted_rows(selector_issues_df, "selector_id", "outcome") == [
        (1, "ambiguous"),
        (4, "not_found"),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output_path}.failed_pages")) == [
        (1, 3)
    ]
    with pytest.raises(InputError, match="match no category"):
        discover.discover_product_ids(
            selectors_df, categories_df, log_path, output_path, strict=True
        )
    with pytest.raises(InputError, match="no entry with an id and a name"):
        discover.discover_product_ids(
            selectors_df, categories_df.filter("pos IN (0, 3)"), log_path, output_path
        )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("ids", [[], [5], [10, 2, 9, 2], range(120)])
def test_export_ids_writes_one_json_array_across_partitions(spark, tmp_path, ids):
    id_files.export_ids(
        make_df(spark, "id long", zip(ids)), tmp_path / "ids", as_array=True
    )
    assert json.loads("".join(read_folder_lines(tmp_path / "ids"))) == sorted(set(ids))
    assert len(list((tmp_path / "ids").glob("part-*"))) >= min(len(set(ids)), 8)


@pytest.mark.usefixtures("like_a_cluster")
def test_export_ids_merges_part_files_into_one_file(spark, tmp_path):
    output_path = tmp_path / "export" / "ids.json"
    for count in (5_000, 0, 1):
        id_files.export_ids(
            spark.range(count), output_path, as_array=True, one_file=True
        )
        assert json.loads(output_path.read_text()) == list(range(count))
    for count in (0, 50):
        id_files.export_ids(spark.range(count), output_path, one_file=True)
        assert output_path.read_text().split() == [*map(str, range(count))]
    assert {entry.name for entry in output_path.parent.glob("[!.]*")} == {
        "ids.json",
        "_versions",
    }
