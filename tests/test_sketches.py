"""Test sketch-based estimates against exact results."""

import bisect
import random
from collections import Counter

import pandas as pd
import pytest

from cardmill.jobs.publish import record_crawl_reach
from cardmill.operators import sketches
from cardmill.queries import estimates
from cardmill.sources.storage import Location
from tests.support import collect_column, make_df, record, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_crawl_reach_updates_incrementally(spark, tmp_path):
    def add_crawl(crawl_id, *rows):
        records = [
            record(0, key, 0, crawl_id=crawl_id, supplier=name) for key, name in rows
        ]
        return collect_sorted_rows(
            record_crawl_reach(
                make_df(spark, "product_records", records), tmp_path / "reach"
            )
        )

    assert add_crawl(1, (None, None), (-5, None)) == [(1, 0, 0, 0)]
    add_crawl(2, (1, "A"), (1, "a"), (2, ""))
    reach = add_crawl(5, (2, "A"), (3, None))
    assert reach == add_crawl(5, (2, "A")) == [(1, 0, 0, 0), (2, 2, 3, 2), (5, 2, 1, 3)]


def test_crawl_reach_on_sample_tables(spark, data_folder):
    records = pd.read_parquet(data_folder / "sf0.1" / "product_records.parquet")
    valid_records = records[records.id > 0]
    estimated = collect_sorted_rows(
        estimates.approx_crawl_reach(spark, str(data_folder / "sf0.1"))
    )
    assert [row[0] for row in estimated] == sorted(records.crawl_id.unique())
    for crawl_id, *approx_counts in estimated:
        exact_counts = [
            valid_records[valid_records.crawl_id == crawl_id].id.nunique(),
            records[records.crawl_id == crawl_id].supplier.nunique(),
            valid_records[valid_records.crawl_id <= crawl_id].id.nunique(),
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def assert_within_one_percent_of_rank(quantiles, rows):
    groups = {}
    for category_id, price in rows:
        if price > 0:
            groups.setdefault(category_id, []).append(price)
    assert {row[0]: row[1] for row in quantiles} == {
        key: len(group) for key, group in groups.items()
    }
    for category_id, size, *values in quantiles:
        prices = sorted(groups[category_id])
        tolerance = 0.01 * size + 1
        assert values == sorted(values)
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), values):
            min_rank = bisect.bisect_left(prices, value) + 1
            max_rank = bisect.bisect_right(prices, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_price_quantiles(spark):
    rng = random.Random(2)
    rows = [(1, int(rng.lognormvariate(10, 2)) - 5) for _ in range(30_000)]
    rows += [(None, 2**62 + offset) for offset in range(7)] + [(2, 5)] + [(3, 0)]
    quantiles_df = sketches.price_quantiles(
        make_df(spark, "category_id long, price long", rows)
    )
    assert_within_one_percent_of_rank(collect_sorted_rows(quantiles_df), rows)


def test_price_quantiles_on_sample_tables(spark, data_folder):
    products_df = spark.read.parquet(str(data_folder / "sf0.1" / "products.parquet"))
    quantiles_df = estimates.approx_price_quantiles(spark, str(data_folder / "sf0.1"))
    assert_within_one_percent_of_rank(
        collect_sorted_rows(quantiles_df),
        collect_sorted_rows(products_df, "category_id", "price"),
    )


def assert_heavy_hitters(heavy_hitters, requests):
    exact_counts = Counter(requests)
    totals = Counter(source for source, _ in requests)
    approx_counts = {
        (source, nm_id): count for source, nm_id, count, _ in heavy_hitters
    }
    assert all(total == totals[source] for source, *_, total in heavy_hitters)
    for key, count in exact_counts.items():
        half_percent = totals[key[0]] / 200
        if key in approx_counts:
            assert count >= half_percent >= abs(approx_counts[key] - count)
        else:
            assert count < 2 * half_percent


def test_most_requested_ids_with_long_tail(spark):
    counts = {1: 20_000, 2: 620, 3: 290} | dict.fromkeys(range(10, 40_000), 1)
    requests = [("busy", nm_id) for nm_id in Counter(counts).elements()] + [
        ("quiet", -1)
    ]
    random.Random(4).shuffle(requests)
    heavy_hitters_df = sketches.most_requested_ids(
        make_df(spark, "source string, nm_id long", requests)
    )
    assert_heavy_hitters(collect_sorted_rows(heavy_hitters_df), requests)


def test_most_requested_ids_on_sample_tables(spark, data_folder):
    responses_df = spark.read.parquet(str(data_folder / "sf0.01" / "responses.parquet"))
    heavy_hitters_df = estimates.approx_most_requested_ids(
        spark, str(data_folder / "sf0.01")
    )
    assert_heavy_hitters(
        collect_sorted_rows(heavy_hitters_df),
        collect_sorted_rows(responses_df, "source", "nm_id"),
    )


def test_full_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    num_ids = 1_000_000
    sketches.LoadedIdBloomFilter.build(spark.range(num_ids)).save(tmp_path / "filter")
    bloom_filter = sketches.LoadedIdBloomFilter.load(spark, tmp_path / "filter")

    screened_df = bloom_filter.screen(
        spark.range(num_ids - 20_000, num_ids + 20_000).toDF("nm_id")
    )
    flagged_ids = collect_column(screened_df.where("maybe_loaded"), "nm_id")
    assert flagged_ids[:20_000] == list(range(num_ids - 20_000, num_ids))
    assert len(flagged_ids[20_000:]) < 0.01 * 20_000
    assert Location(spark, tmp_path / "filter").size() <= 4 * num_ids + 2**20


def test_bloom_filter_compares_ids_as_strings(spark):
    state_df = make_df(spark, "loaded_ids", zip(["1", "1", "02", "3.0", " 4", None]))
    screened_df = sketches.LoadedIdBloomFilter.build(state_df).screen(
        spark.range(5).toDF("nm_id")
    )
    assert collect_sorted_rows(screened_df) == [
        (0, False),
        (1, True),
        (2, False),
        (3, False),
        (4, False),
    ]


def test_bloom_filter_on_sample_tables(spark, data_folder):
    loaded_ids = set(pd.read_parquet(data_folder / "sf0.1" / "loaded_ids.parquet").id)
    rows = collect_sorted_rows(
        estimates.approx_loaded_filter(spark, str(data_folder / "sf0.1"))
    )
    outcomes = Counter(
        (str(nm_id) in loaded_ids, maybe_loaded) for nm_id, maybe_loaded in rows
    )
    assert outcomes[True, True] > 0 == outcomes[True, False]
    assert outcomes[False, True] <= 0.02 * outcomes[False, False]
