"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from cardmill.functions.json_values import nullify_non_objects
from cardmill.operators.descriptions import with_description
from cardmill.operators.records import extract_archived
from cardmill.queries import all_queries
from cardmill.schemas import SOURCES
from cardmill.sources.feeds import parse_feed
from cardmill.sources.tables import read_table
from tests.support import explain_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan(spark, data_folder):
    return lambda name: explain_plan(
        all_queries()[name](spark, str(data_folder / "sf0.001"))
    )


def shuffled_columns(plan_text):
    """Return the set of input columns for each shuffle in the plan."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("flatten_cards", 0),
        ("content_description", 0),
        ("repair_feed_records", 0),
        ("first_success", 1),
        ("plan_requests", 1),
        ("resolve_catalog_pages", 1),
        ("extract_products", 2),
        ("stale_fields", 2),
    ],
)
def test_number_of_shuffles(plan, name, shuffles):
    assert len(shuffled_columns(plan(name))) == shuffles


@pytest.mark.parametrize(
    "name", ["classify_responses", "id_space_yield", "category_coverage"]
)
def test_bodies_are_parsed_once_in_the_jvm_and_never_shuffled(plan, name):
    plan_text = plan(name)
    assert plan_text.count("parseJson(concat(") == 1
    (udf_arguments,) = re.findall(r"\) ArrowEvalPython\n.*\nArguments: (.*)", plan_text)
    assert re.match(r"\[read_again\(CASE WHEN \(isnull\(.* >= 1000\)", udf_arguments)
    assert not any("body" in columns for columns in shuffled_columns(plan_text))


def test_fallback_parsing_uses_one_python_worker_per_task(spark, data_folder):
    lines = read_table(spark, data_folder / "sf0.001", "feed_lines")
    payloads = read_table(spark, data_folder / "sf0.001", "payloads")
    for parsed_df in (parse_feed(lines), nullify_non_objects(payloads, SOURCES)):
        assert explain_plan(parsed_df).count(") ArrowEvalPython") == 1


@pytest.mark.parametrize("extract", [extract_archived, with_description])
def test_all_three_payloads_share_one_python_worker_per_task(spark, extract):
    payloads = spark.range(3).selectExpr(
        "id AS nm_id", *[f"string(id) AS {s}" for s in SOURCES]
    )
    assert explain_plan(extract(payloads)).count(") ArrowEvalPython") == 1


def test_filters_are_pushed_down_to_scan(plan):
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan("host_routing_audit"))
    for predicate in (
        "EqualTo(source,info_card_json)",
        "IsNull(error)",
        "(status,200)",
    ):
        assert predicate in pushed_filters


def test_unused_payload_columns_are_pruned(plan):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan("backfill_prices"))
    assert read_schema == "struct<payload_id:bigint,card_api:string>"


def test_variant_groups_shuffles_id_lists_once_and_product_variants_avoids_collect_list(
    plan,
):
    assert [
        columns
        for columns in shuffled_columns(plan("variant_groups"))
        if "buf" in columns
    ] == [{"root", "buf"}]
    assert "collect_list" not in plan("product_variants")
