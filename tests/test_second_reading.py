"""Test which feed lines fall back to Python parsing. Malformed and extreme lines are synthetic."""

import json

import pytest

from cardmill.functions.json_rescue import may_be_json
from cardmill.jobs.load import LoadSummary, audit_feed, load_products
from cardmill.operators.feed import validate_feed, save_validated_feed
from cardmill.session import DUPLICATE_KEYS_SETTING
from cardmill.sources.dataset import ProductDataset
from cardmill.sources.storage import Location
from tests.support import (
    collect_column,
    executed_plans,
    make_df,
    product,
    collect_sorted_rows,
    settings,
    write_feed,
)

DEEPLY_NESTED_JSON = "[" * 1_500 + "]" * 1_500
LONG_LINE = json.dumps(
    product(9, description='a "quoted" } and [ \\' * 200, sizes=[{"a": {}}, {}])
)
ORDINARY_LINES = [
    json.dumps(product(1)),
    "",
    "[1]",
    LONG_LINE,
    LONG_LINE[:-1],
    LONG_LINE[:-6],
    LONG_LINE[:2_000],
]


def line_with(json_field: str, product_id: int, **fields: object) -> str:
    return f"{json.dumps(product(product_id, **fields))[:-1]}, {json_field}}}"


@pytest.fixture(params=["true", "false"], ids=["lenient", "strict"])
def session(request, spark):
    with settings(spark, {DUPLICATE_KEYS_SETTING: request.param}):
        yield spark


def test_may_be_json_accepts_valid_and_rejects_truncated_json(spark):
    payload = json.dumps(
        {"a}": ['"]', "\\", {"b": "\N{LINE SEPARATOR}{"}], "c": [[], {}]}
    )
    truncated = [payload[:end] for end in range(1, len(payload))] + [
        '["' + '\\"' * 200_000
    ]
    valid = [
        payload,
        DEEPLY_NESTED_JSON,
        "7" * 2_000,
        '"{"',
        json.dumps(['"\\' * 200_000]),
    ]
    df = make_df(spark, "text string", [(text,) for text in valid + truncated])
    with settings(spark, {DUPLICATE_KEYS_SETTING: "false"}):
        assert collect_column(df.filter(may_be_json(spark, "text")), "text") == sorted(
            valid
        )


def test_load_and_audit_skip_python_fallback_for_ordinary_feed(session, tmp_path):
    feed = write_feed(tmp_path / "feed.jsonl", ORDINARY_LINES)
    lines_df = make_df(session, "number long, line string", enumerate(ORDINARY_LINES))
    with executed_plans(session) as plans:
        summary = load_products(session, feed, tmp_path / "dataset")
        verdicts = collect_column(
            audit_feed(lines_df, "number", tmp_path / "faulty"), "verdict"
        )
    assert summary == LoadSummary(
        7, blank=1, malformed=4, rejected=0, valid=2, appended=2
    )
    assert verdicts == ["blank", "kept", "kept", *["malformed"] * 3, "not_object"]
    assert plans and not any("Python" in plan for plan in plans)


def test_second_pass_reparses_only_ambiguous_lines_and_matches_single_pass(
    session, tmp_path
):
    ambiguous_lines = [
        line_with(f'"deep": {DEEPLY_NESTED_JSON}', 2),
        DEEPLY_NESTED_JSON,
        f"{LONG_LINE} and more",
    ]
    lines_df = make_df(
        session, "number long, line string", enumerate(ambiguous_lines + ORDINARY_LINES)
    )
    saved_df = save_validated_feed(
        lines_df, Location(session, tmp_path), lambda df: df.drop("line")
    )
    assert collect_sorted_rows(saved_df) == collect_sorted_rows(
        validate_feed(lines_df).drop("line")
    )
    assert collect_column(session.read.parquet(str(tmp_path / "second")), "number") == [
        0,
        1,
        2,
    ]


def test_reparsed_lines_preserve_feed_order(spark, tmp_path):
    lines = [
        product(1),
        line_with(f'"deep": {DEEPLY_NESTED_JSON}', 2, price=7),
        line_with(f'"big": {"7" * 2_000}', 1, price=8),
        f"{LONG_LINE} and more",
        product(3),
        DEEPLY_NESTED_JSON,
    ]
    dataset = ProductDataset(spark, tmp_path / "dataset")
    load_products(spark, write_feed(tmp_path / "feed.jsonl", lines), dataset.folder)
    assert collect_sorted_rows(dataset.read(), "id", "price", "shard") == [
        (1, 8, 2),
        (2, 7, 1),
        (3, 100, 3),
    ]
    quarantined_df = spark.read.parquet(str(dataset.quarantine_folder))
    assert collect_sorted_rows(quarantined_df, "line_number", "fault") == [
        (4, "malformed"),
        (6, "not_object"),
    ]
