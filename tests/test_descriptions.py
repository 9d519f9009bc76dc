import json

from cardmill.operators import descriptions
from cardmill.operators.feed import repair_feed_records
from cardmill.operators.profiling import profile_payload_paths
from cardmill.schemas import CONTENT, INFO
from tests.support import make_df, collect_sorted_rows


def unicode_escape(text):
    return "".join(f"\\u{ord(character):04x}" for character in text)


def test_nested_text(spark):
    expected = {
        '{"z":{"text":"one"},"a":{"text":"two"}}': ("text", "one"),
        '{"Text":"second","text":" first "}': ("text", " first "),
        '{"a":{"text":"deep"},"text":" ","Text":"own"}': ("Text", "own"),
        '[1,{"nested":[{"text":"found"}]}]': ("text", "found"),
        '{"text":{"text":"inner"}}': ("text", "inner"),
        '{"text":"old","text":"new"}': ("text", "new"),
        f'{{"a":{{"{unicode_escape("text")}":"hidden"}}}}': ("text", "hidden"),
        '{"a.b \\"c\\"":"odd name"}': ('a.b "c"', "odd name"),
        "[" * 5_000 + '{"text":"deep"}' + "]" * 5_000: ("text", "deep"),
        '{"TEXT":"x","text":5,"a":["text"]}': (None, None),
        '{"text":"cut"': (None, None),
        '{"text":"trailing"}}': (None, None),
        "": (None, None),
        None: (None, None),
    }
    df = make_df(spark, "payload string", zip(expected))
    result_df = descriptions.with_nested_text(
        df, "payload", ["text", "Text", 'a.b "c"']
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(result_df)} == expected


def test_info_description(spark):
    lone_surrogate = unicode_escape(chr(0xD800))
    expected = {
        '{"a":{"description":"nested"},"description":" <p>top</p>"}': " <p>top</p>",
        '{"b":[[{"description":"deep"}]],"a":{"description":"shallow"}}': "deep",
        '{"description":"","info":{"description":"next"}}': "next",
        f'{{"description":"x{lone_surrogate}"}}': "x?",
        f'{{"a":{{"description":"x{lone_surrogate}"}}}}': "x?",
        '[{"description":"in an array"}]': None,
        '{"description":12345}': None,
    }
    result_df = descriptions.with_info_description(
        make_df(spark, f"{INFO} string", zip(expected))
    )
    assert dict(collect_sorted_rows(result_df)) == expected


def test_content_tiers(spark):
    cases = [
        (
            {"data": {"products": [{"text": "no"}]}, "description": "Direct"},
            "Direct",
            1,
        ),
        ({"data": {"products": [{"descriptionText": "Entry"}]}}, "Entry", 2),
        (
            {"text": "no", "data": {"list": [{"text": "L"}], "cards": [{"text": "C"}]}},
            "C",
            2,
        ),
        (
            {"data": {"text": "no", "list": [{}, {"a": {"description_html": "<p>"}}]}},
            "<p>",
            2,
        ),
        ({"data": {"products": [[{"text": "In a list"}]]}}, "In a list", 3),
        ({"text": "no", "data": {"details": {"text": "Fallback"}}}, "Fallback", 3),
        ({"data": [{"text": "no"}], "text": "Top"}, "Top", 4),
        ({"description": {"text": "Wrapped"}}, "Wrapped", 4),
        ([{"description": "no"}], None, None),
    ]
    expected = {json.dumps(payload): (text, tier) for payload, text, tier in cases}
    result_df = descriptions.with_content_description(
        make_df(spark, f"{CONTENT} string", zip(expected))
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(result_df)} == expected


def test_repair_fills_only_nulls_and_preserves_key_order(spark):
    sources = {
        "card_api": {"data": {"products": [{"sizes": [{"price": {"basic": 70}}]}]}},
        INFO: json.dumps({"description": "A string is no payload"}),
        CONTENT: {"z": {"text": "Earlier"}, "a": {"text": "Later"}},
    }
    records = [
        {"id": "1", "price": "bad", "description": None, "sources": sources},
        {"id": 2, "price": 0, "description": 5, "sources": sources},
        {"id": 3, "price": 0, "description": "", "sources": sources},
        {"id": 4, "sources": [sources]},
    ]
    feed_df = make_df(
        spark,
        "feed_lines",
        [(n, 1, json.dumps(record)) for n, record in enumerate(records)],
    )
    assert collect_sorted_rows(repair_feed_records(feed_df, "line_id")) == [
        (0, 1, 70, "Earlier", True, True),
        (1, 2, 0, "Earlier", False, True),
    ]


def test_profile_payload_paths(spark):
    payloads = [
        (9, 1, '{"a.b":[1,2.5,null],"":true}', "{", None),
        (4, 1, '{"a":{"b":[3]}}', None, None),
    ]
    assert collect_sorted_rows(
        profile_payload_paths(make_df(spark, "payloads", payloads))
    ) == [
        ("card_api", "$", "object", 2, 2, 4),
        ("card_api", "$.", "boolean", 1, 1, 9),
        ("card_api", "$.a", "object", 1, 1, 4),
        ("card_api", "$.a.b", "array", 2, 2, 4),
        ("card_api", "$.a.b[]", "null", 1, 1, 9),
        ("card_api", "$.a.b[]", "number", 3, 2, 4),
        (INFO, "$", "invalid", 1, 1, 9),
    ]
