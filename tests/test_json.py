import json
import random

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmill.functions import json_values as J
from cardmill.functions.json_walk import decode_or_none, first_text, extract_typed_paths
from cardmill.functions.text import WHITE_SPACE
from cardmill.operators import cards
from cardmill.operators.profiling import profile_payload_paths
from cardmill.session import DUPLICATE_KEYS_SETTING
from tests.support import make_df, collect_sorted_rows

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# Synthetic, deliberately malformed JSON.
MALFORMED = [
    "",
    " ",
    "{",
    '{"a":',
    '{"a":1',
    '{"a":1}}',
    '{"a":1} x',
    "{} {}",
    "1,2",
    "1]",
    '{},{"a":1}]}',
    '{}],"corrupt":null}',
    "{'a':1}",
    '{"a":1,}',
    "[1,]",
    '{"a":01}',
    '{"a":"\t"}',
    '{"a":"\\x"}',
    '{"a":"b\\x,"c":1}',
    '{"z":"\\x"}',
    "{a:1}",
    '{"a":NaN}',
    "/**/{}",
    "<html></html>",
    "nul",
]
WELL_FORMED = [
    "{}",
    "[]",
    "null",
    "0",
    '""',
    '"{}"',
    "[{}]",
    '{"a":1,"a":2}',
    '{"a":{"b":1,"b":2}}',
    ' \n{"a":[1,{"b":null}]}\r\n',
    f"{NO_BREAK_SPACE}{{}}{NO_BREAK_SPACE}",
    '{"_seal":[]}',
]


def decoded(text):
    try:
        return [json.loads(text.strip(WHITE_SPACE), parse_constant=int)]
    except ValueError:
        return []


def generate_mutations(count):
    """Yield copies of a synthetic record with random characters deleted, duplicated or replaced."""
    rng = random.Random(1)
    original = '{"a": "x\\n\\"y", "b": [1, 2.5e3, {"c": null}], "d": {"a": true}}'
    for _ in range(count):
        chars = list(original)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars))
            chars[index] = rng.choice(["", chars[index] * 2, rng.choice('{}[]",:\\1 ')])
        yield "".join(chars)


def test_both_parsers_accept_exactly_standard_json(spark):
    texts = sorted({*MALFORMED, *WELL_FORMED, *generate_mutations(2_000)})
    parsed_df = J.with_json(make_df(spark, "text string", zip(texts)), "value", "text")
    parsed_df = J.with_json_fields(
        parsed_df, "members", "text", StructType.fromDDL("a variant, b string")
    )
    actual = collect_sorted_rows(
        parsed_df.select("text", F.isnotnull("value"), F.isnotnull("members"))
    )
    decoded_types = [[type(value) for value in decoded(text)] for text in texts]
    assert actual == [
        (text, bool(types), types == [dict])
        for text, types in zip(texts, decoded_types)
    ]
    assert not any(map(decoded, MALFORMED))


def test_profiling_by_shape_matches_per_payload_traversal(spark):
    edge_cases = [
        '{"a:12,":-1.50e+3,"7":"8\\":", "\\"" : [0, "x"]}',
        "[1.2.3]",
        "[1e5e5]",
        "[01]",
    ]
    texts = [
        *MALFORMED,
        *WELL_FORMED,
        *edge_cases,
        *generate_mutations(2_000),
        json.dumps(["\n" * 100_000] * 2),
    ]
    path_rows = [
        (key, *typed_path)
        for key, text in enumerate(texts)
        for typed_path in extract_typed_paths(text)
    ]
    expected = (
        pd.DataFrame(path_rows).groupby([1, 2])[0].agg(["size", "nunique", "min"])
    )

    payloads_df = make_df(
        spark, "payloads", [(key, 1, text) for key, text in enumerate(texts)]
    )
    profile_df = profile_payload_paths(payloads_df).drop("source")
    assert collect_sorted_rows(profile_df) == list(
        expected.reset_index().itertuples(index=False)
    )


def test_parses_json_exceeding_jvm_parser_limits(spark):
    extra_fields = {f"name{index}": index for index in range(40)}
    payload = {
        "a": 2**40,
        "b": [True, None, -1.5, 2**70, "\N{GRINNING FACE}"],
        **extra_fields,
    }
    oversized_fields = [
        '"x":' + "[" * 1_200 + "]" * 1_200,
        '"x":' + "7" * 5_000,
        f'"{"n" * 60_000}":1',
    ]
    texts = [f"{json.dumps(payload)[:-1]}, {field}}}" for field in oversized_fields]
    df = make_df(spark, "key int, text string", enumerate([*texts, texts[0] + "]"]))
    parsed_df = J.with_json(df, "v", "text")
    parsed_df = J.with_json_fields(
        parsed_df, "m", "text", StructType.fromDDL("a string, b variant")
    )
    result_df = parsed_df.select(
        "key", J.as_integer("v", "$.name7"), "m.a", F.to_json("m.b")
    )
    expected = (
        7,
        str(2**40),
        json.dumps(payload["b"], ensure_ascii=False, separators=(",", ":")),
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [expected] * 3 + [
        (None, None, None)
    ]


def test_fallback_parsing_is_lossless_at_any_depth(spark):
    session = spark.newSession()
    session.conf.set(DUPLICATE_KEYS_SETTING, "false")
    values = '[7,1.50,1e2,12345678901234567890123,"\\u00e9",null,{},[],{"":[true]}]'
    nested_json = '{"a":' * 150 + values + "}" * 150
    df = make_df(
        session,
        "text string",
        [(nested_json,), (nested_json.replace('{"a":', '{"a":0,"a":'),)],
    )
    columns = J.as_integer("v", "$" + ".a" * 150 + "[0]"), F.to_json("v")
    for levels in (0, 3):
        first, second = collect_sorted_rows(
            J.with_json(df, "v", "text", levels).select(*columns)
        )
        assert first == second and first[0] == 7


def test_values_exceeding_parser_limits_do_not_corrupt_extracted_fields(spark):
    nested_json = "[" * 1_200 + "]" * 1_200
    long_name = "x" * 20_000_001
    size_json = f'{{"tree":{nested_json},"price":{{"basic":5,"digits":{"7" * 5_000}}}}}'
    text = f'{{"data":{{"products":[{{"name":"{long_name}","sizes":[{size_json}]}}]}}}}'
    card_df = cards.flatten_cards(
        cards.with_card(make_df(spark, "payloads", [(1, 1, text)]))
    )
    backfilled_df = cards.backfill_prices(card_df)
    assert collect_sorted_rows(backfilled_df.selectExpr("length(name)", "price")) == [
        (len(long_name), 5)
    ]

    parsed_df = J.with_json(
        make_df(spark, "text string", [(f'{{"tree":{nested_json}}}',)]), "v", "text"
    )
    assert collect_sorted_rows(parsed_df.select(J.as_string("v", "$.tree[0]"))) == [
        (nested_json,)
    ]


@pytest.mark.parametrize("allowed", ["true", "false"])
def test_duplicate_key_keeps_last_value_regardless_of_session_config(spark, allowed):
    session = spark.newSession()
    session.conf.set(DUPLICATE_KEYS_SETTING, allowed)
    df = make_df(session, "text string", [('{"a":1,"A":3,"a":2}',)])
    parsed_df = J.with_json_fields(
        J.with_json(df, "v", "text"), "m", "text", StructType().add("a", "string")
    )
    assert collect_sorted_rows(parsed_df.select(J.as_integer("v", "$.a"), "m.a")) == [
        (2, "2")
    ]
    assert session.conf.get(DUPLICATE_KEYS_SETTING) == allowed


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (
            J.as_integer,
            {
                "10": 10,
                '"10"': 10,
                f'"{NO_BREAK_SPACE}+10 "': 10,
                "9.5": 9,
                "-9.9": -9,
                "1e3": 1000,
                '"10.5"': None,
                '"bad"': None,
                '""': None,
                "null": None,
                "[1]": None,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                f'"{2**63}"': None,
            },
        ),
        (
            J.as_truncated,
            {
                '"10.5"': 10,
                '"-1e2"': -100,
                "7.9": 7,
                '"1,5"': None,
                '"1d"': None,
                '"1e30"': None,
            },
        ),
        (
            J.as_double,
            {"4": 4.0, '" 4.5"': 4.5, '".5"': 0.5, '"4,5"': None, '"NaN"': None},
        ),
        (
            J.as_identifier,
            {
                "100": 100,
                '"007"': 7,
                "-3": -3,
                '"-3"': None,
                '" 7"': None,
                '"7\\n"': None,
                "9.5": None,
            },
        ),
        (
            J.as_label,
            {
                '" M "': "M",
                "42": "42",
                '" "': None,
                "1.5": None,
                "true": None,
                "{}": None,
            },
        ),
        (J.as_string, {'" x "': " x ", '""': "", "12": None, '["x"]': None}),
        (
            J.is_unset,
            {
                "0": True,
                "0.0": True,
                '""': True,
                "[]": True,
                "false": True,
                '"0"': False,
                "1": False,
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_typed_readers(spark, reader, expected):
    df = make_df(
        spark, "written string, text string", [(v, f'{{"x":{v}}}') for v in expected]
    )
    result_df = J.with_json(df, "value", "text").select(
        "written", reader("value", "$.x")
    )
    assert dict(collect_sorted_rows(result_df)) == expected


NAMES = st.sampled_from(["text", "description", "Text", "z", "a"])
DOCUMENTS = st.recursive(
    st.sampled_from([None, 1, True, "", " ", NO_BREAK_SPACE])
    | st.text("xyz", min_size=1),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(NAMES, children, max_size=4),
)


def places(value, path=()):
    """Yield ``(path, value)`` for every node, where ``path`` holds child indices from the root."""
    yield path, value
    if isinstance(value, dict | list):
        for index, child in enumerate(
            value.values() if isinstance(value, dict) else value
        ):
            yield from places(child, (*path, index))


@given(DOCUMENTS)
def test_first_text_selects_by_path_order_then_key_priority(document):
    keys = ["text", "description"]
    candidates = [
        (path, keys.index(key), key, text)
        for path, value in places(document)
        if isinstance(value, dict)
        for key, text in value.items()
        if key in keys and isinstance(text, str) and text.strip()
    ]
    assert first_text(document, keys) == (min(candidates)[2:] if candidates else None)


@given(DOCUMENTS)
def test_extract_typed_paths_visits_every_value_once(document):
    assert len(extract_typed_paths(json.dumps(document))) == len(list(places(document)))


def test_traversal_has_no_depth_limit():
    text = '{"a":[' * 30_000 + '{"text":"deep"}' + "]}" * 30_000
    assert first_text(decode_or_none(text), ["text"]) == ("text", "deep")


def test_nullify_non_objects_handles_multiple_columns_and_deep_nesting(spark):
    nested_json = "[" * 1_200 + "]" * 1_200
    objects = ["{}", ' {"a": 1, "a": 2} ', f'{{"a": {nested_json}}}']
    texts = [
        *objects,
        None,
        "",
        "null",
        "[]",
        "{} {}",
        nested_json,
        f'{{"a": {nested_json}',
    ]
    rows = list(zip(range(len(texts)), texts, reversed(texts)))
    result_df = J.nullify_non_objects(
        make_df(spark, "n long, a string, b string", rows), ["a", "b"]
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (n, *[text if text in objects else None for text in pair]) for n, *pair in rows
    ]
