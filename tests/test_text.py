import random
import re
import sys
import time

import pytest
from pyspark.sql import functions as F

from cardmill.errors import ConfigurationError
from cardmill.functions import text
from tests.support import collect_column, make_df, collect_sorted_rows


def apply_to_values(spark, column_fn, values):
    return dict(
        collect_sorted_rows(
            make_df(spark, "value string", zip(values)).select(
                "value", column_fn("value")
            )
        )
    )


def test_strip_and_is_blank_use_same_whitespace_characters(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point < 0x3100
    ]
    df = make_df(spark, "value string", zip(characters))
    assert collect_column(df.filter(text.is_blank("value")), "value") == sorted(
        text.WHITE_SPACE
    )
    assert collect_column(df.filter(text.strip("value") == ""), "value") == sorted(
        text.WHITE_SPACE
    )


def test_clean_text(spark):
    expected = {
        "<p>One</p><p>two\n</p>": "One two",
        "a < b, 1<2 and <b unclosed": "a < b, 1<2 and <b unclosed",
        "<!-- note --><br\n/>": "",
        "\N{NO-BREAK SPACE}x\N{LINE SEPARATOR}\ty &amp; z ": "x y &amp; z",
        None: None,
    }
    assert apply_to_values(spark, text.clean_text, expected) == expected


def test_terms(spark):
    expected = {
        "Чайник<b>2L</b>, ЧАЙНИК": ["чайник", "2l", "чайник"],
        "cafe\N{COMBINING ACUTE ACCENT}s café a_b &amp;": [
            "cafe",
            "s",
            "café",
            "a",
            "b",
            "amp",
        ],
        "<p></p>": [],
    }
    assert apply_to_values(spark, text.terms, expected) == expected


def test_spelling_key(spark):
    expected = {"Wen-Oja 2": "wenoja2", "WÉN.OJA": "wénoja", "--": ""}
    assert apply_to_values(spark, text.spelling_key, expected) == expected


def test_text_index_skips_nulls_but_not_empty_strings(spark):
    products = [
        {"id": 1, "name": "Item", "brand": "", "description": "Text"},
        {"id": 2},
    ]
    indexed_df = make_df(spark, "products", products).select("id", text.text_index())
    assert collect_sorted_rows(indexed_df) == [(1, "Item\n\nText"), (2, "")]


def test_fill_template(spark):
    rendered_df = spark.range(7, 8).select(
        text.fill_template("{{{id}}}/100%/{id}", id=F.col("id"))
    )
    assert collect_sorted_rows(rendered_df) == [("{7}/100%/7",)]
    with pytest.raises(ConfigurationError, match="known are"):
        text.fill_template("{typo}", id=F.col("id"))


def test_tag_removal_matches_reference_regex(spark):
    rng = random.Random(0)
    values = [
        "".join(rng.choices("<<>a/! \N{GRINNING FACE}", k=n % 14)) for n in range(1_000)
    ]
    expected = {value: re.sub("<[A-Za-z/!][^>]*>", " ", value) for value in values}
    assert apply_to_values(spark, text.without_tags, values) == expected


def test_unclosed_tags_are_processed_in_linear_time(spark):
    start_time = time.monotonic()
    unclosed_tags = "<a" * 500_000
    assert [
        *apply_to_values(spark, text.without_tags, [f"<b>{unclosed_tags}"]).values()
    ] == [f" {unclosed_tags}"]
    assert time.monotonic() - start_time < 10
