import json

from cardmill.jobs.publish import publish_attributes
from cardmill.schemas import INFO
from tests.support import make_df, product, collect_sorted_rows


def options(*entries):
    pairs = [
        dict(zip(("name", "value"), e)) if isinstance(e, tuple) else e for e in entries
    ]
    return json.dumps({"options": pairs})


def test_facets_count_products_per_value_using_latest_options(spark, tmp_path):
    invalid_options = [
        ("Size", 42),
        ("Size", " "),
        ("", "x"),
        ("Size",),
        "text",
        None,
        [("a", "b")],
    ]
    cards = [
        (1, options(("Colour", "old"))),
        (
            1,
            options(
                ("Colour", "red"),
                (" Colour\N{NO-BREAK SPACE}", "red\n"),
                ("Colour", "blue"),
            ),
        ),
        # The next two cards are intentionally malformed.
        (1, '{"options": {"name": "Colour", "value": "no list"}}'),
        (1, '{"options": ['),
        (2, options(("Colour", "red"), ("colour", "Red"), *invalid_options)),
        (3, options(("Colour", "red"))),
        (3, options()),
        (4, options(("Colour", "red"))),
        (99, options(("Colour", "red"))),
    ]
    payloads = [
        {"payload_id": i, "nm_id": nm_id, INFO: card}
        for i, (nm_id, card) in enumerate(cards)
    ]
    products = [*[product(nm_id, category_id=7) for nm_id in (1, 2, 3, 5)], product(4)]

    facets_df = publish_attributes(
        make_df(spark, "payloads", payloads),
        make_df(spark, "products", products),
        tmp_path / "table",
    )

    assert collect_sorted_rows(facets_df) == [
        (None, "Colour", "red", 1, 1),
        (7, "Colour", "blue", 1, 2),
        (7, "Colour", "red", 2, 2),
        (7, "colour", "Red", 1, 1),
    ]
    assert spark.read.parquet(str(tmp_path / "table")).count() == 5
