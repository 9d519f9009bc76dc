import json

from cardmill.operators import cards
from cardmill.operators.records import extract_products
from cardmill.schemas import CONTENT, INFO
from tests.support import card_payload, make_df, make_response, collect_sorted_rows

FULL_CARD = {
    "id": 100,
    "name": "Item",
    "brand": "Brand",
    "supplier": "Supplier",
    "priceU": 1500,
    "salePriceU": 990,
    "reviewRating": 4.7,
    "feedbacks": 42,
    "subjectId": 321,
    "subjectParentId": 123,
    "root": 777,
    "kindId": 555,
    "pics": 2,
    "colors": [{"name": "Красный"}, {"name": "Синий"}],
    "sizes": [{"name": "M"}, {"origName": "L"}],
}


def make_cards_df(spark, payloads, info_payloads=None):
    info_payloads = info_payloads or [None] * len(payloads)
    rows = [
        (payload_id, 999, *pair)
        for payload_id, pair in enumerate(zip(payloads, info_payloads))
    ]
    return cards.with_card(make_df(spark, "payloads", rows))


def collect_in_payload_order(df, *columns):
    return [row[1:] for row in collect_sorted_rows(df.select("payload_id", *columns))]


def test_extracts_complete_product_record(spark):
    info = json.dumps({"description": "From info", "media": {"photo_count": 3}})
    responses = [
        make_response(1, 100, card_payload(FULL_CARD)),
        make_response(2, 100, info, source=INFO),
        make_response(3, 100, '{"description": "Not needed"}', source=CONTENT),
    ]
    ids_df = make_df(spark, "nm_id long", [(100,)])
    (record,) = extract_products(
        ids_df, make_df(spark, "responses", responses), extras=True
    ).collect()

    assert [record[name] for name in cards.CARD_FIELDS] == list(FULL_CARD.values())[:12]
    assert (record.description, record.content_v2) == ("From info", "{}")
    assert (record.colors, record.sizes) == (["Красный", "Синий"], ["M", "L"])
    assert record.text_index == "Item\nBrand\nSupplier\nFrom info"
    assert record.image_urls == [
        f"https://images.example.com/big/new/0/0/100-{number}.jpg"
        for number in (1, 2, 3)
    ]


def test_uses_first_product_object_and_prefers_its_id_over_requested_id(spark):
    expected = {
        card_payload({"id": 1}, {"id": 2}): (True, False, 1),
        card_payload(3, None, [{"id": 1}], {}, {"id": 2}): (True, False, 999),
        card_payload({"id": 0}): (True, False, 0),
        card_payload(): (False, True, 999),
        '{"data": {"products": {"id": 1}}}': (False, True, 999),
        '[{"data": {"products": [{"id": 1}]}}]': (False, False, 999),
        card_payload({"id": 1})[:-1]: (False, False, 999),
        "{}": (False, False, 999),
        None: (False, False, 999),
    }
    flattened_df = cards.flatten_cards(make_cards_df(spark, expected))
    assert collect_in_payload_order(
        flattened_df, "has_card", "lacks_product", "id"
    ) == list(expected.values())


def test_names_and_ratings(spark):
    cases = [
        ({"name": "  spaced\n", "reviewRating": 0, "rating": 4}, ("spaced", 4.0)),
        ({"name": "", "reviewRating": 0}, (None, None)),
        ({"name": 123, "reviewRating": "4.5", "rating": 3}, ("123", 4.5)),
        ({"name": None, "reviewRating": "4,5", "rating": 0}, (None, 0.0)),
    ]
    flattened_df = cards.flatten_cards(
        make_cards_df(spark, [card_payload(card) for card, _ in cases])
    )
    assert collect_in_payload_order(flattened_df, "name", "rating") == [
        expected for _, expected in cases
    ]


def test_backfill_prices(spark):
    valid_price = {"basic": 10, "product": 8}
    cases = [
        (None, None, [{"basic": "10.5", "product": 0, "total": 8}], (10, 8)),
        (None, None, [{"basic": 10}, {"basic": 20, "product": 15}], (10, None)),
        (None, None, [{"basic": 10, "product": "bad", "total": 8}], (10, None)),
        (None, None, [{"product": "0", "total": 8}], (None, 0)),
        (None, None, [5, {"basic": "x", "product": []}, valid_price], (10, 8)),
        (7, None, [valid_price], (7, 8)),
        (0, None, [valid_price], (10, 8)),
        (0, 0, [valid_price], (0, 0)),
        (0, None, [], (None, None)),
    ]
    payloads = [
        card_payload(
            {
                "priceU": list_price,
                "salePriceU": sale_price,
                "sizes": [{"price": p} for p in prices],
            }
        )
        for list_price, sale_price, prices, _ in cases
    ]
    backfilled_df = cards.backfill_prices(
        cards.flatten_cards(make_cards_df(spark, payloads))
    )
    assert collect_in_payload_order(backfilled_df, "price", "sale_price") == [
        case[-1] for case in cases
    ]


def test_sizes_and_colours(spark):
    sizes = [
        "M",
        {"name": " ", "origName": 42, "price": {"basic": 5}},
        {},
        {"name": " L "},
    ]
    malformed_df = make_cards_df(
        spark, [card_payload({"sizes": sizes, "colors": {"name": "red"}}), None]
    )
    assert collect_in_payload_order(
        cards.with_variant_names(malformed_df), "colors", "sizes"
    ) == [([], ["42", "L"]), ([], [])]
    assert collect_in_payload_order(
        cards.size_prices(malformed_df), "size_index", "size_name", "price"
    ) == [
        (1, "42", 5),
        (2, None, None),
        (3, "L", None),
    ]


def test_info_card_photo_count_takes_precedence_even_when_zero(spark):
    info_payloads = [
        json.dumps({"media": {"photo_count": count}}) for count in (0, -1, " 1", "x")
    ]
    cards_df = make_cards_df(
        spark, [card_payload({"id": -1, "pics": 2})] * 4, info_payloads
    )
    urls_df = cards.with_image_urls(cards_df, "{vol}/{part}/{id}/{k}")
    assert collect_in_payload_order(urls_df, "image_urls") == [
        ([],),
        ([],),
        (["-1/-1/-1/1"],),
        (["-1/-1/-1/1", "-1/-1/-1/2"],),
    ]
