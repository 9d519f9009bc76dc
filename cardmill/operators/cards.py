"""Parse the loosely typed product card returned by the card source."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions import ids
from cardmill.functions import json_values as J
from cardmill.functions.text import fill_template, stripped_or_null
from cardmill.plans.evaluation import evaluate_once
from cardmill.schemas import CARD, INFO, PRODUCT_FIELDS

IMAGE_URL = "https://images.example.com/big/new/{vol}/{part}/{id}-{k}.jpg"

CARD_FIELDS = tuple(name for name in PRODUCT_FIELDS if name != "description")
# The most deeply nested values we read are under ``data.products[].sizes[].price``.
RESPONSE_PARSE_DEPTH = 7

# Product columns that map directly to a JSON field of the card.
_TEXT_FIELDS = ("name", "brand", "supplier")
_INTEGER_FIELDS = {
    "price": "priceU",
    "sale_price": "salePriceU",
    "feedbacks": "feedbacks",
    "category_id": "subjectId",
    "category_parent_id": "subjectParentId",
    "root": "root",
    "kind_id": "kindId",
}


def primary_product(answer: Column | str) -> Column:
    """Return a parsed response's card: the first object in ``data.products``, even if empty."""
    entries = J.elements(answer, "$.data.products")
    return F.get(F.filter(entries, lambda entry: J.is_object(entry)), 0)


def with_card(payloads: DataFrame) -> DataFrame:
    """Parse the card payload into the ``card`` column used by the rest of this module.

    Also adds ``has_card``, and ``lacks_product`` to flag responses that have fields but no card.
    """
    return with_card_of(
        J.with_json(payloads, "_answer", CARD, RESPONSE_PARSE_DEPTH), "_answer"
    )


def with_card_of(parsed: DataFrame, answer: str) -> DataFrame:
    """Like :func:`with_card`, but read and then drop the parsed payload column ``answer``."""
    has_fields = F.coalesce(F.size(J.members(answer)), F.lit(0)) > 0
    flags = {
        "has_card": F.isnotnull("card"),
        "lacks_product": F.isnull("card") & has_fields,
    }
    cards = evaluate_once(parsed, "card", primary_product(answer))
    return cards.withColumns(flags).drop(answer)


def card_id() -> Column:
    """Return the card's own id, falling back to the requested id. They differ for merged cards."""
    return F.coalesce(J.as_integer("card", "$.id"), "nm_id")


def flatten_cards(cards: DataFrame) -> DataFrame:
    """Extract ``CARD_FIELDS`` from the card into top-level columns."""
    review_rating = F.nullifzero(J.as_double("card", "$.reviewRating"))
    return cards.withColumns(
        {
            "id": card_id(),
            **{
                name: stripped_or_null(J.as_text("card", f"$.{name}"))
                for name in _TEXT_FIELDS
            },
            **{
                name: J.as_integer("card", f"$.{key}")
                for name, key in _INTEGER_FIELDS.items()
            },
            "rating": F.coalesce(review_rating, J.as_double("card", "$.rating")),
        }
    )


def _size_name(size: Column | str) -> Column:
    return F.coalesce(J.as_label(size, "$.name"), J.as_label(size, "$.origName"))


def _size_prices(size: Column | str) -> Column:
    fallback = F.when(
        J.is_unset(size, "$.price.product"), J.as_truncated(size, "$.price.total")
    )
    return F.struct(
        J.as_truncated(size, "$.price.basic").alias("price"),
        fallback.otherwise(J.as_truncated(size, "$.price.product")).alias("sale_price"),
    )


def backfill_prices(flattened: DataFrame) -> DataFrame:
    """Backfill ``price`` and ``sale_price`` from the card's first size that has either.

    Only rows where at least one price is null are updated. In those rows, zero is also treated
    as missing.
    """

    def has_price(prices: Column) -> Column:
        return F.isnotnull(F.coalesce(prices["price"], prices["sale_price"]))

    fallback_prices = F.aggregate(
        J.elements("card", "$.sizes"),
        F.lit(None).cast("struct<price:long,sale_price:long>"),
        lambda acc, size: F.when(has_price(acc), acc).otherwise(_size_prices(size)),
    )
    needs_backfill = F.isnull("price") | F.isnull("sale_price")
    price_columns = {}
    for name in ("price", "sale_price"):
        backfilled = F.coalesce(F.nullifzero(name), f"_size.{name}")
        price_columns[name] = F.when(needs_backfill, backfilled).otherwise(F.col(name))
    return (
        flattened.withColumn("_size", F.when(needs_backfill, fallback_prices))
        .withColumns(price_columns)
        .drop("_size")
    )


def size_prices(cards: DataFrame) -> DataFrame:
    """Explode sizes into rows with ``size_index``, ``size_name``, ``price`` and ``sale_price``."""
    sizes = cards.select(
        "*", F.posexplode(J.elements("card", "$.sizes")).alias("size_index", "_size")
    )
    prices = _size_prices("_size")
    columns = {
        "size_name": _size_name("_size"),
        "price": prices["price"],
        "sale_price": prices["sale_price"],
    }
    return sizes.filter(J.is_object("_size")).withColumns(columns).drop("card", "_size")


def with_variant_names(cards: DataFrame) -> DataFrame:
    """Add ``colors`` and ``sizes`` as arrays of names in card order; empty rather than null."""

    def extract_names(path: str, get_name: Callable[[Column], Column]) -> Column:
        names = F.array_compact(F.transform(J.elements("card", path), get_name))
        return F.coalesce(names, F.array())

    return cards.withColumns(
        {
            "colors": extract_names(
                "$.colors", lambda color: J.as_label(color, "$.name")
            ),
            "sizes": extract_names("$.sizes", _size_name),
        }
    )


def with_image_urls(cards: DataFrame, template: str = IMAGE_URL) -> DataFrame:
    """Add ``id`` and ``image_urls`` (one per photo), preferring the info card's photo count."""
    photo_count = F.coalesce(
        J.as_integer("_info", "$.media.photo_count"), J.as_integer("card", "$.pics")
    )
    parsed = J.with_json(cards, "_info", INFO, levels=2)
    with_counts = parsed.withColumns({"id": card_id(), "_photos": photo_count})

    product_id = F.col("id")
    url_params = {
        "id": product_id,
        "vol": ids.volume(product_id),
        "part": ids.part(product_id),
    }
    urls = F.transform(
        F.sequence(F.lit(1), "_photos"),
        lambda k: fill_template(template, k=k, **url_params),
    )
    image_urls = F.when(F.col("_photos") > 0, urls).otherwise(F.array())
    return with_counts.withColumn("image_urls", image_urls).drop("_info", "_photos")
