"""Small tables of random edge-case values, with low key cardinality to force duplicates and ties.

All data, including the malformed JSON, is synthetic.
"""

import json
import random
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from cardmill.schemas import CARD, CONTENT, INFO, SOURCES, TABLES
from tests.support import arrow_table, at

BLANKS = ["", " ", "\N{NO-BREAK SPACE}\N{LINE SEPARATOR}"]
NAMES = [
    "Pot",
    "POT ",
    "ab",
    " \N{GRINNING FACE} ",
    "<b></b>",
    "Чайник 2л",
    "чайник-2Л",
    "a<b c",
]
TEXTS = [
    "123456789",
    " " * 10,
    "<p>Red pot</p>\r\n<p>red lid</p>",
    "<br><br><br>",
    'Чайник "Pot" {1}\\ &amp; e\N{COMBINING ACUTE ACCENT}',
    "pot " * 40,
]
IDS = [7] * 10 + [
    1,
    2,
    10,
    14_399_999,
    14_400_000,
    32_000_001,
    32_000_002,
    700_000_000,
    2**40,
]
IDS += range(50_000_000, 53_000_000, 250_000)
PRICES = [100, 100, 100, 101, 250, 1, 5_000, 10**12, -5, 0]
CATEGORIES = [1] * 4 + [2, 3, 4, 5, 0, -1, None]
MIXED_TYPE_NUMBERS = [
    0,
    7,
    900,
    -3,
    9.5,
    "12",
    " 12 ",
    "10.5",
    "0",
    "",
    "bad",
    None,
    [],
    {},
]


class RowGenerator:
    """Generate random rows. Each table has a method that takes the value of its first column."""

    def __init__(self, seed: int):
        self.chance = random.Random(seed)
        self.pick = self.chance.choice

    def some(self, **choices: list) -> dict:
        names = self.chance.sample(list(choices), len(choices))
        return {
            name: self.pick(choices[name])
            for name in names
            if self.chance.random() < 0.85
        }

    def text_of(self, value: Any) -> str:
        text = json.dumps(value, ensure_ascii=self.pick([False, False, True]))
        corrupted = [
            text[: len(text) // 2],
            f"{text}}}",
            f"[{text}]",
            "null",
            "{}",
            "5",
            *BLANKS,
        ]
        return self.pick(
            [text] * 5 + [f"\N{NO-BREAK SPACE}{text}\t", self.pick(corrupted)]
        )

    def nested(self, depth: int) -> Any:
        if depth == 0:
            return self.pick([*TEXTS, *BLANKS, None, 5, True])
        if self.chance.random() < 0.3:
            return [self.nested(depth - 1) for _ in range(self.chance.randint(0, 2))]
        names = [
            "description",
            "text",
            "descriptionText",
            "Text",
            "data",
            "cards",
            "list",
            "z",
        ]
        sampled_names = self.chance.sample(names, self.chance.randint(0, 3))
        return {
            name: self.nested(self.chance.randrange(depth)) for name in sampled_names
        }

    def payload(self, source: str) -> Any:
        if source == INFO:
            media = [self.some(photo_count=[0, 2, "1", "x", -1]), None]
            return self.some(
                description=[self.nested(1), *TEXTS[:2]],
                a=[self.nested(4)],
                media=media,
            )
        if source == CONTENT:
            data = self.some(
                **{
                    name: [[self.nested(2)], self.nested(1)]
                    for name in ("list", "cards")
                }
            )
            return self.pick([self.nested(4), self.some(text=TEXTS, data=[data])])
        price = self.some(
            basic=MIXED_TYPE_NUMBERS,
            product=MIXED_TYPE_NUMBERS,
            total=MIXED_TYPE_NUMBERS,
        )
        size = self.some(
            name=[*BLANKS, "M", 42], origName=[" L", None], price=[price, price, 5]
        )
        card = self.some(
            id=[*IDS, 0, "7", None],
            name=[*NAMES, 123, *BLANKS],
            brand=[*NAMES, None],
            sizes=[[size, 5, {"price": {"basic": 70}}], [size], size],
            colors=[[size, None], "red"],
            pics=[0, 1, "2", None],
            **dict.fromkeys(
                ["priceU", "salePriceU", "reviewRating", "rating", "root"],
                MIXED_TYPE_NUMBERS,
            ),
        )
        return {
            "data": {
                "products": self.pick(
                    [[card]] * 4 + [[None, card], [{}, card], [], card]
                )
            }
        }

    def fields(self) -> dict:
        return self.some(
            brand=[*NAMES, "", "--"],
            supplier=["A", "A", "a", "", *NAMES],
            sale_price=PRICES,
            rating=[0.0, 1.0, 4.5, 5.0, 47.0],
            feedbacks=[0, 3, 3, 10, -1],
            category_id=CATEGORIES,
            category_parent_id=[*CATEGORIES, 77],
            root=[0, -1, *range(1, 30)],
            kind_id=[0, 1],
        ) | {
            "name": self.pick(NAMES),
            "description": self.pick(TEXTS),
            "price": self.pick(PRICES),
        }

    def delivery(self) -> dict:
        return {
            "fetched_at": at(self.chance.randint(-15, 15)),
            "status": self.pick([200] * 6 + [299, 302, 404, 429, 500, None]),
            "content_type": self.pick(
                ["application/json"] * 4 + ["TEXT/JSON", "text/html", None]
            ),
        }

    def id_lines(self, key: int) -> dict:
        templates = ["{}"] * 5 + [
            " 0{}\t",
            "+{}",
            "-{}",
            "item/{}?size=3",
            "{}.5",
            "{}" + "0" * 19,
        ]
        template = self.pick([*templates, "00", "item/0", "word", *BLANKS])
        return {"line": template.format(self.pick([*IDS, 3]))}

    def responses(self, key: int) -> dict:
        source = self.pick(SOURCES)
        return self.delivery() | {
            "nm_id": self.pick([*IDS, 0, -7]),
            "source": source,
            "attempt": self.pick([1, 1, 1, 2, 2, 3, 4]),
            "host": self.pick([1, 2, 3, None]) if source == INFO else None,
            "elapsed_ms": self.pick([None, 5, 5, self.chance.randint(0, 999)]),
            "body": self.pick([self.text_of(self.payload(source))] * 9 + [None]),
            "error": self.pick([None] * 8 + ["timeout", ""]),
        }

    def payloads(self, key: int) -> dict:
        texts = {source: [self.text_of(self.payload(source))] for source in SOURCES}
        return {"nm_id": self.pick([*IDS, -7]), **self.some(**texts)}

    def feed_lines(self, key: int) -> dict:
        sources = self.some(
            **{source: [self.payload(source)] for source in (CARD, INFO, CONTENT)}
        )
        ids = [*IDS, *range(100, 130), "7", 0, -7, "x"]
        overrides = self.pick(
            [{}] * 4 + [{"price": "100"}, {"price": None}, {"description": 1234567890}]
        )
        record = (
            self.fields() | self.some(id=ids, sources=[sources], shard=[3]) | overrides
        )
        return {"run_id": self.pick([2, 10, 2**35]), "line": self.text_of(record)}

    def product_records(self, key: int) -> dict:
        metadata = {
            "crawl_id": self.pick([1, 2, 5]),
            "fetched_at": at(self.chance.randint(0, 5)),
        }
        product_id = self.pick([*IDS, *range(100, 110), 0, -7, None])
        return metadata | {"id": product_id} | self.pick([self.fields()] * 9 + [{}])

    def products(self, key: int) -> dict:
        return self.fields() | {"shard": self.chance.randrange(10)}

    def product_vectors(self, key: int) -> dict:
        vector = [self.chance.gauss(0, 3) for _ in range(32)]
        return {
            "embedding": self.pick(
                [vector] * 12 + [None, vector[1:], [0] * 32, [None] * 32]
            )
        }

    def loaded_ids(self, key: int) -> dict:
        formatted_id = self.pick(["{}", "0{}", "{}.0", " {}"]).format(self.pick(IDS))
        return {"id": self.pick([formatted_id] * 9 + [None])}

    def catalog_responses(self, key: int) -> dict:
        entries = [
            {"id": self.pick([*IDS, *MIXED_TYPE_NUMBERS, "007"])}
            for _ in range(self.pick([0, 4]))
        ]
        return self.delivery() | {
            "cat_id": self.pick([1, 1, 2, 3, 9]),
            "page": self.chance.randint(1, 6),
            "region_rank": self.pick([0, 0, 1]),
            "body": self.text_of({"data": {"products": [*entries, 5]}}),
        }

    def categories(self, key: int) -> dict:
        return self.some(id=[*CATEGORIES, 6], name=[*NAMES, ""], shard=["pots", "a b"])

    def extended_feed_lines(self, key: int) -> dict:
        row = self.feed_lines(key)
        rng = random.Random(key)
        names = rng.sample(
            ["color", "Color", "ID", "_turn", "overflow", "a.b `c`", "вес"], 3
        )
        values = [
            None,
            True,
            7,
            2**53 + 1,
            0.5,
            "",
            "7",
            'é"',
            [],
            [1, None],
            {},
            {"a": [1]},
        ]
        extra_json = json.dumps({name: rng.choice(values) for name in names})
        return row | {"line": row["line"].replace('{"', f'{extra_json[:-1]}, "', 1)}

    def category_files(self, key: int) -> dict:
        entries = [
            self.pick([self.categories(0), "x", {"id": 1.5}])
            for _ in range(self.pick([0, 5]))
        ]
        return {"file_name": f"{key}.json", **self.some(body=[self.text_of(entries)])}

    def category_selectors(self, key: int) -> dict:
        return self.some(
            cat_id=[None, None, None, 1, 2, 99], name=[*NAMES, "pot", "red lid", ""]
        )


ROW_COUNTS = dict.fromkeys(TABLES, 150) | {
    "responses": 300,
    "loaded_ids": 25,
    "categories": 20,
    "category_files": 30,
    "category_selectors": 30,
}
TABLES_WITH_DUPLICATES = ("responses", "product_records", "catalog_responses")


def write_edge_case_tables(folder: Path, seed: int = 0) -> Path:
    generator = RowGenerator(seed)
    for name, schema in TABLES.items():
        keys = [*dict.fromkeys([*IDS, *range(-3, 300)])][: ROW_COUNTS[name]]
        rows = [{schema.names[0]: key} | getattr(generator, name)(key) for key in keys]
        if name in TABLES_WITH_DUPLICATES:
            rows += rows[::5]
        generator.chance.shuffle(rows)
        pq.write_table(arrow_table(schema, rows), folder / f"{name}.parquet")
    return folder


def write_empty_tables(folder: Path) -> Path:
    for name, schema in TABLES.items():
        pq.write_table(arrow_table(schema, []), folder / f"{name}.parquet")
    return folder
