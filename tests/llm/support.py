"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from cardmill.llm.vocabulary import tokenizer_path
from tests.support import make_df

TOKENIZERS = (BYTE_TOKENIZER, WORD_TOKENIZER)

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "key row rest words lines line_numbers fingerprint digest place variant ids hash kind size "
    "slot label node bucket weight start starts shingle item_id similarity score quality "
    "statistics y n_words n_tokens notices kept class_id a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "  two  spaces \n\n and\ttabs  ",
    "it's they'RE we'll'd 'r 've' ''s x's're 'l 'v'll !'s 's",
    "no break em line\u0085next\x1c\x1f​zero 　 ᠎ wide",
    "é ́a İstanbul ΟΔΟΣ straße ﬁn 각",
    "Привет 世界 \U0001f600\U0001f468‍\U0001f469 \U0010ffff",
    "12345 3.14 ²½ ٣٤ a1b2",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext <|<|endoftext|>|>",
    "nul\x00byte \x00 \x7f � ﻿ </w>",
    "a" * 3001,
    "ab" * 2000 + " " * 700 + "=" * 1500 + "\n" * 300 + "0" * 901,
]


def words(count: int, seed: Hashable) -> list[str]:
    """Generate a deterministic sequence of pronounceable words that differs for each seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3))
        for _ in range(count)
    ]


def generate_text(count: int, seed: Hashable) -> str:
    return " ".join(words(count, seed))


def replace_words(text: str, num_edits: int, seed: Hashable) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    positions = random.Random(str(seed)).sample(range(len(tokens)), num_edits)
    for position, word in zip(positions, words(num_edits, ("edit", seed))):
        tokens[position] = word
    return " ".join(tokens)


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, left in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(second):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (left != right))
            )
    return row[-1]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], add_colliding: bool = True
) -> DataFrame:
    """Build a three-partition ``(doc_id, text)`` DataFrame.

    :data:`COLLIDING_COLUMNS` are added as extra columns unless ``add_colliding`` is false.
    """
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.select(
        "*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMNS if add_colliding]
    )


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
