import random
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from cardmill.llm import contamination, simhash
from cardmill.llm.contamination import find_benchmark_matches, decontaminate
from cardmill.plans import joins
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_words,
    generate_text,
)
from tests.support import collect_column, make_df, collect_sorted_rows


def make_items_df(spark, rows):
    return make_df(spark, "item_id long, text string", rows).withColumn(
        "size", F.lit("extra")
    )


def brute_force(rows, items):
    """Yield each document-item pair whose best similarity over all windows is at least 0.8."""

    def get_shingles(text, width):
        words = regex.findall(r"[\p{L}\p{N}\p{M}]+", text.lower())
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    for doc_id, text in rows:
        for item_id, item in items:
            width = min(5, len(get_shingles(item, 1)))
            item_counts, doc_shingles = Counter(
                get_shingles(item, width)
            ), get_shingles(text, width)
            size = item_counts.total()
            if not item_counts.keys().isdisjoint(doc_shingles):
                starts = range(max(len(doc_shingles) - size, 0) + 1)
                similarity = (
                    max(
                        (Counter(doc_shingles[i : i + size]) & item_counts).total()
                        for i in starts
                    )
                    / size
                )
                if similarity >= 0.8:
                    yield doc_id, item_id, similarity


@pytest.mark.parametrize("at_scale", [False, True])
def test_benchmark_matches_equal_brute_force(spark, monkeypatch, at_scale):
    if at_scale:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(contamination, "UNSCREENED_SHINGLES", 0)
    rng = random.Random(0)
    template = "which of the following is true about"
    items = [
        (n, f"{template} {generate_text(rng.randrange(10, 60), ('item', n))}")
        for n in range(15)
    ]
    items += [
        (15, "la di da " * 8),
        (16, "three short words"),
        (17, items[0][1].upper()),
    ]
    rows = [(-1, "la di da " * 30), (-2, "la di da " * 5), (-3, "Three, short words!")]
    for doc_id in range(120):
        injected = replace_words(rng.choice(items)[1], rng.randrange(3), doc_id).split()
        injected = " ".join(injected[rng.randrange(4) :])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id % 30, doc_id)} {injected} {generate_text(doc_id % 4, -doc_id)}",
            )
        )

    expected = sorted(brute_force(rows, items))
    assert 30 < len(expected) < 110
    matches = find_benchmark_matches(
        make_corpus(spark, rows), make_items_df(spark, items)
    )
    assert collect_sorted_rows(matches, "doc_id", "item_id", "similarity") == expected


def test_repeated_shingle_does_not_dominate_matching(spark):
    items = [(n, generate_text(90, ("item", n)) + " 0" * 20) for n in range(100)]
    rows = [
        (
            n,
            f"{generate_text(30, n)} {generate_text(90, ('item', n))} {generate_text(30, -n)}",
        )
        for n in range(100)
    ]
    for n in range(100, 200):
        items.append((n, generate_text(20, ("item", n)) + f" {n}" * 90))
        rows.append((n, generate_text(30, n) + f" {n}" * (90 + n % 2 * 200)))
    expected = sorted(brute_force(rows, items))
    assert len(expected) == 200
    matches = find_benchmark_matches(
        make_corpus(spark, rows), make_items_df(spark, items)
    )
    assert collect_sorted_rows(matches, "doc_id", "item_id", "similarity") == expected


def test_intermediate_row_count_is_linear_in_match_length(spark, monkeypatch):
    captured = []
    original_steps = contamination._steps
    monkeypatch.setattr(
        contamination,
        "_steps",
        lambda *args: captured.append(original_steps(*args)) or captured[0],
    )
    items = [(size, generate_text(size, size)) for size in (1_000, 2_000, 20_000)]
    rows = [(size, f"{generate_text(50, 'before')} {item}") for size, item in items]
    matches = find_benchmark_matches(
        make_corpus(spark, rows), make_items_df(spark, items)
    )
    assert collect_sorted_rows(matches) == [
        (size, size, 1.0, 50, 50 + size) for size, _ in items
    ]
    counts = collect_sorted_rows(captured[0].groupBy("strip.doc_id").count())
    assert all(count <= 2 * size for size, count in counts)


def test_match_spans_and_edge_case_rows(spark):
    item = generate_text(30, "item")
    items = make_items_df(
        spark,
        [(1, item), (1, item), (None, generate_text(20, 0)), (2, None), (3, "?!")],
    )
    contaminated_rows = [
        (
            1,
            f"{generate_text(100_000, 1)}\n{item.title().replace(' ', ', ')}. {generate_text(9, 2)}",
        ),
        (2, f"{item} {item}"),
        (2, f"{item} {item}"),
        (3, generate_text(20, 0)),
        (None, item),
    ]
    docs = make_corpus(
        spark, [*contaminated_rows, (4, item[:100]), *enumerate(EDGE_CASE_TEXTS, 100)]
    )
    assert collect_sorted_rows(find_benchmark_matches(docs, items)) == [
        (None, 1, 1.0, 0, 30),
        (1, 1, 1.0, 100_000, 100_030),
        (2, 1, 1.0, 0, 30),
        (3, None, 1.0, 0, 20),
    ]
    clean_docs = decontaminate(docs, items)
    assert collect_column(clean_docs, "doc_id") == [
        4,
        *range(100, 100 + len(EDGE_CASE_TEXTS)),
    ]
    assert collect_sorted_rows(clean_docs.drop("doc_id", "text").distinct()) == [
        tuple(COLLIDING_COLUMNS)
    ]


def test_empty_tables(spark):
    docs = make_corpus(spark, [(1, "some text")])
    items = make_items_df(spark, [(1, "some text")])
    assert decontaminate(docs, make_items_df(spark, [])).count() == 1
    assert decontaminate(make_corpus(spark, []), items).count() == 0


def test_index_covers_all_fingerprints_within_hamming_radius(spark):
    rng = random.Random(0)
    blocks = simhash.split_bit_blocks(17 // 2 + 1)
    flips = [
        [range(bit, bit + 1) for bit in rng.sample(range(64), 17)] for _ in range(500)
    ]
    flips += [
        [block[: 1 if block is one_flip_block else 2] for block in blocks]
        for one_flip_block in blocks
    ]
    pairs = make_df(
        spark, "item long, near long", [(5, 5 ^ simhash.mask(*bits)) for bits in flips]
    )
    probes = simhash.block_keys("near", [*map(simhash.mask, blocks)])
    assert pairs.filter(
        ~F.arrays_overlap(simhash.keys_within_one_bit("item", blocks), probes)
    ).isEmpty()
