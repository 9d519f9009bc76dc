import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cardmill.llm import near_duplicates
from cardmill.llm.darts import WeightedSets, compute_signatures
from cardmill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from cardmill.plans import joins
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_words,
    generate_text,
    connected_components,
)
from tests.support import collect_sorted_rows


def brute_force(rows):
    def count_shingles(text):
        words = text.lower().split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    shingles = {doc_id: count_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 9 * (shingles[a] & shingles[b]).total()
        >= 4 * (shingles[a].total() + shingles[b].total())
    ]
    return connected_components(shingles, edges)


@pytest.mark.parametrize("at_scale", [False, True])
def test_groups_match_brute_force(spark, monkeypatch, at_scale):
    if at_scale:
        monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 700)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)
    texts = [
        f"{generate_text(90, 'shared passage')} {generate_text(rng.randrange(5, 30), n)}"
        for n in range(40)
    ]
    for group_id in range(4):
        members = [generate_text(120, ("family", group_id))]
        for i in range(35):
            members.append(
                replace_words(rng.choice(members), rng.randrange(5), (group_id, i))
            )
        texts += members
    rng.shuffle(texts)
    rows = list(enumerate([*texts, "la " * 100, "la " * 90, "la " * 50]))

    components = brute_force(rows)
    group_sizes = Counter(components.values())
    assert 20 < len(group_sizes) < 120
    groups_df = near_duplicate_groups(make_corpus(spark, rows)).drop("key")
    assert collect_sorted_rows(groups_df) == [
        (doc_id, root, group_sizes[root], doc_id == root)
        for doc_id, root in components.items()
    ]


def test_keeps_one_row_per_group_for_edge_case_rows(spark):
    long_text = generate_text(150_000, "long")
    text = generate_text(40, 0)
    unique_rows = [
        (None, "no id"),
        (1, long_text),
        (3, text),
        (5, "other text"),
        (5, "twice"),
        (7, "a b"),
    ]
    duplicate_rows = [
        (2, replace_words(long_text, 100, 0)),
        (4, text.upper()),
        (None, text),
        (5, "twice"),
        (8, " A\tb"),
    ]
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS, 100))
    docs_df = make_corpus(spark, unique_rows + duplicate_rows + edge_case_rows)
    groups_df = near_duplicate_groups(docs_df)
    assert groups_df.count() == docs_df.count()
    assert collect_sorted_rows(
        groups_df.filter("class_id = 100"), "doc_id", "group_size"
    ) == [(doc_id, 4) for doc_id, _ in edge_case_rows[:4]]
    deduplicated_df = drop_near_duplicates(docs_df, groups_df)
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id", "text")
        == unique_rows + edge_case_rows[:1] + edge_case_rows[4:]
    )
    assert collect_sorted_rows(deduplicated_df.drop("doc_id", "text").distinct()) == [
        tuple(COLLIDING_COLUMNS)
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_corpus(spark, [])
    assert (
        collect_sorted_rows(
            drop_near_duplicates(docs_df, near_duplicate_groups(docs_df))
        )
        == []
    )


@pytest.mark.parametrize(
    "size, scale", [(1, 1), (3, 0.01), (50, 1), (50, 900), (30_000, 3)]
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(size, scale):
    weights_a, weights_b = (
        np.random.default_rng(size).uniform(0.1, 1, (2, size)) * scale
    )
    elements = np.tile(np.arange(size, dtype=np.uint64), 2)
    sets = WeightedSets(
        elements, np.concatenate([weights_a, weights_b]), np.arange(3) * size
    )
    signatures = compute_signatures(sets, 2_000)
    exact_jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        exact_jaccard, abs=0.04
    )
    assert (compute_signatures(sets[1:2], 2_000)[0] == signatures[1]).all()
