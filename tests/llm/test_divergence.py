import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cardmill.llm import divergence
from cardmill.plans import joins
from tests.llm.support import COLLIDING_COLUMNS, EDGE_CASE_TEXTS, words
from tests.support import make_df, collect_sorted_rows


def documents(spark, rows):
    docs = make_df(spark, "lang string, source string, text string", rows).repartition(
        3
    )
    colliding_columns = [
        *COLLIDING_COLUMNS,
        "term",
        "count",
        "documents",
        "first",
        "number",
        "mass",
    ]
    return docs.selectExpr("*", *[f"NULL AS `{name}`" for name in colliding_columns])


def count_retained_terms(rows):
    """Yield each language with its retained terms and per-source term counts."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        lowercased = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercased)
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, source_counts in counts.items():
        yield lang, [
            term for term, count in doc_freqs[lang].items() if count >= 3
        ], source_counts


def brute_force(rows, top):
    pairs, distinctive_terms = [], []
    for lang, vocabulary, source_counts in count_retained_terms(rows):

        def compute_shares(counts):
            total = sum(counts[term] + 1 for term in vocabulary)
            return {
                term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary
            }

        def rank_by_score(source, values):
            ordered = sorted(
                values.items(), key=lambda item: (-item[1], item[0].encode())
            )
            return [(lang, source, *item, rank) for rank, item in enumerate(ordered, 1)]

        overall = compute_shares(sum(source_counts.values(), Counter()))
        source_shares = {
            source: compute_shares(counts) for source, counts in source_counts.items()
        }
        for source, p in source_shares.items():
            other_shares = {
                other: q for other, q in source_shares.items() if other != source
            }
            pairs += rank_by_score(
                source,
                {
                    o: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                    for o, q in other_shares.items()
                },
            )
            overrepresented = [
                t for t in vocabulary if source_counts[source][t] and p[t] > overall[t]
            ]
            scores = {
                t: (p[t] - overall[t]) ** 2 // overall[t] for t in overrepresented
            }
            distinctive_terms += rank_by_score(source, scores)[:top]
    return sorted(pairs), sorted(distinctive_terms)


def generate_mixed_rows():
    rng = random.Random(2)
    vocabulary = [*words(300, "terms"), "Émile", "ÉMILE", "～", "😀"]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]

    def sample_text():
        return ", ".join(rng.choices(vocabulary, weights, k=rng.randrange(400))).title()

    sources = ["hot"] * 5 + ["a", "B", "é", "～", "😀", "", None]
    return [
        *[
            (rng.choice(["en", "", None]), rng.choice(sources), sample_text())
            for _ in range(150)
        ],
        *[("odd", source, text) for text in EDGE_CASE_TEXTS for source in "xyy"],
        ("en", "long", " ".join(rng.choices(vocabulary, k=200_000))),
        ("en", "without terms", "12 + 34"),
        *[("tied", source, "one two two") for source in "cab"],
        *[("no terms", source, source) for source in "pq"],
        *[("alone", "s", "same row")] * 3,
    ]


@pytest.mark.parametrize("at_scale", [False, True])
def test_divergences_and_distinctive_terms_match_brute_force(
    spark, monkeypatch, at_scale
):
    if at_scale:
        monkeypatch.setattr(divergence, "PANEL_SOURCES", 3)
        monkeypatch.setattr(divergence, "TILE_TERMS", 50)
        monkeypatch.setattr(divergence, "_PRODUCT_COLUMNS", 16)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rows = generate_mixed_rows()
    terms = divergence.count_terms(documents(spark, rows))
    expected_pairs, expected_terms = brute_force(rows, top=25)
    assert collect_sorted_rows(divergence.source_divergences(terms)) == expected_pairs
    assert (
        collect_sorted_rows(divergence.distinctive_terms(terms, top=25))
        == expected_terms
    )
    assert ("no terms", "p", "q", 0, 1) in expected_pairs and (
        "tied",
        "c",
        "b",
        0,
        2,
    ) in expected_pairs


def test_contingency_tables_count_each_retained_term_once_per_source_pair(
    spark, monkeypatch
):
    monkeypatch.setattr(divergence, "PANEL_SOURCES", 4)
    rows = generate_mixed_rows()
    expected = Counter(
        (lang, i, j, source_counts[left][term], source_counts[right][term])
        for lang, vocabulary, source_counts in count_retained_terms(rows)
        for (i, left), (j, right) in combinations(enumerate(sorted(source_counts)), 2)
        for term in vocabulary
    )
    cells = divergence.contingency_tables(
        divergence.count_terms(documents(spark, rows))
    )
    assert {
        row[:-1]: row[-1] for row in collect_sorted_rows(cells) if row[-1]
    } == expected


def test_shares_are_exact_when_intermediate_product_exceeds_int64(spark):
    rows = [
        (0, 1),
        (9_223_372_035, 10**13 + 7),
        (9_223_372_036, 10**13 + 7),
        (10**15, 3 * 10**15),
    ]
    shares = make_df(spark, "n long, mass long", rows).select(
        "*", divergence._share("n", "mass")
    )
    assert collect_sorted_rows(shares) == [
        (n, total, 1 + 10**9 * (n + 1) // total) for n, total in rows
    ]


def test_empty_input_produces_empty_reports(spark):
    terms = divergence.count_terms(documents(spark, []))
    assert collect_sorted_rows(divergence.source_divergences(terms)) == []
    assert collect_sorted_rows(divergence.distinctive_terms(terms)) == []
