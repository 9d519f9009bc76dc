import math
import random
from collections import Counter

import pytest

from cardmill.jobs.publish import publish_index_docs, publish_normalized_products
from cardmill.operators.search import keyword_search, build_term_postings
from cardmill.plans import joins
from cardmill.schemas import INDEX_DOC, NORMALIZED_PRODUCT
from tests.support import make_df, product, collect_sorted_rows


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


def exhaustive_search(docs, query):
    mean_length = sum(map(len, docs)) / len(docs)
    scores = Counter()
    for term in set(query):
        matches = [(doc_id, doc) for doc_id, doc in enumerate(docs) if term in doc]
        idf = math.log(1 + (len(docs) - len(matches) + 0.5) / (len(matches) + 0.5))
        for doc_id, doc in matches:
            term_freq = doc.count(term)
            length_norm = 1.2 * (0.25 + 0.75 * len(doc) / mean_length)
            scores[doc_id] += idf * term_freq * 2.2 / (term_freq + length_norm)
    return sorted(scores.items(), key=lambda item: (-round(item[1], 6), item[0]))[:10]


@pytest.mark.usefixtures("either_join")
def test_pruned_search_matches_exhaustive_bm25(spark):
    rng = random.Random(9)
    words, weights = zip(*[(f"w{rank}", rank**-1.3) for rank in range(1, 120)])
    docs = [
        rng.choices(words[:100], weights[:100], k=rng.randint(0, 9)) for _ in range(600)
    ]
    queries = [rng.choices(words, weights, k=rng.randint(0, 5)) for _ in range(200)]

    products = [
        product(doc_id, name="", description=" ".join(doc))
        for doc_id, doc in enumerate(docs)
    ]
    queries_df = make_df(
        spark, "query_id int, text string", enumerate(map(" ".join, queries))
    )
    actual = collect_sorted_rows(
        keyword_search(make_df(spark, "products", products), queries_df)
    )

    assert actual == [
        (query_id, rank, doc_id, pytest.approx(score))
        for query_id, query in enumerate(queries)
        for rank, (doc_id, score) in enumerate(exhaustive_search(docs, query), start=1)
    ]


@pytest.mark.usefixtures("either_join")
def test_postings_do_not_truncate_long_text(spark):
    products = [
        product(1, name="Pot", description="lid pot " * 50_000 + "end"),
        product(2, name="<b>", description="POT"),
        product(3, name="", description="..."),
    ]
    assert collect_sorted_rows(
        build_term_postings(make_df(spark, "products", products))
    ) == [
        ("end", 1, 1, 100_001, 1),
        ("lid", 1, 50_000, 1, 1),
        ("pot", 1, 50_001, 0, 2),
        ("pot", 2, 1, 0, 2),
    ]


def test_published_tables_match_declared_schemas(spark, tmp_path, caplog):
    caplog.set_level("INFO", "cardmill")
    rows = [
        product(1, name=" <b>Pot</b>", price=250, category_id=5),
        product(2, name="<br>"),
    ]
    products_df = make_df(spark, "products", rows)
    categories_df = make_df(
        spark, "categories", [(2, 5, "Later", None), (1, 5, "Pots", None)]
    )

    normalized_df = publish_normalized_products(
        products_df, categories_df, tmp_path / "normalized", 100
    )
    documents_df = publish_index_docs(
        products_df, categories_df, tmp_path / "documents"
    )

    assert (normalized_df.schema, documents_df.schema) == (
        NORMALIZED_PRODUCT,
        INDEX_DOC,
    )
    assert collect_sorted_rows(normalized_df, "title", "category", "price") == [
        ("Pot", "Pots", 2.5)
    ]
    assert collect_sorted_rows(documents_df, "id", "category", "embedding") == [
        (1, "Pots", None),
        (2, None, None),
    ]
    assert "1 had no title or description" in caplog.text
