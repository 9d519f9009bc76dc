import hashlib
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from cardmill.llm import exact
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_text
from tests.support import collect_sorted_rows


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for index, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), index == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("table_bytes", [exact.TABLE_BYTES, 1_500])
def test_duplicate_groups_match_brute_force_regardless_of_spilling(spark, table_bytes):
    long_text = generate_text(200_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "a\n\t b",
        " a b",
        "a b ",
        "A b",
        "a b",
        long_text,
        long_text,
    ]
    texts += [generate_text(20, i % 90) for i in range(150)] + ["hot text"] * 100
    rows = [
        *enumerate(texts, -5),
        (None, "a b"),
        (None, "no id"),
        (900, "twice"),
        (900, "twice"),
    ]
    actual = exact.find_exact_duplicates(
        make_corpus(spark, rows), table_bytes=table_bytes
    )
    assert sorted(collect_sorted_rows(actual), key=repr) == sorted(
        brute_force(rows), key=repr
    )


def test_empty_input_produces_no_groups(spark):
    assert (
        collect_sorted_rows(exact.find_exact_duplicates(make_corpus(spark, []))) == []
    )


def test_hash_table_resolves_collisions_and_finds_existing_entries_when_full():
    table = exact.TextHashTable(600)
    first, second, third = (table.entry(7, text) for text in (b"a", b"b", b"c"))
    assert len({first.slot, second.slot, third.slot}) == 3
    assert table.entry(7, b"d") is None and table.entry(7, b"b") is second


def test_hot_key_duplicates_are_combined_before_shuffle():
    duplicates = {
        "hash": [1] * 500,
        "text": [b"hot"] * 500,
        "ids": [[n] for n in range(500, 0, -1)],
    }
    merged = pa.Table.from_batches(
        exact._combine_duplicates([pa.record_batch(duplicates)], exact.TABLE_BYTES)
    )
    assert merged["ids"].to_pylist() == [list(range(1, 501))]
