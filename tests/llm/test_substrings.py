import random
import re
from itertools import groupby

import pyarrow as pa
import pytest

from cardmill.llm.batches import Words
from cardmill.llm.substrings import Anchors, remove_repeated_passages
from cardmill.plans import joins
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, replace_words, generate_text
from tests.support import collect_sorted_rows


def brute_force(rows, window):
    tokenized_docs = [
        (doc_id, re.findall(r"[^ \t-\r]+", text or "")) for doc_id, text in rows
    ]

    def sliding_windows(doc_id, words):
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        return [(start, " ".join(words[start : start + window])) for start in starts]

    min_doc_ids = {}
    for doc_id, words in tokenized_docs:
        for _, passage in sliding_windows(doc_id, words):
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    for doc_id, words in tokenized_docs:
        removed_mask = [False] * len(words)
        for start, passage in sliding_windows(doc_id, words):
            if min_doc_ids[passage] < doc_id:
                removed_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start_word": run[0], "end_word": run[-1] + 1} for run in runs]
        cleaned_text = " ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        yield doc_id, len(words), sum(removed_mask), spans, cleaned_text


def assert_matches_brute_force(spark, rows, window=50, **options):
    actual = collect_sorted_rows(
        remove_repeated_passages(make_corpus(spark, rows), min_words=window, **options)
    )
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window), key=repr)
    return {doc_id: n_removed for doc_id, _, n_removed, *_ in actual}


def test_handles_threshold_length_passages_and_edge_case_rows(spark):
    threshold_text = generate_text(50, 1)
    short_text = generate_text(49, 2)
    base_text = generate_text(300, 3)
    long_text = generate_text(60_000, 4)
    variant = replace_words(base_text, 3, 5)
    rows = [
        (
            1,
            f"{generate_text(30, 6)} {threshold_text} {generate_text(9, 7)} {short_text}",
        ),
        (2, f"{short_text} x\t{threshold_text.replace(' ', '\r\n ')}"),
        (3, threshold_text.upper()),
        (4, f"{base_text} {base_text}"),
        (5, variant),
        (6, variant),
        (7, long_text),
        (8, f"start {long_text} end"),
        (9, "la " * 200),
        (10, f"{generate_text(20, 8)} {'la ' * 60}{generate_text(20, 9)}"),
        (11, generate_text(60, 10)),
        (11, generate_text(60, 10)),
        (11, f"other {threshold_text}"),
        (None, threshold_text),
        (None, generate_text(60, 11)),
        (12, generate_text(60, 11)),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    removed_counts = assert_matches_brute_force(spark, rows)
    assert [removed_counts[n] for n in (1, 2, 3, 4, 6, 8, 10, 12)] == [
        0,
        50,
        0,
        0,
        300,
        60_000,
        60,
        0,
    ]


@pytest.mark.parametrize("window, anchor_words", [(9, 3), (12, 1), (7, 7)])
def test_two_word_vocabulary_where_every_anchor_is_a_hot_key(
    spark, monkeypatch, window, anchor_words
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(120)]
    assert any(
        assert_matches_brute_force(
            spark, rows, window, anchor_words=anchor_words
        ).values()
    )


def test_empty_input_returns_no_rows(spark):
    assert assert_matches_brute_force(spark, []) == {}


def test_anchor_density_is_about_five_percent():
    anchors = Anchors.of(
        Words.of(pa.array([generate_text(20_000, 0)])), window=50, width=13
    )
    assert 900 < len(anchors.hashes) < 1_150
