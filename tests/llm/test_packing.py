import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardmill.errors import ConfigurationError
from cardmill.llm import packing
from cardmill.llm.queries import WORD_TOKENIZER
from cardmill.llm.vocabulary import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    reference_token_ids,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows


def pack(docs_df, **options):
    return packing.pack_documents(docs_df, tokenizer_path(WORD_TOKENIZER), 1, **options)


def unpack_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def summarize_packing_plan(lengths, capacity, max_slack):
    """Return a plan's largest gap, sequence count and number of pieces split across sequences."""
    sorted_lengths = np.sort(lengths)
    plan = packing.PackingPlan.of(Counter(lengths), capacity, max_slack)
    starts = plan.addresses(np.arange(len(sorted_lengths)))
    order = starts.argsort()
    starts, ends = starts[order], (starts + sorted_lengths)[order]
    gaps = starts - np.append(0, ends[:-1])
    assert (gaps >= 0).all() and not (starts[gaps > 0] % capacity).any()
    return (
        gaps.max(),
        -(-ends[-1] // capacity),
        (starts // capacity != (ends - 1) // capacity).sum(),
    )


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_matches_brute_force(length_counts, capacity):
    choices = product(
        *[
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        ]
    )
    selected = packing.solve_subset_sum(length_counts, capacity)
    assert all(count <= length_counts[length] for length, count in selected.items())
    assert sum(selected.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


def test_finds_exact_packing_where_first_fit_needs_an_extra_sequence():
    assert summarize_packing_plan([4, 4, 3, 3, 3, 3], 10, 10) == (0, 2, 0)


def test_varied_lengths_pack_tightly_with_few_splits():
    rng = random.Random(0)
    lengths = [1 + int(rng.lognormvariate(6.2, 1)) % 2048 for _ in range(20_000)]
    slack, num_sequences, num_splits = summarize_packing_plan(lengths, 2048, 20)
    assert (
        slack <= 20
        and num_sequences <= 1.001 * sum(lengths) / 2048
        and num_splits <= 20
    )


def test_poorly_fitting_pieces_are_split_unless_slack_is_unlimited():
    assert summarize_packing_plan([1100] * 1000, 2048, 20)[:2] == (0, 538)
    assert summarize_packing_plan([1100] * 1000, 2048, 2048) == (948, 1000, 0)


def test_plan_size_does_not_grow_with_corpus_size():
    rng = random.Random(1)
    length_counts = {length: rng.randrange(10**10) for length in range(1, 513)}
    assert len(packing.PackingPlan.of(length_counts, 512, 5).length) < 8 * 512


def test_packs_each_token_of_edge_case_rows_once_regardless_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[
            (None, generate_text(9, "no id")),
            (50, "same id"),
            (50, generate_text(70, "other text")),
        ],
        *[(60, generate_text(21, "repeated"))] * 30,
        *[(i, generate_text(i - 99, i)) for i in range(100, 160)],
        (200, generate_text(20_000, "long")),
    ]
    docs_df = make_corpus(spark, rows)
    pieces = collect_sorted_rows(pack(docs_df, capacity=64, max_slack=0.02))
    assert pieces == collect_sorted_rows(
        pack(docs_df.coalesce(1), capacity=64, max_slack=0.02)
    )

    expected = Counter()
    actual = Counter()
    sequences = defaultdict(list)
    for doc_id, text in rows:
        ids = [*reference_token_ids(WORD_TOKENIZER, text), 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    for doc_id, start, length, ids, doc_tokens, sequence_id, offset in pieces:
        assert len(unpack_ids(ids)) == length > 0
        actual.update(
            (doc_id, doc_tokens, *indexed_token)
            for indexed_token in enumerate(unpack_ids(ids), start)
        )
        sequences[sequence_id].append((offset, length))
    assert actual == expected

    for i in range(len(sequences)):
        offsets, lengths = zip(*sorted(sequences[i]))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) in (63, 64) or i == len(sequences) - 1


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def make_piece(sequence_id, offset, doc_id, ids):
        return sequence_id, offset, doc_id, len(ids), np.array(ids, "<u4").tobytes()

    schema = "sequence_id long, offset long, doc_id long, length long, ids binary"
    rows = [
        make_piece(0, 2, 7, [0xFFC3]),
        make_piece(0, 0, None, [200, 1]),
        make_piece(1, 0, 8, [5, 6, 7, 1]),
    ]
    actual = collect_sorted_rows(
        packing.padded_sequences(make_df(spark, schema, rows), 0xC0FF, capacity=6)
    )
    assert [(*row[:-1], unpack_ids(row[-1])) for row in actual] == [
        (0, 3, 3, [None, 7], [0, 2], [200, 1, 0xFFC3, *[0xC0FF] * 3]),
        (1, 4, 0, [8], [0], [5, 6, 7, 1]),
    ]


def test_empty_input_returns_no_pieces_and_zero_capacity_raises(spark):
    assert collect_sorted_rows(pack(make_corpus(spark, []))) == []
    with pytest.raises(ConfigurationError):
        pack(make_corpus(spark, []), capacity=0)
