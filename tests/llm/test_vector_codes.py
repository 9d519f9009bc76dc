import hashlib
import logging
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from cardmill.errors import ConfigurationError, InputError
from cardmill.llm import queries, vector_codes
from cardmill.sources.buckets import Buckets
from tests.support import make_df, explain_plan, collect_sorted_rows


def make_vectors_df(spark, rows):
    embeddings = make_df(
        spark, "vec_id long, embedding array<double>, label string", rows
    )
    clashing = "vector position entry salt part codes error key length".split()
    extras = [f"'{name}' AS {name}" for name in clashing]
    return vector_codes.to_integer_vectors(
        embeddings.repartition(3).selectExpr("*", *extras)
    )


def brute_force(rows, positions, entries, rounds):
    """The codebooks, each vector's id, label, codes and error, and the moves of each round."""
    kept = sorted(
        (
            (vec_id, [math.floor(4096 * x) for x in vector], label)
            for vec_id, vector, label in rows
            if vector and all(x is not None and math.isfinite(x) for x in vector)
        ),
        key=lambda row: (row[0] is None, row[0] or 0, row[1]),
    )
    width = len(kept[0][1]) // positions
    books, found, moves = [], [], [0] * (rounds + 1)
    for position in range(positions):
        parts = [vector[position * width :][:width] for _, vector, _ in kept]
        book, before = parts[:entries], [(0, None)] * len(parts)
        for number in range(rounds + 1):
            nearest = [
                min(
                    (sum((a - b) ** 2 for a, b in zip(part, e)), n)
                    for n, e in enumerate(book)
                )
                for part in parts
            ]
            moves[number] += sum(old[1] != new[1] for old, new in zip(before, nearest))
            before = nearest
            for entry in {entry for _, entry in nearest if number < rounds}:
                members = [
                    part for part, (_, own) in zip(parts, nearest) if own == entry
                ]
                book[entry] = [sum(values) // len(members) for values in zip(*members)]
        books.append(book)
        found.append(nearest)
    coded = [
        (
            vec_id,
            label,
            tuple(entry for _, entry in own),
            sum(error for error, _ in own),
        )
        for (vec_id, _, label), own in zip(kept, zip(*found))
    ]
    return books, coded, moves[:-1]


def count_encoded_rows(coded):
    return Counter(
        (*row[:2], row[2] and tuple(row[2]), *row[3:])
        for row in collect_sorted_rows(coded)
    )


def test_odd_rows_give_plain_lloyd_and_only_changed_parts_move(
    spark, monkeypatch, caplog
):
    chance = random.Random(5)

    def vector():
        return [chance.choice([-0.5, 0, 0.25, chance.gauss(0, 1)]) for _ in range(6)]

    hot = vector()
    rows = [
        *[
            (number, vector(), chance.choice(["a", "", None]))
            for number in range(5, 200)
        ],
        *[(number % 150 - 2, hot, "hot") for number in range(200)],
        *[(None, vector(), None), (0, vector(), "a"), (300, [-1e-9] * 6, "a")],
        *[
            (-9, [odd, *vector()[1:]], "a")
            for odd in (None, math.nan, math.inf, -math.inf)
        ],
        (-9, None, "a"),
    ]
    plans = []
    write = Buckets.write
    collect = DataFrame.collect

    def noted(rows):
        plans.append(explain_plan(rows).split("\n\n")[0])
        return rows

    vectors = make_vectors_df(spark, rows)
    monkeypatch.setattr(vector_codes, "BUCKET_COMPONENTS", 600)
    monkeypatch.setattr(
        Buckets, "write", lambda self, rows, to: write(self, noted(rows), to)
    )
    monkeypatch.setattr(DataFrame, "collect", lambda rows: collect(noted(rows)))
    with caplog.at_level(logging.INFO, vector_codes.__name__):
        codebooks = vector_codes.fit_codebooks(
            vectors, positions=3, entries=7, rounds=3
        )

    books, coded, moves = brute_force(rows, 3, 7, 3)
    assert codebooks.entries.tolist() == books
    assert [record.args["moved"] for record in caplog.records] == moves
    # One shuffle for the parts that move, and one for the owners' sums.
    assert [plan.count("Exchange") for plan in plans[-2:]] == [1, 1]

    totals = Counter()
    for _, label, _, error in coded:
        totals[label] += error
    found = vector_codes.with_label_error(
        vector_codes.encode_vectors(vectors, codebooks)
    )
    assert count_encoded_rows(found) == Counter((*row, totals[row[1]]) for row in coded)


def test_few_vectors_are_their_own_entries_and_other_lengths_get_no_code(spark):
    rows = [(1, [1e9, 0.5], "a"), (2, [-1e9, 0.5], "a"), (3, [1.0], "a"), (4, [], "b")]
    vectors = make_vectors_df(spark, rows)
    codebooks = vector_codes.fit_codebooks(vectors, positions=2, rounds=1)
    assert codebooks.decode(np.array([[1, 0]])).tolist() == [[-4096 * 10**9, 2048]]
    assert collect_sorted_rows(vector_codes.encode_vectors(vectors, codebooks)) == [
        (1, "a", [0, 0], 0),
        (2, "a", [1, 0], 0),
        (3, "a", None, None),
        (4, "b", None, None),
    ]


def test_sums_beyond_64_bits_stay_exact_and_such_errors_are_null(spark):
    rows = [(1, [2.0**50], "a"), (2, [2.0**50], "a"), (3, [2.0**49], "a")]
    vectors = make_vectors_df(spark, rows)
    codebooks = vector_codes.fit_codebooks(vectors, positions=1, entries=1, rounds=1)
    assert codebooks.entries.tolist() == [[[5 * 2**61 // 3]]]
    assert (
        collect_sorted_rows(vector_codes.encode_vectors(vectors, codebooks), "error")
        == [(None,)] * 3
    )


def test_unfit_vectors_are_refused_and_an_empty_table_has_no_codes(spark):
    with pytest.raises(ConfigurationError):
        vector_codes.fit_codebooks(make_vectors_df(spark, [(1, [0.5] * 10, "a")]))
    with pytest.raises(InputError):
        vector_codes.fit_codebooks(make_vectors_df(spark, [(1, [-1e30] * 8, "a")]))
    vectors = make_vectors_df(spark, [])
    coded = vector_codes.encode_vectors(vectors, vector_codes.fit_codebooks(vectors))
    assert collect_sorted_rows(vector_codes.with_label_error(coded)) == []


def test_the_query_equals_plain_lloyd_on_the_sample(spark, data_folder):
    tables = data_folder / "sf0.01"
    rows = collect_sorted_rows(
        pq.read_table(tables / "embeddings.parquet"), "vec_id", "embedding", "label"
    )
    books, coded, _ = brute_force(rows, 8, 16, 6)
    digest = hashlib.sha256(",".join(map(str, np.ravel(books))).encode()).hexdigest()
    assert collect_sorted_rows(queries.compressed_vectors(spark, str(tables))) == [
        (
            vec_id,
            bytes(codes).hex(),
            error,
            sum(e for _, of, _, e in coded if of == label),
            digest,
        )
        for vec_id, label, codes, error in coded
    ]
