import math

import numpy as np
import pytest

from cardmill.errors import InputError
from cardmill.llm.vector_store import (
    append_to_vector_store,
    read_vector_store,
    write_vector_store,
)
from tests.support import make_df, explain_plan, collect_sorted_rows


def make_embeddings_df(spark, rows):
    df = make_df(spark, "vec_id long, embedding array<double>, label string", rows)
    return df.selectExpr(
        "*", *[f"'{name}' AS {name}" for name in ("code", "codes", "error")]
    )


@pytest.mark.parametrize(("entries", "code_bytes"), [(16, 2), (17, 3)])
def test_reconstruction_error_matches_stored_error(
    spark, tmp_path, entries, code_bytes
):
    vectors = np.random.default_rng(entries).normal(size=(60, 6)).tolist()
    rows = [(i, vector, "a") for i, vector in enumerate(vectors)]
    edge_cases = [
        (None, vectors[0], None),
        (70, [1.0], "a"),
        (71, None, "a"),
        (72, [math.nan] * 6, "a"),
    ]
    fit_options = {"positions": 3, "entries": entries, "rounds": 1}
    write_vector_store(
        make_embeddings_df(spark, rows[:40]),
        tmp_path / "store",
        scale=64,
        **fit_options,
    )
    append_to_vector_store(
        make_embeddings_df(spark, rows[39:] + edge_cases), tmp_path / "store"
    )

    stored_df = read_vector_store(spark, tmp_path / "store")
    assert not any(
        operator in explain_plan(stored_df) for operator in ("Python", "Exchange")
    )
    null_id_row, *valid_rows, short_vector_row = collect_sorted_rows(stored_df)
    assert null_id_row[2:] == valid_rows[0][2:] and short_vector_row == (
        70,
        "a",
        None,
        None,
        None,
    )
    assert [row[0] for row in valid_rows] == sorted([*range(60), 39])
    for vec_id, _, code, error, embedding in valid_rows:
        residual = np.floor(64 * np.array(vectors[vec_id])) - 64 * np.array(embedding)
        assert (len(code), error) == (code_bytes, (residual**2).sum())


def test_empty_store_is_readable_but_rejects_appends(spark, tmp_path):
    with pytest.raises(InputError, match="No vector store"):
        read_vector_store(spark, tmp_path / "store")
    write_vector_store(make_embeddings_df(spark, []), tmp_path / "store")
    assert collect_sorted_rows(read_vector_store(spark, tmp_path / "store")) == []
    with pytest.raises(InputError, match="no codebooks"):
        append_to_vector_store(
            make_embeddings_df(spark, [(1, [0.5] * 8, "a")]), tmp_path / "store"
        )
