"""Tests for the built-in queries and the pipeline, using sample tables and synthetic cases."""

import hashlib
import re
import zlib
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.types import StructType
from cardmill.llm import queries
from cardmill.llm.corpus import TABLES, read_corpus_table
from tests.llm.support import (
    reference_token_ids,
    library_tokenizer,
    words,
)
from tests.support import (
    arrow_table,
    assert_same_rows,
    collect_column,
    explain_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def tables(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="module")
def texts(tables):
    return dict(
        collect_sorted_rows(
            pq.read_table(f"{tables}/documents.parquet"), "doc_id", "text"
        )
    )


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def write_tables(output_dir, **rows_by_table):
    for name, schema in TABLES.items():
        table = arrow_table(StructType.fromDDL(schema), rows_by_table.get(name, []))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.repeated_passages, queries.source_divergence],
)
def test_query_matches_reference_sql(spark, tables, query):
    sql = Path(queries.__file__).with_name(f"{query.__name__}.sql").read_text()
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables}/documents.parquet").create_view("documents")
        assert_same_rows(query(spark, tables), connection.sql(sql).to_arrow_table())


def test_token_counts_match_reference_tokenizer(spark, tables, texts):
    token_counts = {
        doc_id: len(reference_token_ids(queries.BYTE_TOKENIZER, text))
        for doc_id, text in texts.items()
    }
    assert collect_sorted_rows(queries.count_tokens(spark, tables)) == [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in token_counts.items()
    ]


def test_digests_and_checksums_match_reference_tokenizer(spark, tables, texts):
    tokenizer = library_tokenizer(queries.WORD_TOKENIZER)
    encoded = {
        doc_id: reference_token_ids(queries.WORD_TOKENIZER, text)
        for doc_id, text in texts.items()
    }
    assert collect_sorted_rows(queries.bpe_round_trip(spark, tables)) == [
        (
            doc_id,
            len(ids),
            hashlib.sha256(pack_ids(ids)).hexdigest(),
            hashlib.sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in encoded.items()
    ]
    starts = accumulate((len(ids) + 1 for ids in encoded.values()), initial=0)
    assert collect_sorted_rows(queries.packed_token_ids(spark, tables)) == [
        (doc_id, start, len(ids) + 1, zlib.crc32(pack_ids([*ids, 1])))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]


def test_packed_pieces_match_reference_token_ids_with_little_padding(
    spark, tables, texts
):
    encoded = {
        doc: [*reference_token_ids(queries.WORD_TOKENIZER, text), 1]
        for doc, text in texts.items()
    }
    pieces = collect_sorted_rows(queries.packed_pieces(spark, tables))
    tokens_seen = dict.fromkeys(texts, 0)
    for doc_id, start, length, checksum, doc_tokens, _, offset in pieces:
        ids = encoded[doc_id]
        assert (start, doc_tokens) == (
            tokens_seen[doc_id],
            len(ids),
        ) and offset + length <= 2048
        assert checksum == zlib.crc32(pack_ids(ids[start : start + length]))
        tokens_seen[doc_id] += length
    assert tokens_seen == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    assert len({row[5] for row in pieces}) <= sum(tokens_seen.values()) / 2048 + 2


def test_base_license_notices_match_naive_search(spark, tables, texts):
    labels = dict(zip(queries.BASE_PHRASES, ("mit", "apache-2", "cc-by-nc")))

    def build_expected_row(doc_id, text):
        tokens = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = [
            (start, label)
            for phrase, label in labels.items()
            for start in range(len(tokens))
            if tokens[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        license_names = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        return doc_id, len(tokens), len(matches), *start_bounds, ",".join(license_names)

    actual = collect_sorted_rows(queries.license_notices(spark, tables))
    assert [row[:6] for row in actual] == [
        build_expected_row(*row) for row in texts.items()
    ]
    assert {"gpl", "mit"} <= {row[6] for row in actual}


def test_quality_predictions_are_accurate_on_held_out_labels(spark, tables):
    scored_df = queries.quality_scores(spark, tables).join(
        read_corpus_table(spark, tables, "labels"), "doc_id"
    )
    rows = collect_sorted_rows(scored_df, "doc_id", "held_out", "predicted", "quality")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in rows
    )
    assert (
        np.mean(
            [predicted == label for _, held_out, predicted, label in rows if held_out]
        )
        >= 0.97
    )


def test_line_deduplication_and_contamination_check_run_without_python_udfs(
    spark, tables, texts, monkeypatch
):
    plans = []
    original_write = DataFrame.write.fget
    original_checkpoint = DataFrame.checkpoint

    def record_plan(df):
        plans.append(explain_plan(df))
        return df

    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: original_write(record_plan(df)))
    )
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )

    benchmark_items = pq.read_table(f"{tables}/benchmark.parquet")["text"].to_pylist()
    contaminated_ids = collect_column(
        record_plan(queries.benchmark_contamination(spark, tables)).where(
            "contaminated"
        ),
        "doc_id",
    )
    exact_match_ids = [
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    ]
    assert exact_match_ids and contaminated_ids == exact_match_ids

    deduplicated_texts = collect_column(
        record_plan(queries.deduplicated_lines(spark, tables)), "text"
    )
    lines = [
        line
        for text in deduplicated_texts
        for line in text.split("\n")
        if re.search(r"\w", line)
    ]
    distinct_input_lines = {
        line for text in texts.values() for line in text.split("\n")
    }
    assert (
        0.95 * len(distinct_input_lines)
        < len(lines)
        == len(set(lines))
        < len(distinct_input_lines)
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
