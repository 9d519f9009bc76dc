"""Test token counting, encoding, decoding and packing against the ``tokenizers`` library."""

import random
import subprocess
import sys
import zlib
from itertools import accumulate, batched, count, islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmill.errors import ConfigurationError
from cardmill.llm import bpe, token_files
from cardmill.llm.corpus import broadcast_object
from cardmill.llm.merges import MergeList
from cardmill.llm.pieces import PreTokenizer
from cardmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from cardmill.llm.token_counts import count_tokens_per_text, count_tokens
from cardmill.llm.transducer import CountingTransducer
from cardmill.llm.vocabulary import BYTE_ALPHABET, TokenizerFile, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TOKENIZERS,
    make_corpus,
    reference_token_ids,
    library_tokenizer,
    generate_text,
)
from tests.support import make_df, explain_plan, collect_sorted_rows

FRAGMENTS = [*"'strevmldS 1.\n\t é́Σ世", "  ", "the", "<|endoftext|>", "<|"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, generate_text(200_000, "long")]),
    (3, "again"),
    (4, "x"),
    (None, "no id"),
]


def sort_rows(rows):
    return sorted(rows, key=lambda row: (row[0] is not None, row))


@pytest.fixture(scope="module")
def files(spark):
    return {
        name: TokenizerFile.read(spark, tokenizer_path(name)) for name in TOKENIZERS
    }


@pytest.fixture(scope="module")
def machine(files):
    return CountingTransducer(files[BYTE_TOKENIZER])


@pytest.fixture(scope="module")
def merge_lists(files):
    return {name: MergeList(file.model) for name, file in files.items()}


def make_bpe_model(*merges: str) -> dict:
    tokens = [*BYTE_ALPHABET, *(merge.replace(" ", "") for merge in merges)]
    return {"type": "BPE", "vocab": dict(zip(tokens, count())), "merges": merges}


def test_counts_are_independent_of_chunk_size_and_cache_limit(machine):
    @settings(max_examples=300, deadline=None)
    @given(TEXTS, st.integers(1, 9), st.sampled_from([0, 10**6]))
    def check(texts, chunk_size, cache_limit):
        expected = [len(reference_token_ids(BYTE_TOKENIZER, text)) for text in texts]
        assert (
            count_tokens_per_text(machine, texts, chunk_size, cache_limit).tolist()
            == expected
        )

    check()


def test_state_propagates_across_chunks_that_never_synchronise(machine):
    text = "b" + "a" * 50_001
    assert count_tokens_per_text(machine, [text], 1, 0).tolist() == [
        len(reference_token_ids(BYTE_TOKENIZER, text))
    ]


@pytest.mark.parametrize("repeated", ["0", "-", " ", "a", "abc", "世"])
def test_step_count_is_independent_of_repetition_length(machine, monkeypatch, repeated):
    step_counts, original_step = [], machine.step

    def counting_step(states, characters):
        step_counts[-1] += 1
        return original_step(states, characters)

    monkeypatch.setattr(machine, "step", counting_step)
    for size in (6_400, 192_000):
        step_counts.append(0)
        text = f"Some: {repeated * size}."
        assert count_tokens_per_text(machine, [text]).tolist() == [
            len(reference_token_ids(BYTE_TOKENIZER, text))
        ]
    assert step_counts[0] == step_counts[1]


def test_count_tokens_handles_edge_cases_without_shuffle(spark):
    counts_df = count_tokens(make_corpus(spark, ROWS), tokenizer_path(BYTE_TOKENIZER))
    assert collect_sorted_rows(counts_df) == sort_rows(
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(BYTE_TOKENIZER, text)),
        )
        for doc_id, text in ROWS
    )
    empty_df = count_tokens(
        make_df(spark, "doc_id long, text string", []), tokenizer_path(BYTE_TOKENIZER)
    )
    assert collect_sorted_rows(empty_df) == [] and "Exchange" not in explain_plan(
        empty_df
    )


def test_rejects_unsupported_tokenizers_and_missing_config(files, monkeypatch):
    with pytest.raises(ConfigurationError):
        CountingTransducer(files[WORD_TOKENIZER])
    with pytest.raises(ConfigurationError, match="out of order"):
        MergeList(make_bpe_model("ab c", "a b"))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError, match="TOKENIZER_DIR"):
        tokenizer_path(BYTE_TOKENIZER)


def test_lookahead_covers_merge_chain_where_last_byte_determines_first_token():
    merges = MergeList(make_bpe_model("e f", "d e", "c d", "b c", "a b"))
    assert merges.apply(list(b"abcde"))[0] != merges.apply(list(b"abcdef"))[0]
    assert merges.lookahead == 5
    rng = random.Random(0)
    for _ in range(200):
        symbols = list(b"".join(b"abcdef"[: rng.randint(1, 6)] for _ in range(40)))
        assert list(merges.stream(symbols)) == merges.apply(symbols)


def test_broadcast_merge_list_unpickles_without_cardmill_installed(spark, tmp_path):
    broadcast = broadcast_object(spark, MergeList(make_bpe_model("a b")))
    script = (
        "import pickle, sys; sys.modules['cardmill'] = None; "
        "print(pickle.load(open(sys.argv[1], 'rb')).apply([97, 98]))"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script, broadcast._path], cwd=tmp_path
    )
    assert stdout.strip() == b"[256]"


def test_streams_infinite_word_with_bounded_buffer(merge_lists):
    merges = merge_lists[WORD_TOKENIZER]
    read_counter = count()
    symbols = (merges.of_byte[b"interesting"[offset % 11]] for offset in read_counter)
    emitted_length = sum(
        merges.lengths[token] for token in islice(merges.stream(symbols), 5_000)
    )
    assert next(read_counter) - emitted_length <= 10 * merges.lookahead


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encoding_matches_reference_for_arbitrary_text(files, merge_lists, name):
    pre_tokenizer = PreTokenizer(files[name])
    file_encoder = token_files._Encoder(files[name])

    @settings(max_examples=300, deadline=None)
    @given(TEXTS)
    def check(texts):
        column = pa.array(texts)
        streamed = pre_tokenizer.encode(column, merge_lists[name].encode_pieces)
        for encoded in (streamed, file_encoder.encode_texts(column)):
            assert [ids.tolist() for ids in encoded] == [
                reference_token_ids(name, text) for text in texts
            ]

    check()


def test_tokenization_matches_reference_across_unicode_scripts(
    files, merge_lists, machine
):
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAD00),
        *range(0xF900, 0x1FB00),
        0x2F800,
        0xE0001,
    ]
    samples = [f"{chr(code)}a{chr(code)}{chr(code + 1)}'s" for code in code_points]
    texts = [" ".join(batch) for batch in batched(samples, 500)]
    pre_tokenizer = PreTokenizer(files[WORD_TOKENIZER])
    merges = merge_lists[WORD_TOKENIZER]
    for text, ids in zip(
        texts, pre_tokenizer.encode(pa.array(texts), merges.encode_pieces), strict=True
    ):
        assert ids.tolist() == reference_token_ids(WORD_TOKENIZER, text)
    expected_counts = [
        len(reference_token_ids(BYTE_TOKENIZER, text)) for text in texts[:30]
    ]
    assert count_tokens_per_text(machine, texts[:30]).tolist() == expected_counts


@pytest.mark.parametrize("name", TOKENIZERS)
def test_incremental_decoding_matches_reference(files, name):
    decoder = bpe.StreamDecoder(*bpe.build_token_bytes(files[name], readable=False))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.integers(94, 256) | st.integers(0, 60_000)))
    def check(ids):
        text = (
            "".join(decoder.feed(np.array([token_id])) for token_id in ids)
            + decoder.finish()
        )
        assert text == library_tokenizer(name).decode(ids, skip_special_tokens=False)

    check()


@pytest.mark.parametrize(
    "name, as_bytes", [(BYTE_TOKENIZER, False), (WORD_TOKENIZER, True)]
)
def test_round_trip_matches_reference_for_edge_cases(spark, name, as_bytes):
    def build_expected_row(doc_id, text):
        ids = reference_token_ids(name, text)
        decoded = library_tokenizer(name).decode(ids, skip_special_tokens=False)
        return doc_id, np.array(ids, "<u4").tobytes() if as_bytes else ids, decoded

    path = tokenizer_path(name)
    for rows in (ROWS, []):
        decoded_df = bpe.decode(
            bpe.encode(make_corpus(spark, rows), path, as_bytes=as_bytes), path
        )
        assert collect_sorted_rows(decoded_df) == sort_rows(
            build_expected_row(*row) for row in rows
        )


def test_readable_decoding_restores_bytes_and_skips_null_ids(spark):
    ids = reference_token_ids(WORD_TOKENIZER, "Café  世界")
    encoded_df = make_df(
        spark, "doc_id long, ids array<long>", [(1, [None, *ids]), (2, None)]
    )
    decoded_df = bpe.decode(encoded_df, tokenizer_path(WORD_TOKENIZER), readable=True)
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        (1, "café 世界 "),
        (2, ""),
    ]


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1)), st.integers(0, 20))
def test_unpack_bits_from_any_offset(bits, values, offset):
    ids = np.array([value % 2**bits for value in values], "<u4")
    packed = token_files.pack_bits(ids, bits)
    expected = ids[offset:]
    assert len(packed) == (len(ids) * bits + 7) // 8
    assert (
        token_files.unpack_bits(packed, bits, len(expected), offset * bits).tolist()
        == expected.tolist()
    )


def test_shards_store_token_ids_in_document_order(spark, tmp_path):
    rows = (
        [(7 * i % 16 - 3, text) for i, text in ROWS[:16]] + [(40, "x")] * 2 + ROWS[-1:]
    )
    store = tmp_path / "café store"
    token_files.write_token_store(
        make_corpus(spark, rows), store, tokenizer_path(WORD_TOKENIZER), 1
    )

    rows.sort(key=lambda row: (row[0] is None, row[0]))
    ids = [[*reference_token_ids(WORD_TOKENIZER, text), 1] for _, text in rows]
    shard_bytes = b"".join(
        shard.read_bytes() for shard in sorted((store / "shards").iterdir())
    )
    assert zlib.crc32(shard_bytes) == zlib.crc32(np.concatenate(ids).astype("<u2"))

    expected = list(
        zip([doc_id for doc_id, _ in rows], accumulate(map(len, ids), initial=0), ids)
    )
    index_df = token_files.read_token_index(spark, store)
    assert collect_sorted_rows(
        token_files.read_token_ids(index_df, store)
    ) == sort_rows(expected)
    subset_df = index_df.filter("doc_id IN (1, 3, 4)").orderBy("n_tokens")
    assert collect_sorted_rows(token_files.read_token_ids(subset_df, store)) == [
        expected[n] for n in (4, 6, 7)
    ]


def test_small_vocabulary_uses_fewer_bits_and_truncated_shard_is_detected(
    spark, files, tmp_path
):
    small_tokenizer_path = tmp_path / "small.json"
    small_tokenizer_path.write_text(
        files[BYTE_TOKENIZER].as_json(model=make_bpe_model("a b"), added_tokens=[])
    )
    rows = [(doc_id, "ab" * doc_id + "c") for doc_id in range(40)]
    store = tmp_path / "store"
    token_files.write_token_store(
        make_corpus(spark, rows), store, small_tokenizer_path, 0
    )
    index_df = token_files.read_token_index(spark, store)
    assert collect_sorted_rows(index_df.select("bits").distinct()) == [(9,)]
    odd_docs_df = token_files.read_token_ids(index_df.filter("doc_id % 2 = 1"), store)
    assert collect_sorted_rows(odd_docs_df, "doc_id", "ids") == [
        (n, [256] * n + [99, 0]) for n in range(1, 40, 2)
    ]

    max((store / "shards").iterdir()).write_bytes(b"\0")
    with pytest.raises(Exception, match="shorter than its index"):
        odd_docs_df.collect()
    with pytest.raises(ValueError, match="end id"):
        token_files.write_token_store(
            make_corpus(spark, rows), store, small_tokenizer_path, 512
        )

    token_files.write_token_store(
        make_corpus(spark, []), store, small_tokenizer_path, 0
    )
    assert (
        collect_sorted_rows(
            token_files.read_token_ids(
                token_files.read_token_index(spark, store), store
            )
        )
        == []
    )
