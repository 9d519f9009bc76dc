from cardmill.llm import packing
from cardmill.llm.queries import WORD_TOKENIZER
from cardmill.llm.sequences import packing_report, build_training_rows
from cardmill.llm.vocabulary import tokenizer_path
from cardmill.sources.tables import snapshot
from tests.llm.support import make_corpus, reference_token_ids, generate_text
from tests.support import collect_sorted_rows

CAPACITY, END, PAD = 48, 1, 7


def test_training_rows_and_report_match_packed_pieces(spark):
    rows = [(None, None), (1, ""), *[(2, generate_text(9, "repeated"))] * 3]
    rows += [(i, generate_text(i, i)) for i in range(3, 40)]
    docs_df = make_corpus(spark, rows)
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    packed_df = packing.pack_documents(
        docs_df, tokenizer, END, capacity=CAPACITY, max_slack=0.03
    )
    pieces_df = snapshot(packed_df)

    expected = {}
    piece_rows = collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "doc_id", "start", "length"
    )
    for sequence_id, _, doc_id, start, length in piece_rows:
        doc_ids, ids, positions, segments = expected.setdefault(
            sequence_id, ([], [], [], [])
        )
        doc_ids.append(doc_id)
        ids += [*reference_token_ids(WORD_TOKENIZER, dict(rows)[doc_id]), END][
            start : start + length
        ]
        positions += range(length)
        segments += [len(doc_ids)] * length
    total_padding = 0
    for _, ids, positions, segments in expected.values():
        pad_length = 0 if len(ids).bit_count() == 1 else CAPACITY - len(ids)
        total_padding += pad_length
        for values, pad_value in ((ids, PAD), (positions, 0), (segments, 0)):
            values += [pad_value] * pad_length

    sequences_df = packing.padded_sequences(pieces_df, PAD, CAPACITY).selectExpr(
        "*", "0 AS arrays"
    )
    assert collect_sorted_rows(build_training_rows(sequences_df)) == [
        (key, *arrays) for key, arrays in expected.items()
    ]

    token_counts = [
        len(reference_token_ids(WORD_TOKENIZER, text)) + 1 for _, text in rows
    ]
    num_splits = len(piece_rows) - len(rows)
    num_extra_splits = num_splits - sum(
        (count - 1) // CAPACITY for count in token_counts
    )
    assert total_padding and num_extra_splits
    assert collect_sorted_rows(packing_report(pieces_df, CAPACITY)) == [
        (
            len(rows),
            len(expected),
            sum(token_counts),
            total_padding,
            num_splits,
            num_extra_splits,
        )
    ]

    assert collect_sorted_rows(build_training_rows(sequences_df.limit(0))) == []
    assert collect_sorted_rows(packing_report(pieces_df.limit(0))) == [(0,) * 6]
