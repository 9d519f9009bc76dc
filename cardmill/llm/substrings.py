"""Deduplicate long passages across documents using seed-and-extend matching.

A *window* is a span of ``min_words`` consecutive words. Winnowing selects the n-gram with the
minimum hash in each window as its *anchor*, so identical windows have identical anchors and about
one word in twenty starts an anchor. Documents are joined on anchor hashes alone. Each shared anchor
is extended in both directions, word by word, against its earliest occurrence. A passage in a
million documents therefore takes a million comparisons rather than one per pair.

Windows not covered by such a match may still be duplicated among the later occurrences. They become
additional seeds, keyed by a 128-bit digest, which makes the result exact for any corpus.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, takewhile
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardmill.llm.batches import (
    Words,
    ngram_hashes,
    list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    row_slices,
)
from cardmill.llm.corpus import select_texts, workspace
from cardmill.plans.grouping import first_per_key
from cardmill.plans.joins import lookup_join, salted_join
from cardmill.sources.storage import Location
from cardmill.sources.tables import snapshot, write_table

_POSITION_FIELDS = {
    "doc_id": pa.int64(),
    "variant": pa.int32(),
    "starts": pa.list_(pa.int32()),
}
# ``text`` spans all windows that select the anchor, and ``lead`` is the anchor's word offset in it.
# ``starts`` lists its occurrences, so a context repeated within a document is emitted only once.
_CONTEXT_SCHEMA = pa.schema(
    {"anchor": pa.int64(), **_POSITION_FIELDS, "text": pa.string(), "lead": pa.int32()}
)
_MATCH_SCHEMA = pa.schema(
    {**_POSITION_FIELDS, "offset": pa.int32(), "size": pa.int32(), "seed": pa.binary()}
)
_SPAN_TYPE = pa.struct({"start_word": pa.int64(), "end_word": pa.int64()})
_TRIMMED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "repeats": pa.list_(_SPAN_TYPE),
        "text": pa.string(),
    }
)


def remove_repeated_passages(
    docs: DataFrame, *, min_words: int = 50, anchor_words: int = 13
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared against the original input without
    normalization. Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (maximal, zero-based,
    end-exclusive word spans) and ``text`` (the remaining words joined by spaces). ``anchor_words``
    affects performance only, never the result.

    Null and empty texts have no words. Duplicates within a document, or between rows with the same
    id, are kept. Rows with a null id are returned but excluded from matching. Each text is searched
    in full within one task, regardless of length. Other columns are ignored regardless of name.
    Empty input returns no rows.
    """
    if min_words < 1 or anchor_words < 1:
        raise ValueError("A passage and an anchor need at least one word")
    winnow = partial(Anchors.of, window=min_words, width=min(anchor_words, min_words))
    texts = select_texts(docs).withColumn("variant", F.hash("text"))
    with workspace(docs.sparkSession) as work_dir:
        contexts = _shared_contexts(texts.where("doc_id IS NOT NULL"), winnow, work_dir)
        spans = snapshot(
            _find_repeated_spans(contexts, min_words, work_dir)
            .select("*", F.explode("starts").alias("start"))
            .groupBy(F.struct("doc_id", "variant").alias("key"))
            .agg(
                F.collect_set(F.expr("struct(start + offset AS start, size)")).alias(
                    "spans"
                )
            )
            .selectExpr("key", "spans.start AS starts", "spans.size AS sizes")
        )
    keyed_texts = texts.withColumn("key", F.struct("doc_id", "variant"))
    texts_with_spans = lookup_join(keyed_texts, spans, "key", spread_by="text")
    return texts_with_spans.select("doc_id", "text", "starts", "sizes").mapInArrow(
        _remove_spans, from_arrow_schema(_TRIMMED_SCHEMA)
    )


@dataclass(frozen=True)
class Anchors:
    """Anchors for a batch of texts. ``starts`` and ``ends`` bound the windows that select each."""

    hashes: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, words: Words, window: int, width: int) -> "Anchors":
        """Select anchors, taking the leftmost on ties. Positions are batch-wide word offsets."""
        hashes = np.concatenate([words.hashes(), np.zeros(window, np.uint64)])
        ngrams = ngram_hashes(hashes, width)
        # Deprioritize n-grams with equal first and last words: in repetitive text, every position
        # could otherwise become an anchor.
        maybe_periodic = hashes == np.roll(hashes, 1 - width)
        min_hash = ngrams >> 1 | maybe_periodic.astype(np.uint64) << 63
        min_idx = np.arange(len(ngrams))
        covered = 1
        while covered <= window - width:
            step = min(covered, window - width + 1 - covered)
            min_idx = np.where(
                min_hash[step:] < min_hash[:-step], min_idx[step:], min_idx[:-step]
            )
            min_hash = np.minimum(min_hash[step:], min_hash[:-step])
            covered += step

        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
        )
        min_idx = min_idx[window_starts]
        starts = window_starts[np.diff(min_idx, prepend=-1) != 0]
        is_last = np.diff(min_idx, append=-1) != 0
        positions = min_idx[is_last]
        rows = words.offsets.searchsorted(starts, "right") - 1
        return cls(
            ngrams[positions].view(np.int64),
            rows,
            positions,
            starts,
            window_starts[is_last] + window,
        )


def _shared_contexts(
    texts: DataFrame, winnow: partial, work_dir: Location
) -> DataFrame:
    """Return the contexts of anchors that occur in at least two documents."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            batch_anchors = winnow(Words.of(batch["text"]))
            doc_ids = batch["doc_id"].take(batch_anchors.rows)
            yield pa.record_batch({"anchor": batch_anchors.hashes, "doc_id": doc_ids})

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            words = Words.of(batch["text"])
            batch_anchors = winnow(words)
            is_shared = np.isin(
                batch_anchors.hashes, batch["shared"].flatten().to_numpy()
            )
            rows = batch_anchors.rows[is_shared]
            starts = batch_anchors.starts[is_shared]
            sizes = batch_anchors.ends[is_shared] - starts
            keys = zip(
                batch_anchors.hashes[is_shared].tolist(),
                batch["doc_id"].take(rows).to_pylist(),
                batch["variant"].take(rows).to_pylist(),
                words.joined(concat_ranges(starts, sizes), sizes).to_pylist(),
                (batch_anchors.places[is_shared] - starts).tolist(),
            )
            starts_by_key = defaultdict(list)
            for key, start in zip(keys, (starts - words.offsets[rows]).tolist()):
                starts_by_key[key].append(start)
            yield _to_record_batch(
                [
                    (*key[:3], offsets, *key[3:])
                    for key, offsets in starts_by_key.items()
                ],
                _CONTEXT_SCHEMA,
            )

    anchors = texts.select("doc_id", "text").mapInArrow(
        extract_anchors, "anchor long, doc_id long"
    )
    anchors = write_table(anchors, work_dir / "anchors")
    shared_anchors = _find_shared_keys(anchors, "anchor").select("anchor")
    shared_by_doc = (
        lookup_join(
            anchors, shared_anchors, "anchor", spread_by="doc_id", how="left_semi"
        )
        .groupBy("doc_id")
        .agg(F.collect_set("anchor").alias("shared"))
    )
    candidate_docs = lookup_join(
        texts, shared_by_doc, "doc_id", spread_by="text", how="inner"
    )
    contexts = candidate_docs.mapInArrow(
        extract_contexts, from_arrow_schema(_CONTEXT_SCHEMA)
    )
    return write_table(contexts, work_dir / "contexts")


def _find_repeated_spans(
    contexts: DataFrame, window: int, work_dir: Location
) -> DataFrame:
    """Return the spans to remove: ``size`` words at ``offset`` from each position in ``starts``."""
    order_by = ["doc_id", "text", "lead"]
    earliest = first_per_key(contexts.select("anchor", *order_by), ["anchor"], order_by)
    earliest = earliest.toDF("anchor", "first_id", "first_text", "first_lead")
    earliest = write_table(earliest, work_dir / "earliest")
    paired = salted_join(contexts, earliest, "anchor", spread_by="doc_id", how="inner")
    extended = paired.mapInArrow(
        partial(_extend, window=window), from_arrow_schema(_MATCH_SCHEMA)
    )
    matches = write_table(extended, work_dir / "findings")

    seeds = matches.where("seed IS NOT NULL")
    shared_seeds = _find_shared_keys(seeds, "seed")
    seed_matches = lookup_join(
        seeds, shared_seeds, "seed", spread_by="doc_id", how="inner"
    )
    return matches.where("seed IS NULL").union(
        seed_matches.where("doc_id > first_id").select(*matches.columns)
    )


def _find_shared_keys(df: DataFrame, key: str) -> DataFrame:
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return id_ranges.where("first_id < last_id").drop("last_id")


def _extend(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Match each context against its anchor's earliest one and emit seeds for uncovered windows."""
    columns = [
        *_POSITION_FIELDS,
        "text",
        "lead",
        "first_id",
        "first_text",
        "first_lead",
    ]
    for batch in row_slices(batches):
        matches = []
        for row in zip(*[batch[name].to_pylist() for name in columns]):
            *position, text, lead, first_id, first_text, first_lead = row
            if text == first_text:
                start, end = 0, text.count(" ") + 1
            else:
                words, first_words = text.encode().split(), first_text.encode().split()
                start = lead - _common_prefix_length(
                    words[:lead][::-1], first_words[:first_lead][::-1]
                )
                end = lead + _common_prefix_length(
                    words[lead:], first_words[first_lead:]
                )
                matches += [
                    (*position, *seed)
                    for seed in _seeds_outside(words, start, end, window)
                ]
            if end - start >= window and first_id < position[0]:
                matches.append((*position, start, end - start, None))
        yield _to_record_batch(matches, _MATCH_SCHEMA)


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def _seeds_outside(
    words: list[bytes], start: int, end: int, window: int
) -> Iterator[tuple]:
    text = b" ".join(words)
    bounds = [0, *accumulate(len(word) + 1 for word in words)]
    for pos in range(len(words) - window + 1):
        if pos < start or pos + window > end:
            yield pos, window, xxhash.xxh3_128_digest(
                text[bounds[pos] : bounds[pos + window] - 1]
            )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches):
        words = Words.of(batch["text"])
        n_rows = len(batch)
        n_spans = batch["starts"].value_lengths().fill_null(0).to_numpy()
        starts = (
            batch["starts"].flatten().to_numpy()
            + words.offsets[parent_indices(n_spans)]
        )
        ends = starts + batch["sizes"].flatten().to_numpy()
        n_bins = len(words.codes) + 1
        coverage = np.cumsum(
            np.bincount(starts, minlength=n_bins) - np.bincount(ends, minlength=n_bins)
        )
        removed_idx = np.flatnonzero(coverage[:-1])
        kept_idx = np.flatnonzero(coverage[:-1] == 0)
        n_removed = np.diff(removed_idx.searchsorted(words.offsets))

        row_idx = parent_indices(n_removed)
        is_start = np.diff(removed_idx + row_idx, prepend=-2) != 1
        is_end = np.diff(removed_idx + row_idx, append=-2) != 1
        positions = removed_idx - words.offsets[row_idx]
        repeats = pa.StructArray.from_arrays(
            [positions[is_start], positions[is_end] + 1], fields=list(_SPAN_TYPE)
        )
        yield pa.record_batch(
            [
                batch["doc_id"],
                words.counts,
                n_removed,
                list_array(
                    repeats,
                    sizes_to_offsets(np.bincount(row_idx[is_start], minlength=n_rows)),
                ),
                words.joined(kept_idx, words.counts - n_removed),
            ],
            _TRIMMED_SCHEMA,
        )


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows)] or [[]] * len(schema), schema
    )
