"""Term distribution divergence between the sources of each language, in exact integer arithmetic.

A *group* is a (language, source) pair. Its *share* of a term is the smoothed relative frequency in
parts per billion. Shares ``p`` and ``q`` contribute ``(p - q)**2 // q``, and the sum of these
contributions over all terms is the chi-square divergence.

A share depends on the term only through its count (its *level*), so two groups can be compared
using a contingency table of the number of terms at each pair of levels. Given an indicator matrix
with one column per group and level, its Gram matrix contains all contingency tables. The product is
computed in tiles partitioned by term and source, so no task holds an entire language and no
(term, source pair) rows are materialized. Each cell's contribution is then computed once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.llm.batches import (
    SLICE_BYTES,
    Words,
    flatten_binary,
    sizes_to_offsets,
    parent_indices,
    row_slices,
)
from cardmill.llm.corpus import sanitized_text
from cardmill.plans.grouping import top_per_group
from cardmill.plans.joins import lookup_join
from cardmill.plans.partitioning import spread
from cardmill.sources.tables import snapshot

SHARE_UNITS = 10**9

# Each tile covers about TILE_TERMS terms and one or two panels of up to PANEL_SOURCES sources.
TILE_TERMS = 16_384
PANEL_SOURCES = 32

# Maximum indicator matrix dimensions per multiplication. At this size, sums are exact in float32.
_PRODUCT_COLUMNS = 512
_PRODUCT_ROWS = 4_096

_CELL_SCHEMA = (
    "lang string, number int, other int, level long, other_level long, terms long"
)

# Byte translation table: lowercase ASCII letters, keep non-ASCII bytes, and map the rest to spaces.
_TERM_BYTES = np.array(
    [
        byte if byte > 0x7F else byte | 0x20 if chr(byte).isalpha() else 0x20
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class TermCounts:
    """Statistics for the retained terms of a corpus, as two materialized tables.

    ``counts`` holds the nonzero ``count`` per ``lang``, ``source`` and ``term``, and the term's
    language-wide ``lang_count``. ``groups`` has one row per ``lang`` and ``source``, with its index
    (``number``) among the language's ``sources``, the ``vocabulary`` size, and the denominators
    used to normalize counts for the group (``mass``) and the language (``lang_mass``).
    """

    counts: DataFrame
    groups: DataFrame


def count_terms(docs: DataFrame, *, min_documents: int = 3) -> TermCounts:
    """Count the terms that occur in at least ``min_documents`` rows of their language.

    ``docs`` must have ``text``, ``lang`` and ``source`` columns; nulls are treated as empty strings.
    A term is a run of ASCII letters (lowercased) and non-ASCII characters. Texts are not truncated
    and rows are not deduplicated. Groups with no terms are retained. Other columns, including
    ``doc_id``, are ignored regardless of name. Empty input produces no groups.
    """
    group_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("lang", "source")
    ]
    texts = docs.select(*map(F.make_valid_utf8, group_cols), sanitized_text()).toDF(
        "lang", "source", "text"
    )
    partial_counts = texts.mapInArrow(
        _count_terms_per_slice,
        "lang string, source string, term string, count long, documents long",
    )
    term_window = Window.partitionBy("term", "lang")
    counts = snapshot(
        partial_counts.groupBy("lang", "source", "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumns(
            {
                "lang_count": F.sum("count").over(term_window),
                "documents": F.sum("documents").over(term_window),
                "first": F.min("source").over(term_window) == F.col("source"),
            }
        )
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )

    lang_window = Window.partitionBy("lang")
    vocabulary_size = F.sum("firsts").over(lang_window)
    groups = (
        counts.select("lang", "source", "count", "first")
        .union(texts.select("lang", "source", F.lit(0), F.lit(False)))
        .groupBy("lang", "source")
        .agg(F.sum("count").alias("total"), F.count_if("first").alias("firsts"))
        .select(
            "lang",
            "source",
            (F.row_number().over(lang_window.orderBy("source")) - 1).alias("number"),
            F.count("*").over(lang_window).cast("int").alias("sources"),
            vocabulary_size.alias("vocabulary"),
            (F.col("total") + vocabulary_size).alias("mass"),
            (F.sum("total").over(lang_window) + vocabulary_size).alias("lang_mass"),
        )
    )
    return TermCounts(counts.drop("first"), snapshot(groups))


def source_divergences(terms: TermCounts) -> DataFrame:
    """Compute the ``divergence`` of each ``source`` from each ``other_source`` in its ``lang``.

    ``rank`` orders by descending divergence, with ties broken by name. The divergence is 0 if no
    terms were retained. Languages with a single source produce no rows.
    """
    cells = contingency_tables(terms)
    for index_col, group_alias in (("number", "one"), ("other", "another")):
        group_lookup = terms.groups.select(
            F.struct("lang", "number").alias("key"),
            F.struct("source", "mass").alias(group_alias),
        )
        cells = cells.withColumn(
            "key", F.struct("lang", F.col(index_col).alias("number"))
        )
        cells = lookup_join(cells, group_lookup, "key", spread_by="terms", how="inner")

    p, q = F.col("p"), F.col("q")
    directed_pairs = F.expr(
        "inline(array(struct(a AS source, b AS other_source, there AS divergence),"
        " struct(b AS source, a AS other_source, back AS divergence)))"
    )
    rank_window = Window.partitionBy("lang", "source").orderBy(
        F.desc("divergence"), "other_source"
    )
    return (
        cells.withColumn("p", _share("level", "one.mass"))
        .withColumn("q", _share("other_level", "another.mass"))
        .groupBy(
            "lang", F.col("one.source").alias("a"), F.col("another.source").alias("b")
        )
        .agg(
            F.sum(F.col("terms") * _divergence_contribution(p, q)).alias("there"),
            F.sum(F.col("terms") * _divergence_contribution(q, p)).alias("back"),
        )
        .select("lang", directed_pairs)
        .withColumn("rank", F.row_number().over(rank_window))
    )


def distinctive_terms(terms: TermCounts, top: int = 200) -> DataFrame:
    """Return the ``top`` terms overrepresented in each ``source`` relative to its ``lang``.

    ``rank`` orders by descending ``divergence`` from the language-wide share, then by ``term``.
    """
    shares = {"p": _share("count", "mass"), "q": _share("lang_count", "lang_mass")}
    overrepresented = (
        _with_group(terms, "mass", "lang_mass")
        .withColumns(shares)
        .filter("p > q")
        .select(
            "lang",
            "source",
            "term",
            _divergence_contribution(F.col("p"), F.col("q")).alias("divergence"),
        )
    )
    return top_per_group(
        overrepresented, ["lang", "source"], [F.desc("divergence"), "term"], top, "rank"
    )


def contingency_tables(terms: TermCounts) -> DataFrame:
    """Count ``terms`` by ``level`` and ``other_level`` for each pair of groups in a ``lang``.

    Pairs are identified by the group indices ``number`` and ``other``, with ``number < other``. All
    terms start in cell (0, 0), and each tile emits deltas that move its terms to their actual cells.
    """
    panel = F.expr(f"int(number DIV {PANEL_SOURCES})")
    panels = F.expr(f"sequence(0, int((sources - 1) DIV {PANEL_SOURCES}))")
    term_block = F.pmod(F.xxhash64("term"), F.ceil(F.col("vocabulary") / TILE_TERMS))
    tile_keys = ["lang", "sources", "low", "high", "block"]
    deltas = (
        _with_group(terms, "number", "sources", "vocabulary")
        .withColumn("partner", F.explode(panels))
        .withColumns(
            {"low": F.least(panel, "partner"), "high": F.greatest(panel, "partner")}
        )
        .withColumn("block", term_block)
        .select(*tile_keys, "term", "number", "count")
        .transform(spread, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(_compute_tile_deltas, _CELL_SCHEMA)
    )
    initial_cells = (
        spread(terms.groups.filter("number < sources - 1"), "lang", "number")
        .withColumn("other", F.expr("explode(sequence(number + 1, sources - 1))"))
        .selectExpr("lang", "number", "other", "0L", "0L", "vocabulary")
    )
    cell_keys = ["lang", "number", "other", "level", "other_level"]
    return (
        deltas.union(initial_cells)
        .groupBy(*cell_keys)
        .agg(F.sum("terms").alias("terms"))
    )


def _with_group(terms: TermCounts, *columns: str) -> DataFrame:
    key = F.struct("lang", "source").alias("key")
    groups = terms.groups.select(key, *columns)
    return lookup_join(
        terms.counts.select("*", key), groups, "key", spread_by="term", how="inner"
    )


def _share(count: str, denominator: str) -> Column:
    """Decimals take over where 64 bits end. A language without terms has no mass."""
    denominator = f"greatest({denominator}, 1)"
    return F.expr(
        f"1 + coalesce(try_multiply({count} + 1, {SHARE_UNITS}L) DIV {denominator},"
        f" (({count} + 1) * {SHARE_UNITS}BD) DIV {denominator})"
    )


def _divergence_contribution(p: Column, q: Column) -> Column:
    """Compute one term's contribution to the chi-square divergence.

    Shares sum to about a billion, so neither the contributions nor their sum can overflow 64 bits.
    """
    return F.call_function("div", (p - q) * (p - q), q)


def _count_terms_per_slice(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield term and document frequencies per group for each slice of rows."""
    for batch in row_slices(batches, 4 * SLICE_BYTES):
        batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        langs, sources = batch["lang"], batch["source"]
        is_new_group = pc.or_(
            *[pc.not_equal(names[1:], names[:-1]) for names in (langs, sources)]
        )
        group_ids = sizes_to_offsets(is_new_group.to_numpy(zero_copy_only=False))

        data, offsets = flatten_binary(batch["text"])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(_TERM_BYTES.take(data))]
        words = Words.of(pa.Array.from_buffers(pa.large_string(), len(batch), buffers))
        if not len(words.codes):
            continue
        term_row_keys = np.sort(
            words.codes.astype(np.int64) << 32 | parent_indices(words.counts)
        )
        run_starts = np.flatnonzero(np.diff(term_row_keys, prepend=-1))
        codes = term_row_keys[run_starts] >> 32
        rows = term_row_keys[run_starts] & (2**32 - 1)
        term_group_starts = np.flatnonzero(
            np.diff(codes << 32 | group_ids[rows], prepend=-1)
        )
        yield pa.record_batch(
            {
                "lang": langs.take(rows[term_group_starts]),
                "source": sources.take(rows[term_group_starts]),
                "term": words.distinct.take(codes[term_group_starts]).cast(pa.string()),
                "count": np.diff(
                    run_starts[term_group_starts], append=len(term_row_keys)
                ),
                "documents": np.diff(term_group_starts, append=len(run_starts)),
            }
        )


def _compute_tile_deltas(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
    """Compute a tile's contingency table deltas for the source pairs across its two panels."""
    lang, num_sources, low, high, _ = (part.as_py() for part in key)
    panels = [
        range(n * PANEL_SOURCES, min((n + 1) * PANEL_SOURCES, num_sources))
        for n in (low, high)
    ]
    source_ids = np.union1d(*panels).astype(np.int32)
    encoded_terms = tile["term"].combine_chunks().dictionary_encode()
    levels = np.zeros((len(encoded_terms.dictionary), len(source_ids)), np.int64)
    levels[encoded_terms.indices, source_ids.searchsorted(tile["number"])] = tile[
        "count"
    ]

    in_low_panel, in_high_panel = (np.isin(source_ids, panel) for panel in panels)
    pair_mask = np.triu(np.outer(in_low_panel, in_high_panel), 1)
    pair_left, pair_right = np.nonzero(pair_mask)
    zeros = np.zeros_like(pair_left)
    zero_cell_deltas = np.stack(
        [pair_left, pair_right, zeros, zeros, zeros - len(levels)]
    )
    # Terms of similar frequency share most levels, so sorting reduces the indicator columns needed.
    pair_counts = _count_level_pairs(levels[levels.sum(axis=1).argsort()], pair_mask)
    left, right, level, other_level, terms = np.hstack([zero_cell_deltas, *pair_counts])
    return pa.table(
        {
            "lang": pa.repeat(pa.scalar(lang, pa.string()), len(terms)),
            "number": source_ids[left],
            "other": source_ids[right],
            "level": level,
            "other_level": other_level,
            "terms": terms,
        }
    )


def _count_level_pairs(
    levels: np.ndarray, pair_mask: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield contingency table cells for the column pairs of ``levels`` selected by ``pair_mask``.

    ``levels`` has one row per term. Each result has five rows: the two column indices, their levels,
    and the term count. Terms are split in half recursively until the indicator matrix is small enough.
    """
    encoded_columns = [np.unique(column, return_inverse=True) for column in levels.T]
    cardinalities = np.array([len(distinct) for distinct, _ in encoded_columns])
    if len(levels) > _PRODUCT_ROWS or (
        len(levels) > 1 and cardinalities.sum() > _PRODUCT_COLUMNS
    ):
        for half in np.array_split(levels, 2):
            yield from _count_level_pairs(half, pair_mask)
        return

    group = parent_indices(cardinalities)
    level = np.concatenate([distinct for distinct, _ in encoded_columns])
    one_hot_idx = (
        np.column_stack([codes for _, codes in encoded_columns])
        + sizes_to_offsets(cardinalities)[:-1]
    )
    indicators = np.zeros((len(levels), len(level)), np.float32)
    np.put_along_axis(indicators, one_hot_idx, 1, axis=1)
    joint_counts = indicators.T @ indicators
    left, right = np.nonzero(joint_counts * pair_mask[np.ix_(group, group)])
    terms = joint_counts[left, right].astype(np.int64)
    yield np.stack([group[left], group[right], level[left], level[right], terms])
