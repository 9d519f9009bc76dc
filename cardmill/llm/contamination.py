"""Detect benchmark contamination in documents using only built-in DataFrame functions.

Documents are compared with a benchmark item using sliding windows with the same number of word
shingles as the item. Each window gets a SimHash fingerprint, a multi-index join finds all same-size
items within the Hamming radius, and candidates are verified by exact weighted-shingle similarity.

A *feature* is a (shingle, occurrence number) pair, so repeated shingles vote independently and the
number of shared features equals the weighted overlap of two texts. Shingles absent from all items
of the window's size cannot contribute to similarity and are excluded from the fingerprint. A single
corpus scan can therefore prune every *strip* (a block of consecutive windows) with too few matching
shingles, without losing recall.

Windows are never materialized. Each *step* adds a feature to or removes one from the sliding
window, and the fingerprint and similarity are running sums over the steps. Text is never shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardmill.llm import simhash
from cardmill.llm.corpus import normalized_words, sanitized_text, exclude_doc_ids
from cardmill.plans.joins import lookup_join
from cardmill.sources.tables import snapshot

# Above this shingle count, a benchmark may be too large to broadcast. The corpus is then prefiltered
# with a Bloom filter of at most _BLOOM_FILTER_WORDS 64-bit words, so only likely hits are shuffled.
UNSCREENED_SHINGLES = 1_000_000
_BLOOM_FILTER_WORDS = 2**22


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    radius: int = 21,
) -> DataFrame:
    """Return the best window and its ``similarity`` for each matching ``doc_id`` and ``item_id``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased runs of letters
    and digits; ``start_word`` and ``end_word`` are zero-based word offsets, with the end exclusive.
    Shingles are weighted by frequency, and similarity is the fraction of the item's weight
    contained in the window. Ties are broken by the earliest window.

    Every window within Hamming distance ``radius`` of an item is a candidate, along with all other
    windows in its strip. The default radius finds all verbatim copies. An isolated window exactly
    at the similarity threshold is missed at a rate of 1 in 10,000, or 1 in 100 if all its remaining
    shingles occur in items of the same size.

    An item shorter than a shingle is treated as one shingle, and a document shorter than an item as
    one window. The cost of matching a copy is linear in its length. Null texts, empty texts and
    empty tables produce no matches. Documents or items that share an ID (including null) are
    searched separately and reported together. Other columns are ignored regardless of name.
    """
    features = snapshot(_item_features(benchmark, shingle_words))
    counts_by_width = dict(features.groupBy("width").count().collect()) or {
        shingle_words: 0
    }
    shingles = reduce(
        DataFrame.union,
        [_explode_shingles(docs, width) for width in sorted(counts_by_width)],
    )
    if sum(counts_by_width.values()) > UNSCREENED_SHINGLES:
        shingles = _apply_bloom_filter(shingles, features)
    benchmark_shingles = features.select("shingle", "size").distinct()
    hits = lookup_join(
        shingles, benchmark_shingles, "shingle", spread_by="doc_id", how="inner"
    )
    steps = snapshot(_steps(hits, similarity))

    windows = steps.filter("fingerprint IS NOT NULL").selectExpr(
        "strip", "struct(strip.size, fingerprint) AS probe"
    )
    candidate_items = _find_candidate_items(
        windows.select("probe").distinct(), features, radius
    )
    candidates = lookup_join(
        windows, candidate_items, "probe", spread_by="strip", how="inner"
    )
    candidate_steps = steps.join(
        candidates.drop("probe").distinct().hint("merge"), "strip"
    )
    return _find_best_windows(candidate_steps, features, similarity)


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Drop rows whose ID is matched by :func:`find_benchmark_matches`; keep the rest unchanged."""
    matches = find_benchmark_matches(docs, benchmark, **options)
    return exclude_doc_ids(docs, matches.select("doc_id").distinct())


def _shingle_hash(start: Column, width: int) -> Column:
    """Hash ``width`` entries of ``words`` from ``start``, ignoring out-of-range (null) entries."""
    return F.xxhash64(*[F.get("words", start + offset) for offset in range(width)])


def _feature_hash(occurrence: Column) -> Column:
    return F.xxhash64("shingle", occurrence.cast("long")).alias("feature")


def _item_features(benchmark: DataFrame, width: int) -> DataFrame:
    """Explode each ``item`` into ``size`` shingles of ``width`` words, each with a ``feature``."""
    word_count = F.size("words")
    occurrence = F.row_number().over(
        Window.partitionBy("item", "shingle").orderBy("start")
    )
    return (
        benchmark.select("item_id", normalized_words(sanitized_text()).alias("words"))
        .filter(word_count > 0)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "words"))
        .withColumn("width", F.least(word_count, F.lit(width)))
        .withColumn("size", word_count - F.col("width") + 1)
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("size") - 1)))
        .withColumn("shingle", _shingle_hash(F.col("start"), width))
        .select(
            "item_id", "item", "width", "size", "shingle", _feature_hash(occurrence)
        )
    )


def _explode_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per shingle, with its ``start`` and the document's ``total`` shingle count."""
    starts = F.when(F.col("total") > 0, F.sequence(F.lit(0), F.col("total") - 1))
    return (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.hash(sanitized_text()).alias("variant"),
            normalized_words(sanitized_text()).alias("words"),
        )
        .withColumns({"width": F.lit(width), "total": F.size("words") - width + 1})
        .withColumn("start", F.explode(starts))
        .withColumn("shingle", _shingle_hash(F.col("start"), width))
        .drop("words")
    )


def _apply_bloom_filter(shingles: DataFrame, features: DataFrame) -> DataFrame:
    """Keep benchmark shingles, plus a few false positives. Each sets four bits of a filter word."""
    word_index = F.expr(f"shingle & {_BLOOM_FILTER_WORDS - 1}").alias("word")
    bitmask = " | ".join(
        f"(1L << int((shingle >> {shift}) & 63))" for shift in (32, 38, 44, 50)
    )
    bloom_filter = features.groupBy(word_index).agg(
        F.expr(f"bit_or({bitmask}) AS marked")
    )
    joined = shingles.select("*", word_index).join(F.broadcast(bloom_filter), "word")
    return joined.filter(f"(({bitmask}) & ~marked) = 0").select(*shingles.columns)


def _steps(hits: DataFrame, similarity: float) -> DataFrame:
    """Return the ordered ``feature`` additions (``sign`` 1) and removals (-1) for each ``strip``.

    Advancing a window to its first hit loses no hits, so only windows that start on a hit need to
    be evaluated. These are the windows just before each removal. If such a window has enough hits,
    its ``fingerprint`` is set on that ``step``.
    """
    min_hits = F.greatest(F.ceil(F.col("strip.size") * similarity - 1e-9), F.lit(1))
    # A window starting in one window-sized block can extend into the next, so strips overlap.
    strip_number = F.floor(F.col("start") / F.col("size"))
    strip = F.struct("doc_id", "variant", "width", "size", "total", "number").alias(
        "strip"
    )
    signs = F.expr("if(start DIV strip.size = strip.number, array(1, -1), array(1))")
    step_order = F.expr("if(sign > 0, 2L * (start - strip.size + 1), 2L * start + 1)")

    shingle_window = Window.partitionBy("strip", "shingle").orderBy("step")
    occurrence = F.sum("sign").over(shingle_window) + (F.col("sign") < 0).cast("int")
    counters = simhash.vote_counters("feature", "sign")
    needs_fingerprint = (F.col("sign") < 0) & (F.col("votes") >= min_hits)
    return (
        hits.withColumn("number", F.explode(F.array(strip_number, strip_number - 1)))
        .filter("number >= 0")
        .groupBy(strip)
        .agg(F.collect_set(F.struct("start", "shingle")).alias("hits"))
        .filter(F.size("hits") >= min_hits)
        .select("strip", F.inline("hits"))
        .withColumn("sign", F.explode(signs))
        .withColumn("step", step_order)
        .withColumn("feature", _feature_hash(occurrence))
        .withColumns(
            {
                name: total.over(_preceding_steps_window())
                for name, total in counters.items()
            }
        )
        .withColumn(
            "fingerprint", F.when(needs_fingerprint, simhash.majority_fingerprint())
        )
        .select("strip", "step", "sign", "start", "feature", "fingerprint")
    )


def _preceding_steps_window(*extra_partition_cols: str) -> WindowSpec:
    step_window = Window.partitionBy("strip", *extra_partition_cols).orderBy("step")
    return step_window.rowsBetween(Window.unboundedPreceding, -1)


def _find_candidate_items(
    probes: DataFrame, features: DataFrame, radius: int
) -> DataFrame:
    """Pair each ``probe`` with every same-size ``item`` within the Hamming radius.

    Two fingerprints within the radius have at least one block that differs by at most one bit, so
    items are indexed by each block and all of its single-bit variants.
    """
    bit_blocks = simhash.split_bit_blocks(radius // 2 + 1)
    counters = [
        total.alias(name) for name, total in simhash.vote_counters("feature").items()
    ]
    item_fingerprints = snapshot(
        features.groupBy("item", "item_id", "size")
        .agg(*counters)
        .select("item", "item_id", "size", simhash.majority_fingerprint().alias("near"))
    )
    index = (
        item_fingerprints.select("size", "near")
        .distinct()
        .withColumn("block", F.explode(simhash.keys_within_one_bit("near", bit_blocks)))
        .select(F.xxhash64("size", "block").alias("key"), "near")
    )
    probe_keys = simhash.block_keys(
        "probe.fingerprint", [*map(simhash.mask, bit_blocks)]
    )
    keyed_probes = probes.withColumn("block", F.explode(probe_keys)).select(
        "probe", F.xxhash64("probe.size", "block").alias("key")
    )
    return (
        lookup_join(keyed_probes, index, "key", spread_by="probe", how="inner")
        .filter(simhash.hamming_distance("probe.fingerprint", "near") <= radius)
        .select("probe", "probe.size", "near")
        .distinct()
        .join(item_fingerprints, ["size", "near"])
        .select("probe", "item", "item_id")
    )


def _find_best_windows(
    candidate_steps: DataFrame, features: DataFrame, similarity: float
) -> DataFrame:
    """Score candidate strips by exact similarity and return the best window for each match."""
    join_key = F.struct("item", "feature").alias("key")
    feature_lookup = features.select(join_key, F.lit(1).alias("wanted"))
    overlap = F.sum(F.col("sign") * F.col("wanted")).over(
        _preceding_steps_window("item")
    )
    start_word = F.expr("greatest(least(start, strip.total - strip.size), 0)")
    end_word = start_word + F.expr("least(strip.size, strip.total) + strip.width - 1")
    best_window = F.expr(
        "max(struct(similarity, -start_word AS early, start_word, end_word))"
    )
    return (
        lookup_join(
            candidate_steps.select("*", join_key),
            feature_lookup,
            "key",
            spread_by="strip",
        )
        .withColumn("similarity", overlap / F.col("strip.size"))
        .filter((F.col("sign") < 0) & (F.col("similarity") >= similarity))
        .withColumns({"start_word": start_word, "end_word": end_word})
        .groupBy("strip.doc_id", "item_id")
        .agg(best_window.alias("best"))
        .select(
            "doc_id", "item_id", "best.similarity", "best.start_word", "best.end_word"
        )
    )
