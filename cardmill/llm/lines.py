"""Fuzzy line deduplication across a corpus, with built-in DataFrame functions only.

1. Normalise each line to its lower-cased words.
2. Reduce exact duplicates to their first occurrence, so boilerplate is searched only once.
3. Compute a SimHash for each remaining line, and bucket lines that match on a block of bits;
   see :mod:`cardmill.llm.line_blocks`.
4. Link lines in a bucket if their edit similarity meets the threshold. Connected components need
   only a spanning set of edges, so each line is first compared with a few neighbours and hubs. Only
   lines outside a bucket's largest component are then compared with the rest of the bucket, which
   gives the same components as an all-pairs comparison.
5. Keep the first occurrence in each connected component.
"""

from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.errors import ConfigurationError
from cardmill.llm.corpus import (
    WORD_CHARACTER,
    join_packed_docs,
    sanitized_text,
    workspace,
)
from cardmill.llm.line_blocks import (
    SIGNATURE_COLUMNS,
    Blocks,
    allowed_edits,
    fingerprints,
    first_shared_block,
    passes_positional_filter,
    is_candidate_pair,
    candidate_bucket_entries,
    word_codes,
)
from cardmill.llm.stars import star_components
from cardmill.plans.evaluation import evaluate_once, let, unchecked_arithmetic
from cardmill.plans.joins import lookup_join
from cardmill.plans.partitioning import spread
from cardmill.sources.storage import Location
from cardmill.sources.tables import snapshot, write_and_count, write_table

# Buckets with more lines than this are salted into slices of this size, spread across tasks.
SLICE_LINES = 256
# Lines of up to this many words store them in each bucket entry and are compared within the join.
CARRIED_WORDS = 256

_CHUNK_WORDS = 1_000
_SHORT_CHUNK_WORDS = 16
# Match whole runs of space-separated words, since per-match overhead far exceeds per-character
# cost. Listing ASCII characters explicitly avoids Unicode table lookups for them.
_PHRASE = f"{WORD_CHARACTER}[[{ascii_lowercase}{digits} ]{WORD_CHARACTER}]*(?<! )"


def duplicate_lines(
    docs: DataFrame, *, similarity: float = 0.8, blocks: int = 20
) -> DataFrame:
    """Return the ``key`` of each document with duplicate lines and the ``line_numbers`` to drop.

    Lines are split on line feeds and numbered from 0. Two lines are linked only if
    ``1 - word edits / words in the longer line`` is at least ``similarity``, so there are no false
    positive links. Occurrences are ordered by ``doc_id`` (nulls last), then by line number.

    Exact duplicates are always linked. Near duplicates must share a block: with the defaults,
    recall is over 99% for pairs that differ in one word out of 50, about 97% for one in 20, 80% for
    one in 10 and 40% for one in 5. Doubling ``blocks`` squares the miss rate and doubles the search
    cost. Recall is lower for lines with few distinct words.

    Lines without letters or digits are never dropped, so null and empty texts are unaffected. Rows
    with the same id and text count as one document and lose the same lines; rows that share only an
    id are different documents. Lines are compared in full, regardless of length. Other columns are
    ignored, whatever their names, and an empty input returns no rows.
    """
    if not 0 < similarity <= 1 or blocks < 1:
        raise ConfigurationError(
            "Similarity must be above 0 and at most 1, with a block or more"
        )
    with workspace(docs.sparkSession) as work_dir:
        occurrences = write_table(
            _occurrences(docs), work_dir / "occurrences", hashes=True
        )
        with unchecked_arithmetic(docs.sparkSession):
            return snapshot(_find_duplicates(occurrences, similarity, blocks, work_dir))


def drop_lines(
    docs: DataFrame,
    lines: DataFrame,
    *,
    keep_emptied: bool = True,
    report_as: str | None = None,
) -> DataFrame:
    """Remove the :func:`duplicate_lines` from ``text``, leaving the rest of ``docs`` unchanged.

    A null text stays null. If ``keep_emptied`` is false, rows left blank by the removal are dropped.
    ``report_as`` names an extra column that lists the removed line numbers.
    """

    def join_remaining_lines(text_lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), "line_numbers"
        )
        return F.array_join(
            F.transform(remaining_indices, lambda i: text_lines[i]), "\n"
        )

    is_unchanged = F.col("line_numbers").isNull()
    remaining_text = F.when(is_unchanged, F.col("row.text")).otherwise(
        let(F.split("row.text", "\n"), join_remaining_lines)
    )
    deduplicated = evaluate_once(
        join_packed_docs(docs, _document_key(), lines), "rest", remaining_text
    )
    if not keep_emptied:
        deduplicated = deduplicated.filter(is_unchanged | F.col("rest").rlike(r"\S"))
    row = F.col("row").withField("text", F.col("rest"))
    if report_as:
        row = row.withField(report_as, F.coalesce("line_numbers", F.array()))
    return deduplicated.select(row.alias("row")).select("row.*")


def _document_key() -> Column:
    """Build a sortable document key that distinguishes different texts with the same id."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("doc_id"),
        F.hash(sanitized_text()).alias("variant"),
    )


def _occurrences(docs: DataFrame) -> DataFrame:
    """Return a ``node`` id, ``place``, ``digest`` and hashed ``words`` for each line with words."""
    lines = docs.select(
        _document_key().alias("key"), F.split(sanitized_text(), "\n").alias("lines")
    ).select("key", F.posexplode_outer("lines").alias("line_number", "line"))
    phrases = F.array_join(
        F.regexp_extract_all(F.lower("line"), F.lit(_PHRASE), 0), " "
    )
    normalized = F.expr(
        "if(contains(phrases, '  '), regexp_replace(phrases, '  +', ' '), phrases)"
    )
    return (
        evaluate_once(lines, "phrases", phrases)
        .transform(evaluate_once, "folded", normalized)
        .filter("folded != ''")
        .select(
            F.monotonically_increasing_id().alias("node"),
            F.struct("key", "line_number").alias("place"),
            F.struct(
                F.xxhash64("folded").alias("a"), F.hash("folded").alias("b")
            ).alias("digest"),
            word_codes("split(folded, ' ')").alias("words"),
        )
        .withColumn("length", F.size("words"))
    )


def _find_duplicates(
    occurrences: DataFrame, similarity: float, blocks: int, work_dir: Location
) -> DataFrame:
    """Compute :func:`duplicate_lines` from materialised :func:`_occurrences`."""
    exact_duplicates = write_table(
        _find_exact_duplicates(occurrences, work_dir), work_dir / "repeats", hashes=True
    )
    duplicate_ids = exact_duplicates.select("node")
    distinct_lines = lookup_join(
        occurrences, duplicate_ids, "node", spread_by="node", how="left_anti"
    )

    max_match_length = F.floor((F.col("length") + 1e-6) / similarity)
    eligible_lines = distinct_lines.filter(
        allowed_edits(max_match_length, similarity) > 0
    )
    signatures, num_lines = write_and_count(
        fingerprints(eligible_lines), work_dir / "shapes", hashes=True
    )
    block_layout = Blocks.for_lines(num_lines, blocks, similarity)
    entries = candidate_bucket_entries(
        occurrences, signatures, block_layout, similarity, work_dir
    )
    return (
        exact_duplicates.select("place")
        .union(
            _find_near_duplicates(
                occurrences, entries, block_layout, similarity, work_dir
            )
        )
        .groupBy(F.col("place.key").alias("key"))
        .agg(F.sort_array(F.collect_set("place.line_number")).alias("line_numbers"))
    )


def _find_exact_duplicates(occurrences: DataFrame, work_dir: Location) -> DataFrame:
    """Return the ``node`` and ``place`` of each exact duplicate of an earlier line.

    Spark computes the minimum ``place`` with a sort-based aggregation. Most lines are unique, so
    they are filtered out first by counting on part of the digest, which needs no sort.
    """
    lines = occurrences.select(
        "node", "place", "digest", F.col("digest.a").alias("part")
    )
    repeated_hashes = lines.groupBy("part").count().filter("count > 1").select("part")
    candidates = lookup_join(
        lines, repeated_hashes, "part", spread_by="node", how="left_semi"
    )
    candidates = write_table(candidates.drop("part"), work_dir / "copies", hashes=True)
    first_occurrences = candidates.groupBy("digest").agg(F.min("place").alias("first"))
    candidates = lookup_join(candidates, first_occurrences, "digest", spread_by="node")
    return candidates.filter("place != first").select("node", "place")


def _find_near_duplicates(
    lines: DataFrame,
    seats: DataFrame,
    blocks: Blocks,
    similarity: float,
    work_dir: Location,
) -> DataFrame:
    """Return the ``place`` of each line in the same connected component as an earlier line."""
    node_ids = seats.select("node").distinct()
    nodes = lookup_join(lines, node_ids, "node", spread_by="node", how="left_semi")
    nodes = nodes.select(
        "node", "place", _encode_words_as_chars("words").alias("spelling")
    )
    nodes = write_table(nodes, work_dir / "nodes", hashes=True)

    neighbours = _neighbour_pairs(seats, similarity)
    initial_components = star_components(
        _verified(neighbours, nodes=nodes, similarity=similarity)
    )
    labelled = lookup_join(seats, initial_components, "node", spread_by="bucket")
    labelled = labelled.withColumn("label", F.coalesce("label", "node"))
    members = write_table(
        _multi_group_bucket_entries(labelled, nodes), work_dir / "members", hashes=True
    )
    cross_edges = _find_cross_group_edges(members, nodes, blocks, similarity)
    cross_edges, num_edges = write_and_count(cross_edges, work_dir / "bridges")
    components = (
        star_components(cross_edges.union(initial_components))
        if num_edges
        else initial_components
    )

    roots = components.select(F.col("label").alias("node"), "label").distinct()
    members = nodes.join(components.union(roots).hint("merge"), "node").select(
        "place", "label"
    )
    first_occurrences = members.groupBy("label").agg(F.min("place").alias("place"))
    return members.select("place").join(
        first_occurrences.hint("merge"), "place", "left_anti"
    )


def _neighbour_pairs(seats: DataFrame, similarity: float) -> DataFrame:
    """Pair each ``node`` with up to four ``partner`` candidates.

    Two are its minimum and maximum predecessors across buckets, which form two shallow forests that
    connect each other's trees. The other two are hubs of its largest buckets: the lines with the
    fewest rare words, which match even near duplicates that differ too much from their neighbours.
    """
    slice_counts = seats.groupBy("bucket").agg(
        F.ceil(F.count("*") / SLICE_LINES).alias("slices")
    )
    entries = lookup_join(
        seats, slice_counts.filter("slices > 1"), "bucket", spread_by="node"
    )
    # Salt multi-slice buckets twice, so that each round connects the slices of the other.
    salt_rounds = F.expr("explode(if(slices > 1, array(0, 1), array(0))) AS deal")
    slice_id = F.pmod(F.xxhash64("node", "bucket", "deal"), "slices")
    slice_window = Window.partitionBy("bucket", "deal", "slice").orderBy(
        "length", "turn"
    )
    unbounded_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entry = F.struct("rank", *SIGNATURE_COLUMNS)
    window_columns = {
        "other": F.lag(entry).over(slice_window),
        "hub": F.min(entry).over(unbounded_window),
        "size": F.count("*").over(unbounded_window) * F.col("slices"),
    }
    is_near_hub = F.expr("hub.node != node") & is_candidate_pair("", "hub.", similarity)
    partner_columns = {
        "other": F.when(
            passes_positional_filter("", "other.", similarity), F.col("other.node")
        ),
        "hub": F.when(is_near_hub, F.col("hub.node")),
        "size": F.when(is_near_hub, F.col("size")),
    }
    hubs = F.max_by("hub", "size"), F.max_by("hub", F.expr("size / (rank + 1)"))
    return (
        entries.fillna({"slices": 1})
        .select("*", salt_rounds)
        .withColumns({"slice": slice_id, "turn": F.xxhash64("node", "bucket")})
        .withColumns(window_columns)
        .withColumns(partner_columns)
        .groupBy("node")
        .agg(F.array(F.min("other"), F.max("other"), *hubs).alias("partners"))
        .select("node", F.explode("partners").alias("partner"))
        .filter("partner IS NOT NULL")
    )


def _multi_group_bucket_entries(seats: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return entries of multi-component buckets, with a ``slice`` and short lines' ``spelling``.

    A bucket's ``largest`` component is sliced separately, so its lines are never compared with
    each other.
    """
    mixed_buckets = (
        seats.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("label", F.struct("count", "label")).alias("largest"),
            F.ceil(F.max("count") / SLICE_LINES).alias("inner"),
            F.ceil((F.sum("count") - F.max("count")) / SLICE_LINES).alias("outer"),
        )
        .filter(F.col("outer") > 0)
    )
    members = lookup_join(seats, mixed_buckets, "bucket", spread_by="node", how="inner")
    in_largest = F.expr("label = largest")
    node_hash = F.xxhash64("node")
    # Slices of the largest component get negative ids.
    slice_id = F.when(in_largest, -1 - F.pmod(node_hash, "inner")).otherwise(
        F.pmod(node_hash, "outer")
    )
    short_lines = nodes.filter(F.length("spelling") <= CARRIED_WORDS).select(
        "node", "spelling"
    )
    return members.withColumn("slice", slice_id).join(
        short_lines.hint("merge"), "node", "left"
    )


def _find_cross_group_edges(
    members: DataFrame, nodes: DataFrame, blocks: Blocks, similarity: float
) -> DataFrame:
    """Return edges ``(a, b)`` connecting all components that have similar lines in the same bucket.

    One edge is enough to connect a line to the largest component, so its search of a slice stops at
    the first match. Lines that share several blocks are compared only in the first. For that
    component, only pairs with a line over :data:`CARRIED_WORDS` words are enumerated, and their
    words are joined in afterwards.
    """
    slice_ids = F.explode(F.sequence(-F.col("inner"), F.col("outer") - 1))
    probe_entries = members.filter("slice >= 0").withColumn("slice", slice_ids)
    is_candidate = passes_positional_filter("one.", "other.", similarity) & (
        F.col("one.block") == first_shared_block("one.", "other.", blocks)
    )
    max_edits = allowed_edits(F.greatest("one.length", "other.length"), similarity)
    encoded_lines = F.col("one.spelling"), F.col("other.spelling")
    is_similar = F.call_function("levenshtein", *encoded_lines, max_edits) >= 0

    largest_slice_filter = "slice < 0 AND spelling IS NOT NULL"
    linked_to_largest = _met(
        probe_entries.filter(largest_slice_filter),
        members.filter(largest_slice_filter),
        is_candidate,
        is_similar,
        "semi",
    )
    has_long_line = F.expr("one.spelling IS NULL OR other.spelling IS NULL")
    needs_comparison = F.when(F.col("one.slice") < 0, has_long_line).otherwise(
        F.expr("other.label < one.label")
    )
    pairs = _met(
        probe_entries,
        members,
        needs_comparison & is_candidate,
        has_long_line | is_similar,
        "inner",
    )
    pairs = pairs.selectExpr("one.node", "other.node AS partner")
    edges = _verified(pairs, nodes=nodes, similarity=similarity)
    return edges.union(linked_to_largest.select("label", "largest").distinct())


def _met(
    seats: DataFrame, others: DataFrame, candidate: Column, similar: Column, how: str
) -> DataFrame:
    """Join ``one`` to ``other`` on bucket and slice, evaluating ``similar`` only for candidates."""
    same_slice = F.expr("one.bucket = other.bucket AND one.slice = other.slice")
    is_match = F.when(candidate, similar).otherwise(False)
    return seats.alias("one").join(
        others.alias("other").hint("merge"), same_slice & is_match, how
    )


def _verified(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Return the ``(node, partner)`` pairs that meet ``similarity``, as edges ``(a, b)``."""
    encoded_lines = nodes.select("node", "spelling")
    encoded_pairs = (
        pairs.selectExpr("least(node, partner) AS a", "greatest(node, partner) AS b")
        .distinct()
        .join(encoded_lines.toDF("a", "first").hint("merge"), "a")
        .transform(spread, "b")
        .join(encoded_lines.toDF("b", "second").hint("merge"), "b")
    )
    is_similar = _is_within_edit_distance(F.col("first"), F.col("second"), similarity)
    return (
        evaluate_once(encoded_pairs, "similar", is_similar)
        .filter("similar")
        .select("a", "b")
    )


def _encode_words_as_chars(words_col: str) -> Column:
    """Encode each word as one character, so that the built-in edit distance counts word edits.

    Word codes map to the 2**20 supplementary code points, so about one pair of words in half a
    million collides and is treated as equal.
    """
    code_points = F.transform(
        words_col, lambda word: F.lpad(F.hex(word + 2**16), 8, "0")
    )
    return F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")


def _is_within_edit_distance(
    first: Column, second: Column, similarity: float
) -> Column:
    """Check the edit distance. Chunked upper bounds accept most duplicates in linear time."""
    length = F.greatest(F.length(first), F.length(second))
    max_edits = allowed_edits(length, similarity)
    loose_bound = _chunked_edit_distance(
        first, second, [_CHUNK_WORDS, _SHORT_CHUNK_WORDS]
    )
    tighter_bound = _chunked_edit_distance(first, second, [_CHUNK_WORDS])
    exact_distance = F.call_function("levenshtein", first, second, max_edits)
    return (
        (loose_bound <= max_edits)
        | ((length > _CHUNK_WORDS) & (tighter_bound <= max_edits))
        | (exact_distance >= 0)
    )


def _chunked_edit_distance(first: Column, second: Column, sizes: list[int]) -> Column:
    """Sum edit distances over chunks of length ``sizes[0]``, recursing with the remaining sizes."""
    if not sizes:
        return F.levenshtein(first, second)

    def count_chunk_edits(pair: Column) -> Column:
        edits = _chunked_edit_distance(pair[0], pair[1], sizes[1:])
        return F.when(pair[0] == pair[1], 0).otherwise(edits)

    def add_chunk_edits(acc: Column, start: Column) -> Column:
        chunks = [F.substring(line, start, sizes[0]) for line in (first, second)]
        return acc + let(F.array(*chunks), count_chunk_edits)

    length = F.greatest(F.length(first), F.length(second))
    return F.aggregate(
        F.sequence(F.lit(1), length, F.lit(sizes[0])), F.lit(0), add_chunk_edits
    )
