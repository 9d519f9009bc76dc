"""Wide SimHash fingerprints and LSH bucketing for finding near-duplicate lines.

A fingerprint has 252 bits, each the majority vote of the line's distinct words. Short words, which
are common to all lines of a language, get half weight. The bits are permuted and split into
*blocks*, and lines that match on a block form a *bucket*. By the pigeonhole principle, two lines
match on some block if their Hamming distance is less than the number of blocks per permutation.
Beyond that, the collision probability decreases with distance.

Bucket size never affects which lines are linked. Two techniques limit the comparisons per line:

* Blocks widen as the corpus grows, to limit collisions between unrelated lines. The block count
  grows too, so that recall is the same as in a small corpus.
* In a bucket that is still skewed, for example by templated lines, a line is compared only with
  those that share one of its rarest words. It is indexed on one more word than its allowed edits,
  so similar lines always share one (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
"""

import math
import random
from dataclasses import dataclass
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm.simhash import hamming_distance
from cardmill.plans.joins import lookup_join
from cardmill.sources.storage import Location
from cardmill.sources.tables import write_and_count, write_table

# Buckets with more lines than this are treated as skewed.
BUCKET_LINES = 256
# The candidate search is quadratic in bucket size. Larger buckets skip it and keep all entries.
SEARCHED_LINES = 4_096
# Number of blocks whose fingerprints are shuffled in one pass, to limit peak disk usage.
BLOCKS_PER_PASS = 6

FINGERPRINT_COLUMNS = [f"print_{i}" for i in range(4)]
SIGNATURE_COLUMNS = ["node", "length", "parity", *FINGERPRINT_COLUMNS]
BUCKET_ENTRY_COLUMNS = ["bucket", "block", "rank", *SIGNATURE_COLUMNS]

_WORD_BITS = 20
_SHORT_WORD_LENGTH = 3
# The sign bit of each long stays clear, so that sums of packed counters cannot overflow.
_LONG_BITS = 63
_FINGERPRINT_BITS = _LONG_BITS * len(FINGERPRINT_COLUMNS)
_TYPICAL_WIDTH = 16
# A bucket group holds 2**6 buckets, so it averages at most half of ``SEARCHED_LINES`` lines.
_BUCKET_GROUP_BITS = 6
# Bucket hash bits beyond the block width. Each additional byte adds a sort pass.
_SPARE_BITS = 11
# Minimum per-block collision probability for two lines at the threshold in a small corpus.
_MIN_PROBABILITY = 0.025
# Target mean bucket size. Comparing two fingerprints is far cheaper than shuffling one.
_MEAN_BUCKET_LINES = 32
# Blocks are added to keep recall constant across widths for lines with this fraction of equal bits.
_AGREEMENT = 0.9


@dataclass(frozen=True)
class Blocks:
    """A layout of ``count`` blocks, each of ``width`` bits."""

    count: int
    width: int

    @classmethod
    def for_lines(cls, lines: int, min_count: int, similarity: float) -> "Blocks":
        """Choose a layout for the given line count. A low ``similarity`` needs narrow blocks."""
        width = _TYPICAL_WIDTH
        while (
            1 - _expected_bit_difference_rate(similarity)
        ) ** width < _MIN_PROBABILITY:
            width -= 1
        extra_bits = max(
            0, math.ceil(math.log2(max(lines, 1) / _MEAN_BUCKET_LINES)) - width
        )
        return cls(math.ceil(min_count / _AGREEMENT**extra_bits), width + extra_bits)

    def masks(self) -> list[int]:
        """Return the bit mask of each block."""
        masks = []
        for block in range(self.count):
            seed, position = divmod(block, _FINGERPRINT_BITS // self.width)
            bits = random.Random(seed).sample(
                range(_FINGERPRINT_BITS), _FINGERPRINT_BITS
            )[position * self.width :]
            masks.append(sum(1 << bit for bit in bits[: self.width]))
        return masks


def word_codes(words_col: str) -> Column:
    """Encode each word as a 20-bit hash, with the lowest bit set unless the word is short."""
    code = (
        f"hash(word) & {2**_WORD_BITS - 2} | int(length(word) > {_SHORT_WORD_LENGTH})"
    )
    return F.expr(f"transform({words_col}, word -> {code})")


def fingerprints(lines: DataFrame) -> DataFrame:
    """Compute :data:`SIGNATURE_COLUMNS` from each line's ``node``, ``length`` and ``words``.

    ``words`` must hold :func:`word_codes`. Each distinct word also flips one bit of ``parity``.
    """
    is_short = F.col("length") < 2**8
    return _sum_bit_votes(lines.filter(is_short), 9, 8).union(
        _sum_bit_votes(lines.filter(~is_short), _WORD_BITS + 1, 3)
    )


def _sum_bit_votes(
    lines: DataFrame, counter_bits: int, words_per_row: int
) -> DataFrame:
    """Aggregate SimHash votes, packing several counters of ``counter_bits`` bits into each sum.

    Updating a sum costs more than computing a vote, so each row batches ``words_per_row`` words.
    Adding ``bias`` sets a counter's top bit exactly when it holds more than half the votes.
    """

    def expand(template: str) -> list[str]:
        return [template.replace("#", str(i)) for i in range(words_per_row)]

    def build_sum(template: str) -> str:
        return f"sum({' + '.join(expand(template))})"

    low_bits = sum(1 << bit for bit in range(0, _LONG_BITS, counter_bits))
    weights = expand("if(word_# < 0, 0L, 1L + (word_# & 1)) AS weight_#")
    hashes = [
        expand(f"xxhash64(word_#, {seed}) AS hash_#_{column}")
        for seed, column in enumerate(FINGERPRINT_COLUMNS)
    ]
    votes = {
        f"{column}_{n}": f"((hash_#_{column} >> {n}) & {low_bits}L)"
        for column in FINGERPRINT_COLUMNS
        for n in range(counter_bits)
    }
    sums = [
        f"{build_sum(f'{vote} * weight_#')} AS {name}" for name, vote in votes.items()
    ]
    bias = f"({2 ** (counter_bits - 1) - 1} - {build_sum('weight_#')} DIV 2) * {low_bits}L AS bias"
    parity_flips = " ^ ".join(expand("(least(weight_#, 1L) << ((word_# >> 1) & 63))"))

    def build_majority(column: str) -> str:
        top_bits = (
            f"((({column}_{n} + bias) >> {counter_bits - 1 - n}) & {low_bits << n}L)"
            for n in range(counter_bits)
        )
        return f"{' | '.join(top_bits)} AS {column}"

    return (
        lines.select("node", "length", F.array_distinct("words").alias("words"))
        .selectExpr(
            "*", f"explode(sequence(0, size(words) - 1, {words_per_row})) AS start"
        )
        .selectExpr(
            "node", "length", *expand("coalesce(get(words, start + #), -1) AS word_#")
        )
        .selectExpr("*", *weights, *chain(*hashes))
        .groupBy("node", "length")
        .agg(*map(F.expr, [*sums, bias, f"bit_xor({parity_flips}) AS parity"]))
        .selectExpr(
            "node", "length", "parity", *map(build_majority, FINGERPRINT_COLUMNS)
        )
    )


def allowed_edits(length: Column, similarity: float) -> Column:
    """Return the maximum word edits for a similar pair whose longer line has ``length`` words."""
    return (length * (1 - similarity) + 1e-9).cast("int")


def _expected_bit_difference_rate(similarity: float) -> float:
    return math.acos(similarity) / math.pi


def hamming_radius(similarity: float) -> int:
    """Return the expected Hamming distance at the threshold plus 3.5 standard deviations."""
    rate = _expected_bit_difference_rate(similarity)
    return int(
        _FINGERPRINT_BITS * rate
        + 3.5 * math.sqrt(_FINGERPRINT_BITS * rate * (1 - rate))
    )


def is_candidate_pair(one: str, other: str, similarity: float) -> Column:
    """Check whether two signatures are close enough to warrant comparing their words.

    ``one`` and ``other`` are column prefixes. A word substitution flips at most two parity bits,
    and an insertion at most one.
    """
    lengths = F.col(f"{one}length"), F.col(f"{other}length")
    max_edits = allowed_edits(F.greatest(*lengths), similarity)
    length_diff = F.abs(lengths[0] - lengths[1])
    within_radius = sum(
        hamming_distance(f"{one}{name}", f"{other}{name}")
        for name in FINGERPRINT_COLUMNS
    ) <= hamming_radius(similarity)
    parity_distance = hamming_distance(f"{one}parity", f"{other}parity")
    return (
        within_radius
        & (length_diff <= max_edits)
        & (parity_distance + length_diff <= 2 * max_edits)
    )


def passes_positional_filter(one: str, other: str, similarity: float) -> Column:
    """Check whether two bucket entries pass the positional filter and :func:`is_candidate_pair`.

    If the entries are for the rarest word both lines share, then none of a line's ``rank`` rarer
    words are shared, so its remaining words must include all the unedited ones.
    """
    max_length = F.greatest(f"{one}length", f"{other}length")
    suffix_lengths = [
        F.col(f"{side}length") - F.col(f"{side}rank") for side in (one, other)
    ]
    has_enough_words = F.least(*suffix_lengths) >= max_length - allowed_edits(
        max_length, similarity
    )
    return has_enough_words & is_candidate_pair(one, other, similarity)


def first_shared_block(one: str, other: str, blocks: Blocks) -> Column:
    """Return the index of the first block shared by the signatures with these column prefixes."""
    masks = (
        f"array({', '.join(f'{part}L' for part in _parts(mask))})"
        for mask in blocks.masks()
    )
    column_diffs = (
        f"(({one}{name} ^ {other}{name}) & mask[{i}])"
        for i, name in enumerate(FINGERPRINT_COLUMNS)
    )
    block_diffs = (
        f"transform(array({', '.join(masks)}), mask -> {' | '.join(column_diffs)})"
    )
    return F.expr(f"array_position({block_diffs}, 0L) - 1")


def candidate_bucket_entries(
    lines: DataFrame,
    signatures: DataFrame,
    blocks: Blocks,
    similarity: float,
    work_dir: Location,
) -> DataFrame:
    """Return bucket entries that cover all similar candidate pairs matching on a ``block``.

    ``signatures`` holds the :func:`fingerprints` of a subset of ``lines``, and the result has
    :data:`BUCKET_ENTRY_COLUMNS`. An entry is kept if it passes :func:`is_candidate_pair` with
    another line in its bucket. Skewed buckets are never truncated: they are split by rare words,
    and sub-buckets that are still skewed keep all their entries.
    """

    def build_entries(block_ids: range) -> DataFrame:
        return _assign_buckets(
            signatures.withColumn("block", F.explode(F.lit(list(block_ids)))), blocks
        )

    candidates = []
    num_passes = math.ceil(blocks.count / BLOCKS_PER_PASS)
    entries = build_entries(range(blocks.count))
    oversized_buckets, num_buckets = _find_oversized_buckets(entries, blocks, work_dir)
    for pass_index in range(num_passes):
        pass_entries = build_entries(range(pass_index, blocks.count, num_passes))
        pass_entries = (
            _filter_by_buckets(pass_entries, "left_anti", oversized_buckets)
            if num_buckets
            else pass_entries
        )
        pass_entries = _in_company(pass_entries, similarity)
        candidates.append(
            write_table(pass_entries, work_dir / f"pass-{pass_index}", hashes=True)
        )
    if num_buckets:
        oversized_entries = _filter_by_buckets(entries, "left_semi", oversized_buckets)
        candidates.append(
            write_table(oversized_entries, work_dir / "unsearched", hashes=True)
        )

    initial_columns = {
        "block": F.pmod("bucket", F.lit(2 ** blocks.count.bit_length())),
        "rank": F.lit(0),
    }
    candidates = (
        reduce(DataFrame.union, candidates)
        .withColumns(initial_columns)
        .select(BUCKET_ENTRY_COLUMNS)
    )
    skewed_buckets, num_buckets = write_and_count(
        _crowded(candidates), work_dir / "crowded"
    )
    if num_buckets:
        skewed_entries = _filter_by_buckets(candidates, "left_semi", skewed_buckets)
        candidates = _filter_by_buckets(candidates, "left_anti", skewed_buckets)
        rebucketed = _rebucket_by_rare_words(
            skewed_entries, lines, similarity, work_dir
        )
        still_skewed = write_table(_crowded(rebucketed), work_dir / "still-crowded")
        candidates = candidates.union(
            _in_company(
                _filter_by_buckets(rebucketed, "left_anti", still_skewed), similarity
            )
        )
        candidates = candidates.union(
            _filter_by_buckets(rebucketed, "left_semi", still_skewed)
        )
    return write_table(candidates, work_dir / "seats", hashes=True)


def _find_oversized_buckets(
    seats: DataFrame, blocks: Blocks, work_dir: Location
) -> tuple[DataFrame, int]:
    """Return skewed buckets, including all with over :data:`SEARCHED_LINES` lines, and their count.

    Bucket cardinality is too high to count entries per bucket cheaply. Entries are first counted
    per bucket group (``shelf``), and then per bucket only within the oversized groups.
    """
    group_key_bits = blocks.count.bit_length() + max(
        0, blocks.width - _BUCKET_GROUP_BITS
    )
    seats = seats.selectExpr(
        "bucket", "node", f"bucket & {2**group_key_bits - 1}L AS shelf"
    )
    oversized_groups = (
        seats.groupBy("shelf")
        .count()
        .filter(F.col("count") > SEARCHED_LINES)
        .select("shelf")
    )
    oversized_groups, num_groups = write_and_count(
        oversized_groups, work_dir / "shelves"
    )
    if not num_groups:
        return seats.select("bucket").filter(F.lit(False)), 0
    group_entries = lookup_join(
        seats, oversized_groups, "shelf", spread_by="node", how="left_semi"
    )
    return write_and_count(_crowded(group_entries), work_dir / "overfull")


def _parts(mask: int) -> list[int]:
    return [
        mask >> i * _LONG_BITS & 2**_LONG_BITS - 1
        for i in range(len(FINGERPRINT_COLUMNS))
    ]


def _assign_buckets(seats: DataFrame, blocks: Blocks) -> DataFrame:
    """Replace each entry's ``block`` with a ``bucket`` key whose low bits hold the block index."""
    keys = [
        f"{name} & array({', '.join(f'{part}L' for part in parts)})[block]"
        for name, parts in zip(FINGERPRINT_COLUMNS, zip(*map(_parts, blocks.masks())))
    ]
    key_hash = f"xxhash64({', '.join(keys)}) & {2 ** (blocks.width + _SPARE_BITS) - 1}L"
    bucket = f"(({key_hash}) << {blocks.count.bit_length()}) | block AS bucket"
    # Spark reads all saved columns as nullable. Coalescing avoids null checks in every comparison.
    return seats.selectExpr(
        bucket, *(f"coalesce({name}, 0) AS {name}" for name in SIGNATURE_COLUMNS)
    )


def _rebucket_by_rare_words(
    seats: DataFrame, lines: DataFrame, similarity: float, work_dir: Location
) -> DataFrame:
    """Explode each entry into one sub-bucket for each of its line's rarest words.

    At most :func:`allowed_edits` of a line's words can be missing from a similar line. Indexing one
    more than that guarantees both lines an entry for their rarest shared word. Each repeat of a word
    in a line is a separate token, so even common words can distinguish a line from its template.
    """
    seats = write_table(seats.drop("rank"), work_dir / "crowds", hashes=True)
    node_ids = seats.select("node").distinct()
    words = (
        lookup_join(lines, node_ids, "node", spread_by="node", how="left_semi")
        .select("node", F.explode("words").alias("word"))
        .groupBy("node", "word")
        .agg(F.sequence(F.lit(1), F.count("*")).alias("uses"))
        .select("node", "word", F.explode("uses").alias("use"))
        .selectExpr("node", f"(use << {_WORD_BITS}) | word AS word")
    )
    words = write_table(words, work_dir / "words")
    words_by_rarity = (
        lookup_join(words, words.groupBy("word").count(), "word", spread_by="node")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "words"
            )
        )
    )
    prefix_words = F.slice("words", 1, allowed_edits(F.col("length"), similarity) + 1)
    rebucketed = (
        seats.join(words_by_rarity.hint("merge"), "node")
        .select("*", F.posexplode(prefix_words).alias("rank", "word"))
        .withColumn("bucket", F.xxhash64("bucket", "word"))
    )
    return write_table(
        rebucketed.select(BUCKET_ENTRY_COLUMNS), work_dir / "divided", hashes=True
    )


def _filter_by_buckets(seats: DataFrame, how: str, buckets: DataFrame) -> DataFrame:
    return lookup_join(seats, buckets, "bucket", spread_by="node", how=how)


def _crowded(seats: DataFrame) -> DataFrame:
    return (
        seats.groupBy("bucket")
        .count()
        .filter(F.col("count") > BUCKET_LINES)
        .select("bucket")
    )


def _in_company(seats: DataFrame, similarity: float) -> DataFrame:
    """Keep entries that form a candidate pair with another line in the same bucket.

    Both sides of the semi join reuse one shuffle, and each entry's search stops at its first match.
    A sort-merge join keeps a bucket's lines contiguous, whereas a hash join would incur a cache
    miss on every comparison.
    """
    # Catalyst cannot push the join through a generator, which keeps both sides' plans identical.
    seats = seats.select(F.inline(F.array(F.struct(*seats.columns))))
    same_bucket = F.expr("one.bucket = other.bucket AND one.node != other.node")
    others = seats.alias("other").hint("merge")
    return seats.alias("one").join(
        others, same_bucket & is_candidate_pair("one.", "other.", similarity), "semi"
    )
