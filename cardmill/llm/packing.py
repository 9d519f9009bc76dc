"""Pack documents into fixed-length training sequences using the minimum bin slack heuristic.

Each document is split into full-length pieces and a shorter remainder. Packing depends only on
piece lengths, so the plan is built from a length histogram. Its size is bounded by the sequence
length, regardless of corpus size:

1. Start a sequence with the longest remaining piece. A subset-sum table, stored as an integer
   bitset, finds the best fit among the remaining lengths, and backtracking recovers their counts.
2. Repeat that *pattern* for as many sequences as the remaining pieces allow.
3. Concatenate the pieces that have no pattern within the slack limit, and split them again at
   sequence boundaries.

Spark then ranks the pieces by length, and the rank alone determines a piece's position. See Gupta
and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem", 1999.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.errors import ConfigurationError
from cardmill.llm import bpe
from cardmill.llm.batches import sizes_to_offsets
from cardmill.llm.corpus import broadcast_object
from cardmill.plans.ordering import with_position
from cardmill.sources.storage import PathLike, scratch_folder

SEQUENCE_TOKENS = 2048

_BYTES_PER_ID = 4


def pack_documents(
    docs: DataFrame,
    tokenizer: PathLike,
    end_id: int,
    *,
    capacity: int = SEQUENCE_TOKENS,
    max_slack: float = 0.01,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the token ids into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (within
    the sequence). Sequences are numbered from 0 and filled contiguously. ``max_slack`` limits the
    unused fraction of ``capacity`` in all but the last; at 1, no piece that fits a sequence is split.

    Null and empty texts produce only the end id, and long texts are never truncated. Rows with null
    or duplicate ids are packed too. Equal-length pieces are ordered by id and start, so the result
    is independent of partitioning. Other columns are ignored regardless of name, and empty input
    returns no rows.
    """
    if capacity < 1 or not 0 <= max_slack <= 1:
        raise ConfigurationError(
            "The capacity must be positive, and the slack between 0 and 1"
        )
    pieces = _materialize_pieces(
        _pieces(bpe.encode(docs, tokenizer, as_bytes=True), end_id, capacity)
    )
    length_counts = dict(pieces.groupBy("length").count().collect())
    plan = PackingPlan.of(length_counts, capacity, int(capacity * max_slack))
    broadcast_plan = broadcast_object(docs.sparkSession, plan)

    @F.arrow_udf("long")
    def rank_to_address(ranks: pa.Array) -> pa.Array:
        return pa.array(broadcast_plan.value.addresses(ranks.to_numpy()))

    sort_columns = ["length", "doc_id", "start", "variant", "piece"]
    ranked = with_position(pieces.select(*sort_columns), sort_columns)
    addresses = ranked.select("piece", rank_to_address("position").alias("address"))
    return _split_at_sequence_boundaries(
        pieces.join(addresses.hint("shuffle_hash"), "piece"), capacity
    )


def padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into one row per ``sequence_id``.

    ``ids`` holds ``n_tokens`` token ids followed by ``n_padding`` copies of ``pad_id``. Sequences
    are padded to ``capacity`` unless ``n_tokens`` is a power of two. ``offsets`` holds the start of
    each piece, for building attention masks.
    """
    n_tokens = F.col("n_tokens")
    n_padding = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens)
    padding = F.repeat(
        _token_id_to_bytes(pad_id).cast("string"), F.col("n_padding").cast("int")
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            ),
        )
        .withColumn("n_padding", n_padding)
        .select(
            "sequence_id",
            "n_tokens",
            "n_padding",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.concat_ws("", F.col("pieces.ids").cast("array<string>"), padding)
            .cast("binary")
            .alias("ids"),
        )
    )


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return how many pieces of each length maximise the total without exceeding ``capacity``.

    Bit ``n`` of the bitset is set if the lengths seen so far can sum to ``n``. Lengths are tried in
    descending order until there is an exact fit, which saves short pieces for later gaps.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in _binary_split_counts(length_counts, capacity):
        steps.append((length, count, reachable))
        reachable |= (reachable << length * count) & mask
        if reachable >> capacity:
            break

    selected = Counter()
    remaining = reachable.bit_length() - 1
    for length, count, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining & 1:
            selected[length] += count
            remaining -= length * count
    return selected


def _binary_split_counts(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Split each length's usable count into 1, 2, 4, ... so that subsets cover every possible count."""
    for length in sorted(
        (length for length in length_counts if length <= capacity), reverse=True
    ):
        usable = min(length_counts[length], capacity // length)
        count = 1
        while usable > 0:
            yield length, min(count, usable)
            usable, count = usable - count, 2 * count


@dataclass(frozen=True)
class PackingPlan:
    """A mapping from each piece's zero-based rank by length to its position in the output.

    An *address* is a global token offset across all sequences. Ranks are grouped into runs, with
    one entry per run in each array. A run is laid out in blocks of ``abreast`` contiguous pieces,
    with a new block starting every ``stride`` tokens.
    """

    first_rank: np.ndarray
    length: np.ndarray
    first_address: np.ndarray
    abreast: np.ndarray
    stride: np.ndarray

    @classmethod
    def of(
        cls, length_counts: Mapping[int, int], capacity: int, max_slack: int
    ) -> "PackingPlan":
        """Build a plan from a histogram of piece lengths."""
        remaining = dict(sorted(length_counts.items()))
        leftovers = []
        runs = []
        address = 0
        while remaining:
            longest = max(remaining)
            pattern = solve_subset_sum(
                remaining | {longest: remaining[longest] - 1}, capacity - longest
            )
            pattern[longest] += 1
            if capacity - sum(pattern.elements()) > max_slack:
                leftovers.append((longest, remaining.pop(longest)))
                continue
            repeats = min(
                remaining[length] // count for length, count in pattern.items()
            )
            offset = 0
            for length, count in sorted(pattern.items(), reverse=True):
                runs.append(
                    (length, address + offset, count, capacity, count * repeats)
                )
                offset += length * count
                remaining[length] -= count * repeats
                if not remaining[length]:
                    del remaining[length]
            address += capacity * repeats

        for length, count in leftovers:
            runs.append((length, address, 1, length, count))
            address += length * count
        *columns, run_sizes = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        return cls(sizes_to_offsets(run_sizes)[:-1], *columns)

    def addresses(self, ranks: np.ndarray) -> np.ndarray:
        """Return the start address of the piece at each rank."""
        run = self.first_rank.searchsorted(ranks, side="right") - 1
        block, index = np.divmod(ranks - self.first_rank[run], self.abreast[run])
        return (
            self.first_address[run]
            + block * self.stride[run]
            + index * self.length[run]
        )


def _token_id_to_bytes(token_id: int) -> Column:
    return F.lit(token_id.to_bytes(_BYTES_PER_ID, "little"))


def _slice_ids(start: Column, length: Column) -> Column:
    return F.substring(
        "ids",
        (start * _BYTES_PER_ID + 1).cast("int"),
        (length * _BYTES_PER_ID).cast("int"),
    )


def _pieces(encoded: DataFrame, end_id: int, capacity: int) -> DataFrame:
    """Append ``end_id`` and split each document into pieces of at most ``capacity`` tokens.

    ``variant`` distinguishes documents with the same id, and ``piece`` is a unique piece id.
    """
    start = F.col("start")
    doc_tokens = F.col("doc_tokens")
    length = F.least(doc_tokens - start, F.lit(capacity))
    return (
        encoded.withColumn("ids", F.concat("ids", _token_id_to_bytes(end_id)))
        .withColumn("doc_tokens", F.expr(f"octet_length(ids) DIV {_BYTES_PER_ID}"))
        .withColumn("variant", F.xxhash64("ids"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), doc_tokens - 1, F.lit(capacity)))
        )
        .withColumns({"length": length, "ids": _slice_ids(start, length)})
        .withColumn("piece", F.monotonically_increasing_id())
    )


def _materialize_pieces(pieces: DataFrame) -> DataFrame:
    """Write the pieces to temporary Parquet files and read them back.

    Uses zstd because half the bytes of a token id are zero, and removing them takes entropy coding.
    """
    spark = pieces.sparkSession
    path = str(scratch_folder(spark, "pieces"))
    pieces.write.parquet(path, compression="zstd")
    return spark.read.schema(pieces.schema).parquet(path)


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    """Split each piece into one row per sequence it overlaps (at most two), based on its ``address``."""
    sequence_ids_sql = (
        f"sequence(address DIV {capacity}, (address + length - 1) DIV {capacity})"
    )
    sequence_start = F.col("sequence_id") * capacity
    address = F.col("address")
    overlap_start = F.greatest(address, sequence_start)
    length = (
        F.least(address + F.col("length"), sequence_start + capacity) - overlap_start
    )
    return pieces.withColumn("sequence_id", F.explode(F.expr(sequence_ids_sql))).select(
        "doc_id",
        (F.col("start") + overlap_start - address).alias("start"),
        length.alias("length"),
        _slice_ids(overlap_start - address, length).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (overlap_start - sequence_start).alias("offset"),
    )
