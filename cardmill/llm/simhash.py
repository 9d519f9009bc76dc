"""64-bit SimHash fingerprints and pigeonhole blocking keys, using built-in column expressions."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 64

_HALF_BITS = BITS // 2


def vote_counters(hash_col: str, weight: str = "1") -> dict[str, Column]:
    """Return named aggregates that count per-bit votes over a column of 64-bit hashes.

    A ``weight`` of -1 subtracts a vote, so the aggregates also work as running sums. Each long
    packs two counters: bit ``i`` in the low half and bit ``i + 32`` in the high half.
    """
    vote_exprs = {
        bit: f"{weight} * (({hash_col} >> {bit}) & {2**_HALF_BITS + 1}L)"
        for bit in range(_HALF_BITS)
    }
    counters = {f"ones_{bit}": F.sum(F.expr(expr)) for bit, expr in vote_exprs.items()}
    return counters | {"votes": F.sum(F.expr(weight))}


def majority_fingerprint() -> Column:
    """Build the fingerprint by per-bit majority vote over the :func:`vote_counters` columns."""
    terms = []
    for bit in range(_HALF_BITS):
        bit_counts = {
            bit: f"(ones_{bit} & {2**_HALF_BITS - 1}L)",
            bit + _HALF_BITS: f"(ones_{bit} >> {_HALF_BITS})",
        }
        terms += [
            f"if({n} * 2 > votes, {_to_signed_long(1 << pos)}L, 0L)"
            for pos, n in bit_counts.items()
        ]
    return _or_all(terms)


def _or_all(terms: list[str]) -> Column:
    while len(terms) > 1:
        terms = [
            f"({left} | {right})"
            for left, right in zip(terms[::2], terms[1::2], strict=True)
        ]
    return F.expr(terms[0])


def hamming_distance(left_col: str, right_col: str) -> Column:
    """Return the number of bits that differ between two fingerprint columns."""
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))


def split_bit_blocks(n_blocks: int) -> list[range]:
    """Split the bit positions into ``n_blocks`` blocks of nearly equal size."""
    return [
        range(*bounds)
        for bounds in pairwise(BITS * i // n_blocks for i in range(n_blocks + 1))
    ]


def mask(*positions: range) -> int:
    """Return a signed 64-bit mask with only the given bit positions set."""
    return _to_signed_long(sum(1 << bit for block in positions for bit in block))


def block_keys(fingerprint: str, masks: list[int]) -> Column:
    """Return an array of join keys for the fingerprint, one per mask."""
    keys = (f"xxhash64({fingerprint} & {bitmask}L, {bitmask}L)" for bitmask in masks)
    return F.expr(f"array({', '.join(keys)})")


def keys_within_one_bit(fingerprint: str, blocks: list[range]) -> Column:
    """Return :func:`block_keys` for the fingerprint and every single-bit flip within each block."""
    keys = (
        f"xxhash64(({fingerprint} ^ {flip}L) & {mask(block)}L, {mask(block)}L)"
        for block in blocks
        for flip in [0, *(_to_signed_long(1 << bit) for bit in block)]
    )
    return F.expr(f"array({', '.join(keys)})")


def _to_signed_long(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)
