"""Product id parsing, random generation and storage location lookup."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmill.functions.numbers import floor_divide
from cardmill.functions.text import strip

# The inclusive id range sampled by random probing.
MIN_PROBED_ID = 800_000
MAX_PROBED_ID = 500_000_000

# The marketplace shards its cards by volume and, within a volume, by part.
IDS_PER_VOLUME = 100_000
IDS_PER_PART = 1_000

# The last volume on each of the storage hosts 1 to 31. Host 32 has all later volumes.
HOST_BOUNDS = (
    143,
    287,
    431,
    719,
    1007,
    1061,
    1115,
    1169,
    1313,
    1601,
    1655,
    1919,
    2045,
    2189,
    2405,
    2621,
    2837,
    3053,
    3269,
    3485,
    3701,
    3917,
    4133,
    4349,
    4565,
    4877,
    5189,
    5501,
    5813,
    6125,
    6437,
)
# Fallback hosts are offsets from the host estimated by assuming evenly distributed volumes.
VOLUMES_PER_HOST = 160
FALLBACK_OFFSETS = (0, -1, 1, -2, 2)
# The hosts to try for a negative volume, which no range covers.
HOSTS_FOR_NEGATIVE_VOLUME = (9, 1, 2)


def resolve_id(text: Column | str) -> Column:
    """Extract the product id from a number, label or URL, using its first sequence of digits.

    Return null if there are no digits, if they overflow 64 bits or if the text is all zeros.
    """
    digits = F.regexp_substr(text, F.lit("[0-9]+"))
    return F.when(~strip(text).rlike(r"\A0+\z"), digits.try_cast("long"))


def random_id(sample_index: Column | str, seed: int, low: int, high: int) -> Column:
    """Sample a uniform id from ``sample_index`` and ``seed``, so task retries are deterministic."""
    return (
        F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), sample_index), F.lit(high - low + 1)
        )
        + low
    )


def volume(product_id: Column) -> Column:
    """Return the storage volume of an id."""
    return floor_divide(product_id, IDS_PER_VOLUME)


def part(product_id: Column) -> Column:
    """Return the storage part of an id."""
    return floor_divide(product_id, IDS_PER_PART)


def primary_host(vol: Column, bounds: Sequence[int] = HOST_BOUNDS) -> Column:
    """Return the host whose range contains ``vol``, from its sorted position among ``bounds``."""
    bounds_array = F.expr(f"array({', '.join(f'{bound:d}L' for bound in bounds)})")
    return F.array_position(
        F.sort_array(F.concat(bounds_array, F.array(vol))), vol
    ).cast("int")


def host_candidates(vol: Column, primary: Column, host_count: int) -> Column:
    """Return the distinct hosts to try for a volume, most likely first."""
    estimated_host = F.greatest(F.ceil(vol / VOLUMES_PER_HOST), F.lit(1))
    candidates = F.array(
        primary, *[estimated_host + offset for offset in FALLBACK_OFFSETS]
    )
    hosts = F.array_intersect(candidates, F.sequence(F.lit(1), F.lit(host_count))).cast(
        "array<int>"
    )
    return F.when(vol < 0, F.lit(list(HOSTS_FOR_NEGATIVE_VOLUME))).otherwise(hosts)
