"""Arrow and NumPy helpers for the work that operators do inside a task."""

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays are many times the size of their text, so a task takes this much at a time.
SLICE_BYTES = 2**20


def cuts(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows, each of a total size of at most ``limit`` plus its last row."""
    if len(sizes):
        starts = np.flatnonzero(
            np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
        )
        yield from pairwise([*starts.tolist(), len(sizes)])


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``limit`` bytes. No text is cut."""
    for start, end in cuts(pc.binary_length(texts).to_numpy(), limit):
        yield texts[start:end]


def row_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, per_row: int = 0
) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices of about ``limit`` bytes: those of ``text``, and ``per_row`` more."""
    for batch in batches:
        for start, end in cuts(
            pc.binary_length(batch["text"]).to_numpy() + per_row, limit
        ):
            yield batch.slice(start, end - start)
    _release_memory()


def _release_memory() -> None:
    """A worker outlives its task, and its allocators would keep what other stages need."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these sizes starts, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each start and size, concatenated."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these sizes, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null binary values, one after the other, and their offsets."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The lists that ``offsets`` cut out of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def chain(hashes: np.ndarray, more: np.ndarray | int) -> np.ndarray:
    """A hash of each hash together with a further non-negative integer."""
    return splitmix64(
        hashes * np.uint64(0x9E3779B97F4A7C15) + np.asarray(more).astype(np.uint64)
    )


@dataclass(frozen=True)
class Words:
    """The words between ASCII white space of some texts, as codes into their distinct words."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        empty = np.flatnonzero(codes == pc.index(coded.dictionary, "").as_py())
        offsets = split.offsets.to_numpy().astype(np.int64)
        return cls(
            coded.dictionary,
            np.delete(codes, empty),
            offsets - empty.searchsorted(offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        spellings = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, spellings), np.uint64)[
            self.codes
        ]

    def joined(self, places: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """The words at ``places``, joined by spaces into texts of ``sizes`` words."""
        spelled = self.distinct.cast(pa.string()).take(self.codes[places])
        return pc.binary_join(list_array(spelled, sizes_to_offsets(sizes)), " ")


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every place, a hash of the ``width`` hashes from there on; zeros follow the last."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        padded = chain(padded[:-step], padded[step:])
        covered += step
    return padded


class IntegerMap:
    """A hash table from non-negative integers to integers that looks up whole arrays at once."""

    def __init__(self) -> None:
        self.size = 0
        self._keys = np.full(2**10, -1)
        self._values = np.zeros(2**10, np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, which is 0 if it is absent, and the places of the absent keys."""
        slots, absent = self._find(keys)
        return self._values[slots], absent

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store distinct keys that are all absent."""
        self.size += len(keys)
        if 3 * self.size > len(self._keys):
            used = self._keys >= 0
            slots = 2 ** (3 * self.size).bit_length()
            keys = np.append(self._keys[used], keys)
            values = np.append(self._values[used], values)
            self._keys, self._values = np.full(slots, -1), np.zeros(slots, np.int64)
        while len(keys):
            slots, _ = self._find(keys)
            self._keys[slots] = keys
            placed = self._keys[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By linear probing, each key's slot or else a free one; and which keys are absent."""
        mask = len(self._keys) - 1
        slots = (keys * 0x2545F4914F6CDD1D >> (64 - mask.bit_length())) & mask
        found = self._keys[slots]
        probing = np.flatnonzero((found != keys) & (found >= 0))
        while len(probing):
            slots[probing] = further = (slots[probing] + 1) & mask
            found[probing] = there = self._keys[further]
            probing = probing[(there != keys[probing]) & (there >= 0)]
        return slots, np.flatnonzero(found < 0)
