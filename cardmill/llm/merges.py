"""BPE merge rules, their precomputed lookup tables, and the encoders that apply them."""

import math
from collections.abc import Iterable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa

from cardmill.errors import ConfigurationError
from cardmill.llm.batches import (
    IntegerMap,
    flatten_binary,
    sizes_to_offsets,
    concat_ranges,
)
from cardmill.llm.vocabulary import BYTE_ALPHABET, TokenIds

# Short pieces are bucketed by the smallest buffer width that fits and merged in vectorised batches.
_BUFFER_WIDTHS = (0, 7, 11, 15, 23, 63)
_BUFFERS_PER_BATCH = 8_192


class MergeList:
    """The merge rules of a byte-level BPE model, expressed as token ids.

    Each merge must produce a new token from previously defined ones, as in any trained model.
    """

    def __init__(self, model: dict):
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ConfigurationError("The tokenizer must be plain byte-level BPE")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        if any(
            char not in vocab or char + suffix not in vocab for char in BYTE_ALPHABET
        ):
            raise ConfigurationError("The vocabulary must have a token for every byte")
        self.of_byte = [vocab[char] for char in BYTE_ALPHABET]
        self.of_last_byte = [vocab[char + suffix] for char in BYTE_ALPHABET]

        self.lengths = dict.fromkeys(self.of_byte + self.of_last_byte, 1)
        self.ranks: dict[tuple[int, int], int] = {}
        self.merges: list[tuple[int, int, int]] = []
        self._made_by: dict[int, int] = {}
        for merge in model["merges"]:
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = vocab[first]
            right = vocab[second]
            merged = vocab[first + second]
            inputs_defined = left in self.lengths and right in self.lengths
            if (
                not inputs_defined
                or merged in self.lengths
                or not self.stay_apart(left, right)
            ):
                raise ConfigurationError(
                    f"The merge of {first!r} and {second!r} is out of order"
                )
            self.ranks[left, right] = self._made_by[merged] = len(self.merges)
            self.merges.append((left, right, merged))
            self.lengths[merged] = self.lengths[left] + self.lengths[right]
        self.lookahead = self._sufficient_lookahead()

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Undoes their merges in reverse order, looking for a lower-rank merge across the boundary.
        """
        rank_limit = math.inf
        while self.ranks.get((left, right), math.inf) >= rank_limit:
            left_rank = self._made_by.get(left, -1)
            right_rank = self._made_by.get(right, -1)
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self.merges[left_rank][1]
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right = self.merges[right_rank][0]
            else:
                return True
        return False

    def _sufficient_lookahead(self) -> int:
        """Return a lookahead, in bytes, beyond which further input cannot change a token.

        Instability propagates left from the end of the input. It reaches a token only if that token
        can merge with the unstable one after it, and each step requires a higher-rank merge than
        the last. ``max_span`` maps each token to the longest unstable suffix it can start.
        """
        max_span = dict.fromkeys(self.lengths, 0)
        for left, right, merged in self.merges:
            max_span[left] = max_span[merged] = max(
                max_span[left], max_span[right] + self.lengths[left]
            )
        return max(max_span.values())

    def apply(self, symbols: list[int]) -> list[int]:
        """Apply all possible merges to single-byte tokens, lowest rank first, then left to right."""
        tokens: list[int | None] = [*symbols, None]
        ranks, lengths = self.ranks, self.lengths
        pair_ranks = enumerate(map(ranks.get, zip(symbols, symbols[1:])))
        heap = [(rank, pos) for pos, rank in pair_ranks if rank is not None]
        heapify(heap)
        prev_positions = list(range(-1, len(symbols)))
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = self.merges[rank]
            if tokens[pos] != left or tokens[pos + lengths[left]] != right:
                continue
            next_pos = pos + lengths[merged]
            tokens[pos], tokens[pos + lengths[left]], prev_positions[next_pos] = (
                merged,
                None,
                pos,
            )
            if (rank := ranks.get((tokens[prev_positions[pos]], merged))) is not None:
                heappush(heap, (rank, prev_positions[pos]))
            if (rank := ranks.get((merged, tokens[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return [token for token in tokens if token is not None]

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Yield the same tokens as :meth:`apply`, buffering only a small multiple of the lookahead."""
        symbols = iter(symbols)
        chunk_size = 4 * self.lookahead + 1
        buffer = list(islice(symbols, chunk_size))
        while chunk := list(islice(symbols, chunk_size)):
            emitted_bytes = 0
            for token in self.apply(buffer):
                if emitted_bytes + self.lengths[token] + self.lookahead > len(buffer):
                    break
                emitted_bytes += self.lengths[token]
                yield token
            buffer = buffer[emitted_bytes:] + chunk
        yield from self.apply(buffer)

    def encode_pieces(self, pieces: pa.Array) -> TokenIds:
        """Encode non-empty byte strings as token ids.

        Long pieces are streamed. Short pieces fit in a single buffer and need no lookahead, so
        they are merged in vectorised batches.
        """
        data, offsets = flatten_binary(pieces)
        sizes = np.diff(offsets)
        long_indices = np.flatnonzero(sizes > _BUFFER_WIDTHS[-1])
        streamed = [
            self._stream_piece(data[offsets[i] : offsets[i + 1]]) for i in long_indices
        ]
        order = [long_indices]
        parts = [TokenIds.from_arrow(pa.array(streamed, pa.list_(pa.int32())))]
        for prev_width, width in pairwise(_BUFFER_WIDTHS):
            bucket_indices = np.flatnonzero((sizes > prev_width) & (sizes <= width))
            for start in range(0, len(bucket_indices), _BUFFERS_PER_BATCH):
                order.append(
                    batch_indices := bucket_indices[start : start + _BUFFERS_PER_BATCH]
                )
                content = data[
                    concat_ranges(offsets[batch_indices], sizes[batch_indices])
                ]
                parts.append(
                    self._apply_to_buffers(content, sizes[batch_indices], width + 1)
                )
        return TokenIds.concatenate(parts).take(
            np.argsort(np.concatenate(order), kind="stable")
        )

    def _stream_piece(self, piece: np.ndarray) -> np.ndarray:
        prefix_ids = map(self.of_byte.__getitem__, piece[:-1].data)
        return np.fromiter(
            self.stream(chain(prefix_ids, [self.of_last_byte[piece[-1]]])), np.int32
        )

    @cached_property
    def _tables(self) -> tuple[IntegerMap, np.ndarray, np.ndarray]:
        """Lookup tables: pair to priority (1 for the last merge), priority to token, token to length."""
        left, right, merged = np.array(self.merges[::-1], np.int64).reshape(-1, 3).T
        priorities = IntegerMap()
        lengths = np.zeros(max(self.lengths) + 1, np.int64)
        priorities.add(left << 32 | right, np.arange(len(merged)) + 1)
        lengths[list(self.lengths)] = list(self.lengths.values())
        return priorities, np.append(0, merged), lengths

    def _apply_to_buffers(
        self, content: np.ndarray, sizes: np.ndarray, width: int
    ) -> TokenIds:
        """Run a vectorised :meth:`apply` with one padded row per piece and one merge per row per step."""
        priority_map, merged_ids, lengths = self._tables
        pad_id, rows = len(lengths), np.arange(len(sizes))
        cells = concat_ranges(rows * width, sizes)
        ends = sizes_to_offsets(sizes)[1:] - 1
        tokens = np.full(len(sizes) * width, pad_id)
        tokens[cells] = np.array(self.of_byte)[content]
        tokens[cells[ends]] = np.array(self.of_last_byte)[content[ends]]

        def get_priority(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return priority_map.get(left << 32 | right)[0]

        priorities = np.zeros(len(tokens), np.int32)
        prev_positions = np.arange(-1, len(tokens) - 1)
        priorities[cells] = get_priority(tokens[cells], tokens[cells + 1])
        while len(rows):
            pos = rows * width + priorities.reshape(-1, width)[rows].argmax(axis=1)
            rows = rows[priorities[pos] > 0]
            pos = pos[priorities[pos] > 0]
            merged = merged_ids[priorities[pos]]
            right_pos = pos + lengths[tokens[pos]]
            prev_pos = prev_positions[pos]
            next_pos = pos + lengths[merged]
            (
                tokens[pos],
                tokens[right_pos],
                priorities[right_pos],
                prev_positions[next_pos],
            ) = (merged, pad_id, 0, pos)
            priorities[pos] = get_priority(merged, tokens[next_pos])
            priorities[prev_pos] = get_priority(tokens[prev_pos], merged)
        is_token = tokens != pad_id
        return TokenIds(
            tokens[is_token].astype("<u4"),
            sizes_to_offsets(is_token.reshape(-1, width).sum(axis=1)),
        )
