"""Count tokens with a finite-state transducer, without materializing the tokens.

Texts are split into fixed-length chunks, ignoring word boundaries. All chunks in a batch run
through the transducer in lockstep, producing a *state map* per chunk: the exit state and token
count for each possible entry state. Map composition is associative, so a prefix scan of logarithmic
depth gives the cumulative count at the end of every chunk.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardmill.llm.batches import IntegerMap, sizes_to_offsets, concat_ranges, row_slices
from cardmill.llm.corpus import broadcast_object, select_texts
from cardmill.llm.transducer import END, SPECIAL, START, CountingTransducer
from cardmill.llm.vocabulary import TokenizerFile
from cardmill.sources.storage import PathLike

CHUNK_CHARACTERS = 64
# Above this limit, a worker clears its transition cache and recompiles transitions on demand.
MAX_CACHED_TRANSITIONS = 1_200_000

_CHUNKS_PER_BATCH = 20_000
_LOW_32_BITS_MASK = 2**32 - 1


def count_tokens(docs: DataFrame, tokenizer_path: PathLike) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row for a byte-level BPE tokenizer file.

    Counts match the ``tokenizers`` library without added special tokens; a special token appearing
    in the text counts as one. Every row is counted in full, regardless of id or length, without a
    shuffle. Null and empty texts have zero bytes and tokens. Other columns are ignored regardless
    of name. Empty input returns no rows.
    """
    tokenizer_file = TokenizerFile.read(docs.sparkSession, tokenizer_path)
    transducer_bc = broadcast_object(
        docs.sparkSession, CountingTransducer(tokenizer_file)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = count_tokens_per_text(
                transducer_bc.value, batch["text"].to_pylist()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return select_texts(docs).mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long"
    )


def count_tokens_per_text(
    transducer: CountingTransducer,
    texts: list[str],
    width: int = CHUNK_CHARACTERS,
    max_cached_transitions: int = MAX_CACHED_TRANSITIONS,
) -> np.ndarray:
    """Count tokens per text, padding each text with end markers to a multiple of ``width``."""
    marked_texts = [transducer.specials.sub(SPECIAL, text) for text in texts]
    chunk_counts = np.array([len(text) // width + 1 for text in marked_texts])
    stream = "".join(
        text.ljust(n * width, END) for text, n in zip(marked_texts, chunk_counts)
    )

    state = START
    running_totals = [np.zeros(1, np.int64)]
    for start in range(0, len(stream), _CHUNKS_PER_BATCH * width):
        if transducer.transitions.size > max_cached_transitions:
            state = transducer.forget(state)
        batch = stream[start : start + _CHUNKS_PER_BATCH * width]
        chunks = np.frombuffer(
            batch.encode("utf-32-le", "surrogatepass"), "<u4"
        ).reshape(-1, width)
        maps = StateMaps.of_chunks(transducer, chunks, state).prefix_scan()
        running_totals.append(running_totals[-1][-1] + maps.counts[:, 0])
        state = maps.entries[-1, maps.exits[-1, 0]]
    return np.diff(np.concatenate(running_totals)[sizes_to_offsets(chunk_counts)])


class _SpeculativeRuns:
    """A speculative run of every chunk, recording the state and count before each character."""

    def __init__(
        self, transducer: CountingTransducer, chunks: np.ndarray, states: np.ndarray
    ):
        self._machine = transducer
        self._characters = np.ascontiguousarray(chunks.T)
        self._states = [states]
        self._counts = [np.zeros(len(chunks), np.int64)]
        for characters in self._characters:
            states, emitted = transducer.step(states, characters)
            self._states.append(states)
            self._counts.append(self._counts[-1] + emitted)

    def outcome(
        self, chunk_idx: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exit states and token counts for the given chunks and entry states."""
        exit_states = self._states[-1][chunk_idx]
        totals = np.zeros(len(chunk_idx), np.int64)
        active = np.arange(len(chunk_idx))
        for characters, cached_states, cached_counts in zip(
            self._characters, self._states, self._counts
        ):
            converged = states == cached_states[chunk_idx]
            totals[active[converged]] += (
                self._counts[-1][chunk_idx[converged]]
                - cached_counts[chunk_idx[converged]]
            )
            active = active[~converged]
            chunk_idx = chunk_idx[~converged]
            states = states[~converged]
            if not len(active):
                break
            states, emitted = self._machine.step(states, characters[chunk_idx])
            totals[active] += emitted
        exit_states[active] = states
        return exit_states, totals


@dataclass(frozen=True)
class StateMaps:
    """Chunk ``i`` maps state ``entries[i, j]`` to ``entries[i + 1, exits[i, j]]``.

    ``counts[i, j]`` is the token count for that transition.
    """

    entries: np.ndarray
    exits: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_chunks(
        cls, transducer: CountingTransducer, chunks: np.ndarray, initial_state: int
    ) -> "StateMaps":
        """Build state maps for consecutive chunks, entering the first in ``initial_state``.

        Identical chunks with identical predecessors form an equivalence class and share a map. Each
        class runs from the start state, then from every new exit state of a preceding class. The
        transducer resets at most word boundaries, so this quickly reaches a fixed point, and reruns
        usually converge with the speculative run within a few characters. Long repetitions that
        never converge have few classes and few states.
        """
        chunk_classes, sample_idx = _kinds(chunks)
        edges = np.unique(chunk_classes[:-1] << 32 | chunk_classes[1:])
        edge_offsets = (edges >> 32).searchsorted(np.arange(len(sample_idx) + 1))

        states = np.where(sample_idx == 0, initial_state, START)
        runs = _SpeculativeRuns(transducer, chunks[sample_idx], states)
        visited = IntegerMap()
        outcomes = []
        pending = np.arange(len(sample_idx)) << 32 | states
        while len(pending):
            visited.add(pending, visited.size + np.arange(len(pending)))
            class_ids = pending >> 32
            states = pending & _LOW_32_BITS_MASK
            exit_states, totals = runs.outcome(class_ids, states)
            outcomes.append([class_ids, states, exit_states, totals])
            out_degrees = np.diff(edge_offsets)[class_ids]
            successors = (
                edges[concat_ranges(edge_offsets[class_ids], out_degrees)]
                & _LOW_32_BITS_MASK
            )
            candidates = np.unique(
                successors << 32 | np.repeat(exit_states, out_degrees)
            )
            pending = candidates[visited.get(candidates)[1]]

        class_ids, states, exit_states, totals = np.hstack(outcomes)
        columns = np.empty(len(class_ids), np.int64)
        columns[class_ids.argsort(kind="stable")] = concat_ranges(
            0, np.bincount(class_ids)
        )
        # Outcome indices per class. Pad each row with its first outcome, whose index is the class id.
        table = np.repeat(
            np.arange(len(sample_idx))[:, None], columns.max() + 1, axis=1
        )
        table[class_ids, columns] = np.arange(len(class_ids))
        outcome_idx = table[chunk_classes]
        next_idx, _ = visited.get(
            (chunk_classes[1:, None] << 32 | exit_states[outcome_idx[:-1]]).ravel()
        )
        exits = np.append(columns[next_idx], np.arange(outcome_idx.shape[1])).reshape(
            outcome_idx.shape
        )
        return cls(
            np.vstack([states[outcome_idx], exit_states[outcome_idx[-1]]]),
            exits,
            totals[outcome_idx],
        )

    def prefix_scan(self) -> "StateMaps":
        """Compose each map with all preceding maps, doubling the stride at each step."""
        exits = self.exits.copy()
        counts = self.counts.copy()
        stride = 1
        while stride < len(exits):
            prev_exits = exits[:-stride]
            counts[stride:] = counts[:-stride] + np.take_along_axis(
                counts[stride:], prev_exits, 1
            )
            exits[stride:] = np.take_along_axis(exits[stride:], prev_exits, 1)
            stride *= 2
        return StateMaps(self.entries, exits, counts)


def _kinds(chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's equivalence class and the index of one representative chunk per class.

    The first chunk is always in its own class.
    """
    buffers = [None, pa.py_buffer(chunks)]
    rows = pa.Array.from_buffers(pa.binary(chunks[0].nbytes), len(chunks), buffers)
    content_ids = rows.dictionary_encode().indices.to_numpy().astype(np.int64)
    pair_keys = np.append(-1, content_ids[:-1]) << 32 | content_ids
    _, sample_idx, chunk_classes = np.unique(
        pair_keys, return_index=True, return_inverse=True
    )
    return chunk_classes, sample_idx
