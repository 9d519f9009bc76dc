"""Fuzzy matching of short licence notices in text.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so any match must contain at least
one seed exactly. A single Aho-Corasick pass finds the seeds of all notices, and only the word spans
around them are verified with the fuzzy matching of the ``regex`` library.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cardmill.llm.batches import row_slices
from cardmill.llm.corpus import select_texts


@dataclass(frozen=True)
class Notice:
    """A ``phrase`` that identifies the licence ``label``, with up to ``max_edits`` character edits.

    ``name`` is a word of the phrase that must match exactly, because an edit or two would turn it
    into the name of another licence.
    """

    label: str
    phrase: str
    max_edits: int = 0
    name: str | None = None


# SPDX identifier prefixes for each label.
_SPDX_PREFIXES = {
    "agpl": ["agpl"],
    "apache-2": ["apache 2"],
    "bsd": ["bsd", "0bsd"],
    "epl": ["epl"],
    "gpl": ["gpl"],
    "isc": ["isc"],
    "lgpl": ["lgpl"],
    "mit": ["mit"],
    "mpl": ["mpl"],
    "public-domain": ["cc0", "unlicense"],
}

NOTICES = (
    Notice("mit", "under the mit license", 2, "mit"),
    Notice("mit", "mit license", 1, "mit"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("apache-2", "apache license version 2", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("agpl", "gnu affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    *(
        Notice(name, f"{name} license", 1, name)
        for name in ("gpl", "lgpl", "agpl", "mpl")
    ),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 4),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 1),
    *(
        Notice(label, f"spdx license identifier {prefix}", 2, prefix.split()[0])
        for label, prefixes in _SPDX_PREFIXES.items()
        for prefix in prefixes
    ),
)

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "similarity": pa.float64(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
        "start_char": pa.int64(),
        "end_char": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)}
)

# Lower-case A-Z and map non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and matched ``notices``, in text order.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased. A
    match is a span of whole words within ``max_edits`` character edits of a phrase. Its ``name``
    must match exactly, as must its digits, since they identify a version. A fuzzy match is dropped
    if it overlaps a better match of the same phrase, and any match is dropped if it is contained in
    another with the same label. Spans are zero-based, end-exclusive word and character offsets into
    the original text.

    Rows are scanned independently, regardless of id and length, with no shuffle. A null or empty
    text has no words and no notices. Other columns are ignored, whatever their names, and an empty
    input returns no rows.
    """
    for notice in notices:
        if (
            not 0
            <= notice.max_edits
            < len(_join_padded_words(_normalize_text(notice.phrase).split()).strip(" "))
        ):
            raise ValueError(f"{notice} needs a phrase that is longer than its edits")
    scan = partial(_scan, notices=tuple(dict.fromkeys(notices)))
    return select_texts(docs).mapInArrow(scan, from_arrow_schema(_SCAN_SCHEMA))


def _normalize_text(text: str) -> bytes:
    return text.encode().translate(_NORMALIZATION_TABLE)


def _join_padded_words(words: list[bytes]) -> str:
    """Join words with single spaces, adding a leading and a trailing space."""
    return f" {b' '.join(words).decode()} "


class _NoticeMatcher:
    """Matches one notice using exact seeds and fuzzy regex patterns."""

    def __init__(self, notice: Notice):
        self.notice = notice
        self.phrase = _join_padded_words(_normalize_text(notice.phrase).split())[1:-1]
        self._digits = regex.findall("[0-9]", self.phrase)
        self._name = regex.compile("")
        if notice.name:
            # A missing space may join the name to its adjacent words, but not to other letters.
            words = ["", *map(regex.escape, self.phrase.split(" ")), ""]
            before, name, after = words[words.index(regex.escape(notice.name)) - 1 :][
                :3
            ]
            self._name = regex.compile(f"(?:^| )(?:{before})?{name}(?:{after})?(?: |$)")
        self._patterns = [
            regex.compile(f"(?:{regex.escape(self.phrase)}){{e<={edits}}}")
            for edits in range(notice.max_edits + 1)
        ]

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Yield each seed with its end offset in the phrase."""
        num_seeds = self.notice.max_edits + 1
        for start, end in pairwise(
            len(self.phrase) * i // num_seeds for i in range(num_seeds + 1)
        ):
            yield self.phrase[start:end], end

    def matches(
        self, padded_text: str, expected_start: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(edits, start, end)`` for matches near the start offset implied by a seed."""
        shifts = range(-self.notice.max_edits, self.notice.max_edits + 1)

        def find_spaces_near(offset: int) -> list[int]:
            return [
                pos
                for shift in shifts
                if 0 <= (pos := offset + shift) < len(padded_text)
                and padded_text[pos] == " "
            ]

        for space_pos, end in product(
            find_spaces_near(expected_start - 1),
            find_spaces_near(expected_start + len(self.phrase)),
        ):
            candidate = padded_text[space_pos + 1 : end]
            same_digits = regex.findall("[0-9]", candidate) == self._digits
            if candidate and same_digits and self._name.search(candidate):
                for edits, pattern in enumerate(self._patterns):
                    if pattern.fullmatch(candidate):
                        yield edits, space_pos + 1, end
                        break


def _scan(
    batches: Iterator[pa.RecordBatch], notices: Sequence[Notice]
) -> Iterator[pa.RecordBatch]:
    automaton = ahocorasick.Automaton()
    for matcher in map(_NoticeMatcher, notices):
        for seed, end in matcher.seeds():
            automaton.add_word(seed, [*automaton.get(seed, []), (matcher, end)])
    automaton.make_automaton()

    for batch in row_slices(batches):
        word_counts, matches = [], []
        for normalized in map(_normalize_text, batch["text"].to_pylist()):
            words = normalized.split()
            word_counts.append(len(words))
            matches.append(
                _find_notices(normalized, _join_padded_words(words), automaton)
                if notices
                else []
            )
        yield pa.record_batch([batch["doc_id"], word_counts, matches], _SCAN_SCHEMA)


def _find_notices(
    normalized: bytes, padded_text: str, automaton: ahocorasick.Automaton
) -> list[dict]:
    candidate_starts = defaultdict(set)
    for last_index, seed_entries in automaton.iter(padded_text):
        for matcher, end in seed_entries:
            candidate_starts[matcher].add(last_index + 1 - end)

    selected = []
    for matcher, offsets in candidate_starts.items():
        covered_offsets = set()
        for edits, start, end in sorted(
            {m for offset in offsets for m in matcher.matches(padded_text, offset)}
        ):
            if not edits or covered_offsets.isdisjoint(range(start, end)):
                covered_offsets.update(range(start, end))
                selected.append((start, end, edits, matcher))
    if not selected:
        return []

    padded_starts, _ = _word_bounds(padded_text)
    starts, ends = _word_bounds(normalized.decode())
    results, max_end_by_label = [], defaultdict(int)
    for start, end, edits, matcher in sorted(
        selected, key=lambda m: (m[0], -m[1], m[2])
    ):
        if end <= max_end_by_label[matcher.notice.label]:
            continue
        max_end_by_label[matcher.notice.label] = end
        start_word, end_word = padded_starts.searchsorted([start, end])
        results.append(
            {
                "label": matcher.notice.label,
                "phrase": matcher.phrase,
                "edits": edits,
                "similarity": 1 - edits / len(matcher.phrase),
                "start_word": start_word,
                "end_word": end_word,
                "start_char": starts[start_word],
                "end_char": ends[end_word - 1],
            }
        )
    return results


def _word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.frombuffer(text.encode("utf-32-le"), "<u4") != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
