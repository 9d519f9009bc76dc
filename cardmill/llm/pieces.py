"""Normalise and pre-tokenize text into *pieces*, the strings that BPE encodes independently.

The ``tokenizers`` library handles any text, at a few microseconds per word. If the vocabulary drops
whitespace, only the distinct words in a batch need processing. Words whose characters normalise
independently take a vectorised fast path based on lookup tables, which are populated lazily by
calling the library for each new character.
"""

import re
import sys
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardmill.llm.batches import Words, sizes_to_offsets
from cardmill.llm.vocabulary import TokenIds, TokenizerFile, decode_byte_level

_UNSEEN, _LETTER, _NUMBER, _OTHER, _GAP, _IRREGULAR = range(6)
_CONTRACTION_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_HANGUL_JAMO = range(0x1100, 0x1200)
# Sentinel prefix that marks a piece as a special token. Valid UTF-8 never starts with this byte.
_SPECIAL = b"\xff"


class PreTokenizer:
    """The normalisation and pre-tokenization steps of a byte-level tokenizer."""

    def __init__(self, tokenizer_file: TokenizerFile):
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            tokenizer_file.as_json(model=empty_model, added_tokens=[])
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._by_word = tokenizer_file.ignores_white_space

        self._specials = sorted(tokenizer_file.special_ids, key=len, reverse=True)
        self._special_ids = np.array(
            [tokenizer_file.special_ids[token] for token in self._specials], "<u4"
        )
        self._at_specials = re.compile(
            f"({'|'.join(map(re.escape, self._specials)) or '(?!)'})"
        )

        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self._normal_forms = np.arange(sys.maxunicode + 1, dtype="<u4")
        self._kinds[[ord(token[0]) for token in self._specials]] = _IRREGULAR
        self._kinds[ord(" ")] = _GAP

    def encode(
        self, texts: pa.Array, encode_pieces: Callable[[pa.Array], TokenIds]
    ) -> TokenIds:
        """Return the token ids of ``texts``, using ``encode_pieces`` to encode the distinct pieces."""
        if not self._by_word:
            return self._assemble(*self._by_library(texts), encode_pieces)
        words = Words.of(texts)
        pieces, counts, irregular_indices = self._by_tables(words.distinct)
        fallback_pieces, fallback_counts = self._by_library(
            words.distinct.take(irregular_indices)
        )
        word_tokens = self._assemble(
            pa.concat_arrays([pieces, fallback_pieces]),
            np.append(counts, fallback_counts),
            encode_pieces,
        )
        word_indices = np.arange(len(counts))
        word_indices[irregular_indices] = len(counts) + np.arange(
            len(irregular_indices)
        )
        return word_tokens.take(word_indices[words.codes]).joined(words.offsets)

    def _assemble(
        self, pieces: pa.Array, counts: np.ndarray, encode_pieces: Callable
    ) -> TokenIds:
        sentinels = pa.array(
            [_SPECIAL + token.encode() for token in self._specials], pa.binary()
        )
        encoded = pa.concat_arrays([sentinels, pieces]).dictionary_encode()
        special_tokens = TokenIds(self._special_ids, np.arange(len(sentinels) + 1))
        piece_tokens = TokenIds.concatenate(
            [special_tokens, encode_pieces(encoded.dictionary[len(sentinels) :])]
        )
        return piece_tokens.take(encoded.indices.to_numpy()[len(sentinels) :]).joined(
            sizes_to_offsets(counts)
        )

    def _by_library(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split arbitrary texts with ``tokenizers``, returning the pieces and their count per text."""
        pieces, offsets = [], [0]
        for text in texts.to_pylist():
            for i, part in enumerate(self._at_specials.split(text)):
                if i % 2:
                    pieces.append(_SPECIAL + part.encode())
                else:
                    pre_tokens = self._split(self._normalize(part))
                    pieces.extend(decode_byte_level(piece) for piece, _ in pre_tokens)
            offsets.append(len(pieces))
        return pa.array(pieces, pa.binary()), np.diff(offsets)

    def _by_tables(self, words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split regular words using the lookup tables.

        Returns the pieces, their count per word, and the indices of the skipped irregular words.
        """
        word_list = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string()))
        joined_text = f" {pc.binary_join(word_list, ' ')[0].as_py()}  "
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            self._look_up(code_point)
        kinds = self._kinds[code_points]
        code_points = self._normal_forms[code_points]

        separators = np.flatnonzero(kinds == _GAP)
        is_irregular = np.zeros(len(separators), bool)
        is_irregular[
            separators.searchsorted(np.flatnonzero(kinds == _IRREGULAR)) - 1
        ] = True
        kinds[np.repeat(is_irregular, np.diff(separators, append=len(kinds)))] = _GAP

        is_start = (kinds != np.roll(kinds, 1)) | (kinds == _NUMBER)
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTION_ENDINGS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
        is_start &= kinds != _GAP

        in_piece = kinds != _GAP
        data = code_points[in_piece].tobytes().decode("utf-32-le").encode()
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        piece_offsets = np.append(char_offsets[is_start[in_piece]], len(data)).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.binary(), len(piece_offsets) - 1, buffers)
        counts = np.diff(
            np.flatnonzero(is_start).searchsorted(separators[: len(words) + 1])
        )
        return pieces, counts, np.flatnonzero(is_irregular)

    def _look_up(self, code_point: int) -> None:
        """Classify a code point and cache the result in the lookup tables.

        A regular character normalises to a single character and cannot combine with the previous one.
        """
        character = chr(code_point)
        normalized = self._normalize(chr(code_point))
        may_combine = any(
            unicodedata.category(char) in ("Mn", "Mc", "Me", "Cn")
            or ord(char) in _HANGUL_JAMO
            for char in character + normalized
        )
        if may_combine or len(normalized) != 1 or not self._split(normalized):
            self._kinds[code_point] = _IRREGULAR
            return
        samples = {"a": _LETTER, "!": _OTHER}
        matching_kinds = (
            kind
            for sample, kind in samples.items()
            if len(self._split(sample + normalized)) == 1
        )
        self._kinds[code_point], self._normal_forms[code_point] = next(
            matching_kinds, _NUMBER
        ), ord(normalized)
