"""Count tokens by compiling a byte-level BPE tokenizer to a deterministic finite-state transducer.

The transducer consumes characters, and each transition emits the change in token count. The change
is zero or negative when the character lets earlier tokens merge. The transducer is the product of
two state machines:

* The *splitter* implements the byte-level pre-tokenization pattern. Its state is the character
  class of the current piece and up to two buffered characters not yet assigned to a piece.
* The *merger* applies BPE merges within a piece. Its state lists the suffixes of the piece that may
  still extend to a token, each with the preceding token and the token count at its start. The last
  token of an encoding is the unique such suffix that does not merge with its preceding token.

The product is too large to build in full, so transitions are compiled lazily on first use.
"""

import re
from array import array

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from cardmill.errors import ConfigurationError
from cardmill.llm.batches import IntegerMap
from cardmill.llm.merges import MergeList
from cardmill.llm.vocabulary import TokenizerFile

# Lone surrogates cannot occur in text, so they are safe end-of-text and special-token sentinels.
END, SPECIAL = "\ud800", "\ud801"
START = 0

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_NOTHING, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_NO_TOKEN = -1
_EMPTY_PIECE = [0, _NO_TOKEN, 0]
_CHARACTER_BITS = 21


class _TransducerState:
    """A deserialized state. ``suffixes`` is a flat list of (trie node, previous token, count)."""

    def __init__(self, transducer: "CountingTransducer", state: bytes):
        self.kind, first, second, *self.suffixes = array("i", state)
        self.held = "".join(
            chr(code_point) for code_point in (first, second) if code_point
        )
        self.machine, self.emitted = transducer, 0

    def state(self) -> bytes:
        buffered = map(ord, self.held.ljust(2, "\0"))
        return array("i", [self.kind, *buffered, *self.suffixes]).tobytes()

    def read(self, char: str) -> None:
        char_class, buffered, self.held = self.machine.kind_of(char), self.held, ""
        if buffered.startswith("'"):
            self._after_apostrophe(buffered + char)
        elif buffered and char_class in (_SPACE, _NOTHING):
            self._extend(buffered, _SPACE)
            self.read(char)
        elif buffered:
            # Split off the last character of a whitespace run. A space prefixes the next piece.
            self._close()
            self._extend(buffered, char_class if buffered == " " else _SPACE)
            self.read(char)
        else:
            if char_class != self.kind:
                self._close()
            if char_class == _NOTHING:
                self.emitted += char == SPECIAL
            elif char_class == _SPACE or (char == "'" and self.kind == _NOTHING):
                self.held = char
            else:
                self._extend(char, char_class)

    def _after_apostrophe(self, prefix: str) -> None:
        if prefix in _CONTRACTIONS:
            self._extend(prefix, _OTHER)
            self._close()
        elif any(contraction.startswith(prefix) for contraction in _CONTRACTIONS):
            self.held = prefix
        else:
            self._extend("'", _OTHER)
            for char in prefix[1:]:
                self.read(char)

    def _close(self) -> None:
        self.kind, self.suffixes = _NOTHING, _EMPTY_PIECE

    def _extend(self, chars: str, char_class: int) -> None:
        transducer, self.kind = self.machine, char_class
        for byte in chars.encode():
            next_suffixes, last_token, delta = [], None, 0
            fields = iter(self.suffixes)
            for node, prev_token, count in zip(fields, fields, fields):
                if (node := transducer.children.get(node << 8 | byte)) is None:
                    continue
                if node in transducer.branching:
                    next_suffixes += node, prev_token, count
                if (
                    last_token is None
                    and (token := transducer.tokens.get(node)) is not None
                ):
                    if prev_token == _NO_TOKEN or transducer.merges.stay_apart(
                        prev_token, token
                    ):
                        last_token, delta = token, count + 1
            next_suffixes[2::3] = [count - delta for count in next_suffixes[2::3]]
            self.suffixes = [*next_suffixes, 0, last_token, 0]
            self.emitted += delta


class CountingTransducer:
    """A token counter with a vocabulary trie and a NumPy hash table of cached transitions."""

    def __init__(self, tokenizer_file: TokenizerFile):
        pre_tokenizer = tokenizer_file.settings["pre_tokenizer"] or {}
        is_standard_split = pre_tokenizer.get(
            "use_regex", True
        ) and not pre_tokenizer.get("add_prefix_space")
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not is_standard_split
            or tokenizer_file.settings["normalizer"]
        ):
            raise ConfigurationError(
                "The tokenizer must split raw texts by the byte-level pattern"
            )
        if tokenizer_file.model.get("end_of_word_suffix"):
            raise ConfigurationError("The vocabulary may not mark word ends")
        self.merges = MergeList(tokenizer_file.model)
        longest_first = sorted(tokenizer_file.special_ids, key=len, reverse=True)
        self.specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

        bytes_by_token = {
            token: bytes([byte]) for byte, token in enumerate(self.merges.of_byte)
        }
        for left, right, merged in self.merges.merges:
            bytes_by_token[merged] = bytes_by_token[left] + bytes_by_token[right]
        self.children: dict[int, int] = {}
        self.tokens: dict[int, int] = {}
        for token, token_bytes in bytes_by_token.items():
            node = 0
            for byte in token_bytes:
                node = self.children.setdefault(
                    node << 8 | byte, len(self.children) + 1
                )
            self.tokens[node] = token
        self.branching = {edge >> 8 for edge in self.children}

        self._kinds = {END: _NOTHING, SPECIAL: _NOTHING}
        self._states = [array("i", [_NOTHING, 0, 0, *_EMPTY_PIECE]).tobytes()]
        self.forget(START)

    def kind_of(self, char: str) -> int:
        """Classify a character with the library's pre-tokenizer to match its Unicode version."""
        if char not in self._kinds:
            split = ByteLevel(add_prefix_space=False).pre_tokenize_str
            samples = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}
            matching_classes = (
                char_class
                for sample, char_class in samples.items()
                if len(split(sample + char)) < 2
            )
            self._kinds[char] = next(matching_classes, _SPACE)
        return self._kinds[char]

    def forget(self, state_id: int) -> int:
        """Clear the transition cache to free memory and return the given state's new id."""
        start_state = self._states[START]
        current_state = self._states[state_id]
        self._states, self._numbers, self.transitions = (
            [start_state],
            {start_state: START},
            IntegerMap(),
        )
        return self._number(current_state)

    def step(
        self, state_ids: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state ids and token count deltas for a batch of states and inputs."""
        keys = state_ids << _CHARACTER_BITS | code_points
        values, miss_indices = self.transitions.get(keys)
        if len(miss_indices):
            new_keys, inverse = np.unique(keys[miss_indices], return_inverse=True)
            compiled = np.array([self._compile(key) for key in new_keys.tolist()])
            self.transitions.add(new_keys, compiled)
            values[miss_indices] = compiled[inverse]
        return values & 0xFFFFFFFF, values >> 32

    def _number(self, state: bytes) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _compile(self, key: int) -> int:
        state_id, code_point = divmod(key, 2**_CHARACTER_BITS)
        state = _TransducerState(self, self._states[state_id])
        state.read(chr(code_point))
        return state.emitted << 32 | self._number(state.state())
