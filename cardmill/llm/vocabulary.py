"""Byte-level BPE vocabularies in the ``tokenizers`` JSON format, and token id arrays."""

import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from cardmill.errors import ConfigurationError
from cardmill.llm.batches import flatten_binary, list_array, sizes_to_offsets
from cardmill.sources.storage import Location, PathLike

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# Limit the file size because the tokenizer is broadcast.
MAX_TOKENIZER_BYTES = 64 * 2**20

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte))
    for byte in range(256)
)
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}

# Pre-tokenization pattern for vocabularies with an end-of-word suffix. Drops all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def decode_byte_level(encoded: str) -> bytes:
    """Decode a string of :data:`BYTE_ALPHABET` characters to raw bytes."""
    return encoded.translate(_CHAR_TO_BYTE).encode("latin-1")


def tokenizer_path(name: str, folder: PathLike | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise ConfigurationError(
            f"Set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {name}"
        )
    return f"{os.fspath(folder)}/{name}"


@dataclass(frozen=True)
class TokenizerFile:
    """A parsed tokenizer file with truncation and padding disabled."""

    settings: dict

    @classmethod
    def read(cls, spark: SparkSession, path: PathLike) -> "TokenizerFile":
        """Read a local or Spark-accessible file on the driver. Executors do not need a copy."""
        uri = f"file:{os.path.abspath(path)}" if os.path.isfile(path) else path
        content = Location(spark, uri).read_bytes(MAX_TOKENIZER_BYTES + 1)
        if len(content) > MAX_TOKENIZER_BYTES:
            raise ConfigurationError(f"{path} is too large for a tokenizer")
        return cls(json.loads(content) | {"truncation": None, "padding": None})

    @property
    def model(self) -> dict:
        return self.settings["model"]

    @property
    def special_ids(self) -> dict[str, int]:
        """A map of added tokens to ids. Each matches as a single token anywhere in raw text."""
        added_tokens = self.settings["added_tokens"]
        match_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[flag] for token in added_tokens for flag in match_flags):
            raise ConfigurationError(
                "Added tokens must match literally and unconditionally"
            )
        return {token["content"]: token["id"] for token in added_tokens}

    @property
    def ignores_white_space(self) -> bool:
        """Whether encoding whitespace-delimited words separately is known to give the same ids."""
        normalizers = _steps(self.settings["normalizer"], "normalizers")
        pre_tokenizers = _steps(self.settings["pre_tokenizer"], "pretokenizers")
        added_tokens = [token["content"] for token in self.settings["added_tokens"]]
        return (
            pre_tokenizers == [_WORD_SPLIT, _BYTE_LEVEL_PRE_TOKENIZER]
            and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
            and all(content.split() == [content] for content in added_tokens)
        )

    def as_json(self, **overrides: object) -> str:
        return json.dumps(self.settings | overrides)


def _steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


@dataclass(frozen=True)
class TokenIds:
    """Token ids for a batch of texts, stored as a flat array with offsets."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> "TokenIds":
        """Build from either output format of :meth:`to_arrow`. Nulls become empty sequences."""
        if pa.types.is_list(column.type):
            sizes = pc.list_value_length(column).fill_null(0).to_numpy()
            return cls(
                column.flatten().fill_null(-1).to_numpy().astype("<u4"),
                sizes_to_offsets(sizes),
            )
        data, offsets = flatten_binary(column.fill_null(b""))
        return cls(data.view("<u4"), offsets // 4)

    @classmethod
    def concatenate(cls, batches: Sequence["TokenIds"]) -> "TokenIds":
        sizes = np.concatenate([np.diff(batch.offsets) for batch in batches])
        return cls(
            np.concatenate([batch.ids for batch in batches]), sizes_to_offsets(sizes)
        )

    def take(self, indices: np.ndarray) -> "TokenIds":
        """Select the sequences at the given indices."""
        return self.from_arrow(self.to_arrow(as_bytes=True).take(indices))

    def joined(self, offsets: np.ndarray) -> "TokenIds":
        """Concatenate the sequences between each pair of consecutive ``offsets``."""
        return TokenIds(self.ids, self.offsets[offsets])

    def to_arrow(self, as_bytes: bool) -> pa.Array:
        """Return one integer list per text, or little-endian 32-bit binary if ``as_bytes``."""
        if not as_bytes:
            return list_array(self.ids.astype(np.int32), self.offsets)
        buffers = [
            None,
            pa.py_buffer(self.offsets * 4),
            pa.py_buffer(self.ids.astype("<u4")),
        ]
        packed = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        return packed.cast(pa.binary())

    def __iter__(self) -> Iterator[np.ndarray]:
        return iter(np.split(self.ids, self.offsets[1:])[:-1])


def ids_type(as_bytes: bool) -> str:
    """Return the Spark SQL type for the output of :meth:`TokenIds.to_arrow`."""
    return "binary" if as_bytes else "array<int>"
