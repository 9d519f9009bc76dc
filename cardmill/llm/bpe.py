"""Streaming BPE encoding and decoding that matches the output of the ``tokenizers`` library.

The encoder streams the bytes of each pre-tokenized piece through a bounded buffer, and emits a
token once the merge list's lookahead guarantees it is final; see :meth:`MergeList.stream`. The
decoder feeds chunks of ids to a state machine that buffers incomplete characters between chunks.
"""

import codecs
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.errors import ConfigurationError
from cardmill.llm.batches import SLICE_BYTES, row_slices
from cardmill.llm.corpus import broadcast_object, select_texts
from cardmill.llm.merges import MergeList
from cardmill.llm.pieces import PreTokenizer
from cardmill.llm.vocabulary import (
    BYTE_ALPHABET,
    TokenIds,
    TokenizerFile,
    ids_type,
    decode_byte_level,
)
from cardmill.sources.storage import PathLike

_IDS_PER_BATCH = 2**16

BatchStep = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def encode(
    docs: DataFrame, tokenizer_path: PathLike, *, as_bytes: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, without adding special tokens.

    ``ids`` is an array or, with ``as_bytes``, packed little-endian 32-bit integers. A special token
    string that appears in the text is encoded as that token. Rows are encoded independently,
    regardless of id or length, with no shuffle. Null or empty text produces no ids. Other columns
    are ignored regardless of name, and empty input produces no rows.
    """
    encode_batches = _make_encoder(docs.sparkSession, tokenizer_path, as_bytes)
    return select_texts(docs).mapInArrow(
        encode_batches, f"doc_id long, ids {ids_type(as_bytes)}"
    )


def decode(
    encoded_df: DataFrame, tokenizer_path: PathLike, *, readable: bool = False
) -> DataFrame:
    """Decode the output of :func:`encode`, returning ``doc_id``, ``ids`` and ``text``.

    Special tokens are kept, unknown and null ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD. If the tokenizer file defines no decoder, vocabulary entries are joined with spaces, as
    in ``tokenizers``; set ``readable`` to decode their bytes and end-of-word suffixes instead.
    """
    ids_dtype = ids_type(dict(encoded_df.dtypes)["ids"] == "binary")
    df = encoded_df.select(F.col("doc_id").cast("long"), F.col("ids").cast(ids_dtype))
    decode_batches = _make_decoder(encoded_df.sparkSession, tokenizer_path, readable)
    return df.mapInArrow(decode_batches, f"doc_id long, ids {ids_dtype}, text string")


def round_trip(
    docs: DataFrame, tokenizer_path: PathLike, *, as_bytes: bool = False
) -> DataFrame:
    """Run :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    encode_batches = _make_encoder(docs.sparkSession, tokenizer_path, as_bytes)
    decode_batches = _make_decoder(docs.sparkSession, tokenizer_path, readable=False)
    schema = f"doc_id long, ids {ids_type(as_bytes)}, text string"
    return select_texts(docs).mapInArrow(
        lambda batches: decode_batches(encode_batches(batches)), schema
    )


def _make_encoder(
    spark: SparkSession, tokenizer_path: PathLike, as_bytes: bool
) -> BatchStep:
    tokenizer = TokenizerFile.read(spark, tokenizer_path)
    if "ByteLevel" not in json.dumps(tokenizer.settings["pre_tokenizer"]):
        raise ConfigurationError(
            "The tokenizer must split texts into byte-level pieces"
        )
    merges = broadcast_object(spark, MergeList(tokenizer.model))
    pre_tokenizer_config = TokenizerFile(tokenizer.settings | {"model": None})

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(pre_tokenizer_config)
        for batch in row_slices(batches):
            ids = pre_tokenizer.encode(batch["text"], merges.value.encode_pieces)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids.to_arrow(as_bytes)}
            )

    return encode_batches


def _make_decoder(
    spark: SparkSession, tokenizer_path: PathLike, readable: bool
) -> BatchStep:
    tokenizer = TokenizerFile.read(spark, tokenizer_path)
    token_bytes = spark.sparkContext.broadcast(build_token_bytes(tokenizer, readable))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = StreamDecoder(*token_bytes.value)
        for batch in batches:
            texts, start_row, num_chars = [], 0, 0
            for end_row, ids in enumerate(TokenIds.from_arrow(batch["ids"]), 1):
                starts = range(0, len(ids), _IDS_PER_BATCH)
                chunks = [
                    decoder.feed(ids[start : start + _IDS_PER_BATCH])
                    for start in starts
                ]
                texts.append("".join([*chunks, decoder.finish()]))
                num_chars += len(texts[-1])
                if num_chars >= SLICE_BYTES or end_row == len(batch):
                    yield batch[start_row:end_row].append_column(
                        "text", pa.array(texts, pa.string())
                    )
                    texts, start_row, num_chars = [], end_row, 0

    return decode_batches


def build_token_bytes(tokenizer: TokenizerFile, readable: bool) -> tuple[pa.Array, int]:
    """Return an id-to-bytes lookup table and the number of leading bytes to strip from each text.

    The table's last entry is used for unknown ids.
    """
    decoder = tokenizer.settings["decoder"]
    if decoder and decoder["type"] != "ByteLevel":
        raise ConfigurationError(
            f"A decoder of type {decoder['type']} is not supported"
        )
    space_separated = not (decoder or readable)
    word_suffix = tokenizer.model.get("end_of_word_suffix")

    def token_to_bytes(token: str) -> bytes:
        if space_separated:
            return f" {token}".encode()
        if readable and word_suffix and token.endswith(word_suffix):
            return token_to_bytes(token.removesuffix(word_suffix)) + b" "
        if all(char in BYTE_ALPHABET for char in token):
            return decode_byte_level(token)
        return token.encode()

    bytes_by_id = {
        id_: token_to_bytes(token)
        for token, id_ in (tokenizer.model["vocab"] | tokenizer.special_ids).items()
    }
    return pa.array(
        [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 2)]
    ), int(space_separated)


class StreamDecoder:
    """Incrementally decodes chunks of token ids into text.

    Tracks whether the text has started, and buffers up to three bytes of an incomplete character.
    """

    def __init__(self, token_bytes: pa.Array, lead: int):
        self._spellings, self._lead = token_bytes, lead
        self._to_drop = lead
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next chunk of ids and return the newly completed characters."""
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        data = token_bytes.buffers()[2].to_pybytes()[: token_bytes.total_values_length]
        if data:
            data, self._to_drop = data[self._to_drop :], 0
        return self._characters.decode(data)

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        self._to_drop = self._lead
        return self._characters.decode(b"", final=True)
