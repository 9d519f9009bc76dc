"""Store a corpus as bit-packed token ids that a trainer can memory-map for random access.

Store layout::

    shards/part-<n>.bin   blocks of token ids; documents are sorted by doc_id across shards
    index/                one Parquet row per document with the location of its token ids

Ids use the minimum bit width for the vocabulary, least significant bit first. Blocks are
byte-aligned and contain whole documents. Token ``i`` of a document is therefore at bit
``8 * block_offset + (position + i) * bits`` of its shard.
"""

import re
import uuid
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cardmill.llm.batches import (
    SLICE_BYTES,
    flatten_binary,
    cuts,
    sizes_to_offsets,
    row_slices,
)
from cardmill.llm.corpus import broadcast_object, select_texts
from cardmill.llm.pieces import PreTokenizer
from cardmill.llm.vocabulary import BYTE_ALPHABET, TokenIds, TokenizerFile, ids_type
from cardmill.plans.partitioning import shuffle_partitions
from cardmill.sources.storage import Location, PathLike, replacing, working_folder
from cardmill.sources.tables import create_small_table, write_table

INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, "
    "shard long, block_offset long, position long, bits long"
)

# Each worker caches token ids by piece until the cached pieces total this many bytes.
_MAX_CACHE_BYTES = 4 * 2**20
_BYTES_PER_CALL = 2_000


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ``ids`` into ``bits`` bits each, zero-padding the result to a byte boundary."""
    id_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return id_bytes[:, : bits // 8].tobytes()
    id_bits = np.unpackbits(id_bytes, axis=1, count=bits, bitorder="little")
    return np.packbits(id_bits, bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, count: int, bit_offset: int = 0) -> np.ndarray:
    """Unpack ``count`` ids from ``data``, starting at ``bit_offset``.

    Eight ids occupy ``bits`` bytes, so one strided load and one shift extract every eighth id.
    """
    padded = data + bytes(8)
    ids = np.empty(count, "<u4")
    for lane in range(min(8, count)):
        byte_offset, shift = divmod(bit_offset + lane * bits, 8)
        words = np.ndarray(len(ids[lane::8]), "<u8", padded, byte_offset, (bits,))
        ids[lane::8] = (words >> shift) & (2**bits - 1)
    return ids


def write_token_store(
    docs: DataFrame, path: PathLike, tokenizer_path: PathLike, eos_id: int
) -> None:
    """Tokenize each document, append ``eos_id``, and write the token store to ``path``.

    Null or empty text produces only the EOS token. Every row is written without truncation. Null
    document ids sort last, and duplicate ids are ordered by text hash. Each shard is written to a
    unique temporary file and then renamed, so task retries are idempotent. Executors access
    ``path`` through Arrow file systems: a shared mount, HDFS, S3 or GCS. Extra columns are ignored
    regardless of name, and empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    encoder = _Encoder(TokenizerFile.read(spark, tokenizer_path))
    if not 0 <= eos_id < 2**encoder.bits:
        raise ValueError(
            f"The end id {eos_id} does not fit the {encoder.bits} bits of an id"
        )
    encoder_bc = broadcast_object(spark, encoder)
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]

    with replacing(Location(spark, path)) as store, working_folder(spark) as work_dir:
        (store / "shards").make_folder()
        uri = store.uri
        shard_index = write_table(
            select_texts(docs)
            .repartitionByRange(shuffle_partitions(spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                lambda batches: _write_shard(batches, uri, encoder_bc.value, eos_id),
                INDEX_SCHEMA,
            ),
            work_dir / "placed",
        )
        # One shard per shuffle partition bounds the size of the collect and the broadcast.
        shard_sizes = dict(
            sorted(shard_index.groupBy("shard").sum("n_tokens").collect())
        )
        shard_offsets = list(
            zip(shard_sizes, sizes_to_offsets(list(shard_sizes.values())).tolist())
        )
        offsets_df = create_small_table(
            spark, shard_offsets, StructType.fromDDL("shard long, before long")
        )
        index = shard_index.join(F.broadcast(offsets_df), "shard")
        index = index.withColumn("start", F.expr("start + before"))
        index.select(*shard_index.columns).write.parquet(str(store / "index"))


def read_token_index(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read the index of the store at ``path``. ``start`` is the document's global token offset."""
    return spark.read.schema(INDEX_SCHEMA).parquet(str(Location(spark, path) / "index"))


def read_token_ids(
    index: DataFrame, path: PathLike, *, as_bytes: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``ids`` for the given index rows of the store at ``path``.

    Only the requested byte ranges are read, and adjacent documents in a block share one read.
    ``ids`` is an array, or little-endian 32-bit integers as binary if ``as_bytes`` is set.
    """
    uri = Location(index.sparkSession, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(uri)
        for run in chain.from_iterable(map(_split_contiguous_runs, batches)):
            first_row = run[:1].to_pylist()[0]
            offsets = sizes_to_offsets(run["n_tokens"].to_numpy())
            bits, count = first_row["bits"], int(offsets[-1])
            byte_offset, bit_offset = divmod(
                8 * first_row["block_offset"] + first_row["position"] * bits, 8
            )
            with fs.open_input_file(
                _shard_path(root, first_row["shard"])
            ) as shard_file:
                data = shard_file.read_at(
                    (bit_offset + count * bits + 7) // 8, byte_offset
                )
            if 8 * len(data) < bit_offset + count * bits:
                raise OSError(
                    f"Shard {first_row['shard']} of {uri} is shorter than its index says"
                )
            ids = TokenIds(
                unpack_bits(data, bits, count, bit_offset), offsets
            ).to_arrow(as_bytes)
            yield run.select(["doc_id", "start"]).append_column("ids", ids)

    return index.mapInArrow(
        read_partition, f"doc_id long, start long, ids {ids_type(as_bytes)}"
    )


class _Encoder:
    """Encode text with the ``tokenizers`` library.

    If the tokenizer drops whitespace and uses an end-of-word suffix, only distinct pieces missing
    from the worker's cache are encoded, in batches. Otherwise each text is encoded in full.
    """

    def __init__(self, tokenizer_file: TokenizerFile):
        vocab = Tokenizer.from_str(tokenizer_file.as_json()).get_vocab()
        self.bits = max(1, max(vocab.values()).bit_length())
        self._before_merges = TokenizerFile(tokenizer_file.settings | {"model": None})
        word_suffix = tokenizer_file.ignores_white_space and tokenizer_file.model.get(
            "end_of_word_suffix"
        )
        if word_suffix:
            self._ends_piece = np.zeros(2**self.bits, bool)
            self._ends_piece[
                [id_ for token, id_ in vocab.items() if token.endswith(word_suffix)]
            ] = True
            space_splitter = {"type": "CharDelimiterSplit", "delimiter": " "}
            self._json = tokenizer_file.as_json(
                normalizer=None, pre_tokenizer=space_splitter, added_tokens=[]
            )
        else:
            self._ends_piece = None
            self._json = tokenizer_file.as_json()
        self._known = pa.schema(
            {"piece": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._json)

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer(self._before_merges)

    def encode_texts(self, texts: pa.Array) -> TokenIds:
        if self._ends_piece is not None:
            return self._splitter.encode(texts, self._remembering)
        return TokenIds.from_arrow(
            pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _remembering(self, pieces: pa.Array) -> TokenIds:
        """Encode pieces with caching. Frequent pieces appear early, so a full cache is frozen."""
        hit_indices = pc.index_in(self._known["piece"], pieces)
        cached_ids = self._known["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        new_ids = self._of_pieces(pieces.take(miss_indices)).to_arrow(as_bytes=True)
        if self._known["piece"].nbytes < _MAX_CACHE_BYTES:
            new_entries = pa.table({"piece": pieces.take(miss_indices), "ids": new_ids})
            self._known = pa.concat_tables([self._known, new_entries])
        all_ids = pa.concat_arrays([*cached_ids.chunks, new_ids])
        return TokenIds.from_arrow(
            all_ids.take(np.argsort(np.append(hit_indices, miss_indices)))
        )

    def _of_pieces(self, pieces: pa.Array) -> TokenIds:
        data, offsets = flatten_binary(pieces)
        code_points = np.frombuffer(BYTE_ALPHABET.encode("utf-16-le"), "<u2")[data]
        delimited = (
            np.insert(code_points, offsets[1:], ord(" ")).tobytes().decode("utf-16-le")
        )
        id_batches = (
            self._ids(delimited[offsets[start] + start : offsets[end] + end])
            for start, end in cuts(np.diff(offsets), _BYTES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), "<u4")
        return TokenIds(ids, np.append(0, np.flatnonzero(self._ends_piece[ids]) + 1))


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _shard_path(root: str, shard_id: int) -> str:
    return f"{root}/shards/part-{shard_id:010d}.bin"


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: _Encoder, eos_id: int
) -> Iterator[pa.RecordBatch]:
    """Write this task's shard and yield its index rows, with ``start`` relative to the shard."""
    blocks = row_slices(batches, 4 * SLICE_BYTES)
    if (first_block := next(blocks, None)) is None:
        return
    fs, root = _resolve_file_system(uri)
    shard_id = TaskContext.get().partitionId()
    temp_path = f"{root}/shards/_{uuid.uuid4()}"
    tokens_written = 0
    with fs.open_output_stream(temp_path) as output:
        for block in chain([first_block], blocks):
            encoded = encoder.encode_texts(block["text"])
            positions = encoded.offsets + np.arange(len(block) + 1)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "start": tokens_written + positions[:-1],
                    "n_tokens": np.diff(positions),
                    "shard": np.full(len(block), shard_id),
                    "block_offset": np.full(len(block), output.tell()),
                    "position": positions[:-1],
                    "bits": np.full(len(block), encoder.bits),
                }
            )
            ids = np.insert(encoded.ids, encoded.offsets[1:], eos_id)
            output.write(pack_bits(ids, encoder.bits))
            tokens_written += len(ids)
    fs.move(temp_path, _shard_path(root, shard_id))


def _split_contiguous_runs(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index rows into runs of documents stored contiguously in the same block."""
    shard, block, position, size = (
        index[name].to_numpy()
        for name in ("shard", "block_offset", "position", "n_tokens")
    )
    is_boundary = (
        (np.diff(shard) != 0) | (np.diff(block) != 0) | (np.diff(position) != size[:-1])
    )
    starts = [0, *(np.flatnonzero(is_boundary) + 1)]
    for start, end in zip(starts, [*starts[1:], len(index)]):
        if end > start:
            yield index[start:end]
