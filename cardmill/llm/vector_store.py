"""Store compressed vectors as packed codes in Parquet, with the codebooks in a sidecar file.

    <store>/part-*.parquet     ``vec_id``, ``label``, ``code`` and ``error``
    <store>/_quantiser.json    the codebooks, the scale and the schema

A code uses one hex digit per subspace, or more if the centroid indices require it. Eight subspaces
with 16 centroids each take four bytes. Neither encoding nor decoding requires a shuffle.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmill.errors import InputError
from cardmill.llm.vector_codes import (
    Codebooks,
    encode_vectors,
    fit_codebooks,
    to_integer_vectors,
)
from cardmill.sources.storage import (
    Location,
    PathLike,
    recover_interrupted_swap,
    replacing,
)
from cardmill.sources.tables import conform_to_schema

_QUANTISER_FILE = "_quantiser.json"


def write_vector_store(
    embeddings: DataFrame, path: PathLike, *, scale: int = 4096, **fit_options: int
) -> None:
    """Train codebooks, encode ``embeddings`` and overwrite the store at ``path``.

    Rows are filtered by :func:`to_integer_vectors`, and ``fit_options`` are passed to
    :func:`fit_codebooks`. Vectors with a mismatched dimension are stored with a null code. Empty
    input produces an empty store.
    """
    vectors = to_integer_vectors(embeddings, scale)
    quantiser = _Quantiser(fit_codebooks(vectors, **fit_options), scale)
    encoded_df = quantiser.encoded(vectors)
    metadata = {
        "scale": scale,
        "shape": quantiser.codebooks.entries.shape,
        "entries": quantiser.codebooks.entries.ravel().tolist(),
        "schema": encoded_df.schema.jsonValue(),
    }
    with replacing(Location(embeddings.sparkSession, path)) as folder:
        encoded_df.write.parquet(str(folder))
        (folder / _QUANTISER_FILE).write_bytes(json.dumps(metadata).encode())


def append_to_vector_store(embeddings: DataFrame, path: PathLike) -> None:
    """Encode ``embeddings`` with the store's codebooks and append them without deduplicating ids.

    If their ``error`` is much higher than that of the original rows, rebuild the store.
    """
    quantiser, schema = _load_store_metadata(Location(embeddings.sparkSession, path))
    if not quantiser.codebooks.entries.size:
        raise InputError(
            f"The store at {path} was written from no vectors and has no codebooks"
        )
    encoded_df = quantiser.encoded(to_integer_vectors(embeddings, quantiser.scale))
    conform_to_schema(encoded_df, schema).write.parquet(str(path), mode="append")


def read_vector_store(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read the store and add an ``embedding`` column reconstructed from each code.

    Decoding runs only if a query references ``embedding``. ``error`` is the squared distance
    between the original and reconstructed vectors, in scaled units.
    """
    quantiser, schema = _load_store_metadata(Location(spark, path))
    encoded_df = spark.read.schema(schema).parquet(str(path))
    return encoded_df.withColumn("embedding", quantiser.decoded("code"))


@dataclass(frozen=True)
class _Quantiser:
    codebooks: Codebooks
    scale: int

    @property
    def digits(self) -> int:
        """The number of hex digits per centroid index."""
        return max(1, math.ceil((self.codebooks.entries.shape[1] - 1).bit_length() / 4))

    def encoded(self, vectors: DataFrame) -> DataFrame:
        hex_codes = F.transform(
            "codes", lambda index: F.lpad(F.hex(index), self.digits, "0")
        )
        code = F.unhex(F.array_join(hex_codes, "")).alias("code")
        return encode_vectors(vectors, self.codebooks).select(
            "vec_id", "label", code, "error"
        )

    def decoded(self, code_col: str) -> Column:
        positions = len(self.codebooks.entries)
        # A JSON string adds a single literal to the query plan instead of one node per value.
        codebooks_json = json.dumps((self.codebooks.entries / self.scale).tolist())
        codebooks = F.from_json(F.lit(codebooks_json), "array<array<array<float>>>")

        def decode_subvector(codebook: Column, position: Column) -> Column:
            # Index from the end, because an odd number of hex digits is left-padded.
            hex_code = F.substring(
                F.hex(code_col), (position - positions) * self.digits, self.digits
            )
            return codebook[F.conv(hex_code, 16, 10).cast("int")]

        return F.when(
            F.isnotnull(code_col), F.flatten(F.transform(codebooks, decode_subvector))
        )


def _load_store_metadata(store: Location) -> tuple[_Quantiser, StructType]:
    recover_interrupted_swap(store)
    if not (store / _QUANTISER_FILE).exists():
        raise InputError(f"No vector store at {store}")
    metadata = json.loads((store / _QUANTISER_FILE).read_bytes(limit=2**31 - 1))
    centroids = np.array(metadata["entries"], np.int64).reshape(metadata["shape"])
    schema = StructType.fromJson(metadata["schema"])
    return _Quantiser(Codebooks(centroids), metadata["scale"]), schema
