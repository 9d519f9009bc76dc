"""Concatenate part files written by parallel tasks into a single file.

The part sizes determine each part's offset in the output. On a shared mount, the file is therefore
created at its final length and written in place, one *block* per task. Blocks are aligned, so no
two machines write to the same page, and task retries are idempotent.
"""

import math
import os
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmill.sources.storage import Location, arrow_file_system
from cardmill.sources.tables import create_small_table

BLOCK_BYTES = 64 * 1024 * 1024

_BUFFER_BYTES = 1024 * 1024


def concat_part_files(parts_dir: Location, output: Location) -> None:
    """Concatenate the part files in ``parts_dir`` into the new file ``output``.

    The parts may be consumed. Falls back to :meth:`Location.join_files` without a shared mount.
    """
    entries = sorted(
        parts_dir.file_sizes().items(), key=lambda entry: (len(entry[0]), entry[0])
    )
    sizes = {name: size for name, size in entries if name.startswith("part-") and size}
    if not sizes:
        output.write_bytes(b"")
    elif len(sizes) > 1 and output.uri.startswith("file:"):
        _copy_parts_in_blocks(parts_dir, sizes, output)
    else:
        output.join_files([parts_dir / name for name in sizes])


def _copy_parts_in_blocks(
    parts_dir: Location, sizes: Mapping[str, int], output: Location
) -> None:
    source, target = (
        arrow_file_system(location.uri)[1] for location in (parts_dir, output)
    )
    *offsets, total_bytes = accumulate(sizes.values(), initial=0)
    with open(target, "xb") as new_file:
        new_file.truncate(total_bytes)

    def copy_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copied = 0
        with open(target, "r+b") as out_file:
            for byte_range in (row for batch in batches for row in batch.to_pylist()):
                with open(f"{source}/{byte_range['part']}", "rb") as part:
                    part.seek(byte_range["begin"] - byte_range["start"])
                    out_file.seek(byte_range["begin"])
                    copied += _copy_bytes(
                        part, out_file, byte_range["end"] - byte_range["begin"]
                    )
            out_file.flush()
            os.fsync(out_file.fileno())
        yield pa.record_batch({"copied": [copied]})

    schema = StructType.fromDDL("part string, start long, size long")
    block_ids_expr = (
        f"sequence(start DIV {BLOCK_BYTES}, (start + size - 1) DIV {BLOCK_BYTES})"
    )
    (copied,) = (
        create_small_table(
            output.spark, list(zip(sizes, offsets, sizes.values())), schema
        )
        .withColumn("block", F.explode(F.expr(block_ids_expr)))
        .withColumn("begin", F.expr(f"greatest(start, block * {BLOCK_BYTES})"))
        .withColumn("end", F.expr(f"least(start + size, (block + 1) * {BLOCK_BYTES})"))
        .repartitionById(
            math.ceil(total_bytes / BLOCK_BYTES), F.col("block").cast("int")
        )
        .mapInArrow(copy_byte_ranges, "copied long")
        .agg(F.sum("copied"))
        .first()
    )
    if copied != total_bytes:
        raise OSError(
            f"Only {copied} of the {total_bytes} bytes in {parts_dir} reached {output}"
        )


def _copy_bytes(source: BinaryIO, target: BinaryIO, length: int) -> int:
    """Copy up to ``length`` bytes and return the number copied."""
    copied = 0
    while chunk := source.read(min(_BUFFER_BYTES, length - copied)):
        copied += target.write(chunk)
    return copied
