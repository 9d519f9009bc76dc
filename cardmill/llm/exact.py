"""Exact deduplication by Grace hashing.

Records are hash-partitioned into buckets, and each task streams its bucket through a bounded
open-addressing hash table that compares full texts. Records that do not fit are spilled to the
shared directory and repartitioned with a new seed until every bucket fits. Hashes only select the
bucket and slot; a matching hash alone never makes two texts duplicates.

The same hash table acts as a map-side combiner before the first shuffle, so a text that makes up a
third of the corpus is sent to its bucket once per table flush rather than once per row.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardmill.llm.batches import SLICE_BYTES, row_slices
from cardmill.llm.corpus import select_texts
from cardmill.plans.partitioning import shuffle_partitions
from cardmill.sources.tables import snapshot

TABLE_BYTES = 64 * 2**20

# Memory overhead per hash table entry and per ID, excluding the text itself.
_ENTRY_BYTES = 256
_ID_BYTES = 40

_RECORD_SCHEMA = pa.schema(
    {"hash": pa.int64(), "text": pa.binary(), "ids": pa.list_(pa.int64())}
)
_RESULT_SCHEMA = pa.schema(
    [
        *_RECORD_SCHEMA,
        ("kind", pa.string()),
        ("slot", pa.int32()),
        ("serial", pa.int64()),
        ("keep_id", pa.int64()),
        ("size", pa.int64()),
        ("text_sha256", pa.string()),
    ]
)


def find_exact_duplicates(
    docs: DataFrame, *, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Group rows whose texts are identical after collapsing ASCII whitespace runs to one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest ID),
    ``group_size``, ``kept`` and the ``text_sha256`` of the normalized text.

    Null and empty texts form one group. Repeated rows are all counted, and exactly one row per group
    is marked ``kept`` even if its ID is duplicated. Null IDs sort last. Each task holds at most
    ``table_bytes`` of text, or a single text that exceeds the limit. Other columns are ignored
    regardless of name, and empty input produces no rows.
    """
    normalized_text = F.regexp_replace(
        "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )
    records = (
        select_texts(docs)
        .select(
            normalized_text.cast("binary").alias("text"), F.array("doc_id").alias("ids")
        )
        .select(F.xxhash64("text").alias("hash"), "text", "ids")
        .mapInArrow(
            partial(_combine_duplicates, table_bytes=table_bytes),
            from_arrow_schema(_RECORD_SCHEMA),
        )
    )
    group_records = partial(_group_bucket_records, table_bytes=table_bytes)
    num_buckets = shuffle_partitions(docs.sparkSession)
    results = []
    for pass_number in count():
        bucket_results = snapshot(
            records.repartition(num_buckets, F.xxhash64("hash", F.lit(pass_number)))
            .mapInArrow(group_records, from_arrow_schema(_RESULT_SCHEMA))
            .withColumn("bucket", F.spark_partition_id())
        )
        results.append(_join_members_to_groups(bucket_results))
        spilled = bucket_results.where("kind = 'spilled'")
        spilled_bytes = spilled.agg(F.sum("size")).first()[0]
        if not spilled_bytes:
            return reduce(DataFrame.union, results)
        records = spilled.select(*_RECORD_SCHEMA.names)
        num_buckets = 2 * spilled_bytes // table_bytes + 1


def _join_members_to_groups(bucket_results: DataFrame) -> DataFrame:
    members = bucket_results.where("kind = 'member'").select(
        "bucket", "slot", "serial", "ids"
    )
    groups = bucket_results.where("kind = 'group'").select(
        "bucket",
        "slot",
        F.col("serial").alias("keeper"),
        "keep_id",
        "size",
        "text_sha256",
    )
    return (
        members.join(groups.hint("merge"), ["bucket", "slot"])
        .select("*", F.posexplode("ids").alias("place", "doc_id"))
        .selectExpr(
            "doc_id",
            "keep_id",
            "size AS group_size",
            "serial = keeper AND place = 0 AS kept",
            "text_sha256",
        )
    )


@dataclass(slots=True)
class _Entry:
    slot: int
    hash: int
    text: bytes
    ids: list = field(default_factory=list)
    size: int = 0
    keeper: int = 0


class TextHashTable:
    """A linear-probing hash table of distinct texts with a maximum load factor of 0.5."""

    def __init__(self, table_bytes: int):
        self.room = table_bytes
        self.entries: list[_Entry] = []
        self._slots: list[_Entry | None] = [None] * (
            2 * (table_bytes // _ENTRY_BYTES) + 3
        )

    def entry(self, text_hash: int, text: bytes) -> _Entry | None:
        """Get or insert the entry for ``text``. Return None if it is new and the table is full."""
        slot = text_hash % len(self._slots)
        while (existing := self._slots[slot]) is not None:
            if existing.hash == text_hash and existing.text == text:
                return existing
            slot = (slot + 1) % len(self._slots)
        if self.room <= 0 and self.entries:
            return None
        self.room -= len(text) + _ENTRY_BYTES
        self._slots[slot] = new_entry = _Entry(slot, text_hash, text)
        self.entries.append(new_entry)
        return new_entry


def _combine_duplicates(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine duplicates map-side: each flush emits one record per distinct text, with sorted IDs."""

    def build_tables() -> Iterator[TextHashTable]:
        table = TextHashTable(table_bytes)
        for text_hash, text, ids in _iter_records(batches):
            table.entry(text_hash, text).ids.extend(ids)
            table.room -= _ID_BYTES
            if table.room <= 0:
                yield table
                table = TextHashTable(table_bytes)
        yield table

    merged = (
        {
            "hash": entry.hash,
            "text": entry.text,
            "ids": sorted(entry.ids, key=_nulls_last),
        }
        for table in build_tables()
        for entry in table.entries
    )
    return _to_record_batches(merged, _RECORD_SCHEMA)


def _group_bucket_records(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit a ``member`` or ``spilled`` row per record, then a ``group`` row per occupied slot."""

    def generate_rows() -> Iterator[dict]:
        table = TextHashTable(table_bytes)
        for record_idx, (text_hash, text, ids) in enumerate(_iter_records(batches)):
            entry = table.entry(text_hash, text)
            if entry is None:
                size = len(text) + _ENTRY_BYTES
                yield {
                    "kind": "spilled",
                    "hash": text_hash,
                    "text": text,
                    "ids": ids,
                    "size": size,
                }
                continue
            if not entry.ids or _nulls_last(ids[0]) < _nulls_last(entry.ids[0]):
                entry.ids, entry.keeper = ids[:1], record_idx
            entry.size += len(ids)
            yield {
                "kind": "member",
                "slot": entry.slot,
                "serial": record_idx,
                "ids": ids,
            }
        for entry in table.entries:
            yield {
                "kind": "group",
                "slot": entry.slot,
                "serial": entry.keeper,
                "keep_id": entry.ids[0],
                "size": entry.size,
                "text_sha256": hashlib.sha256(entry.text).hexdigest(),
            }

    return _to_record_batches(generate_rows(), _RESULT_SCHEMA)


def _nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def _iter_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bytes, list]]:
    for batch in row_slices(batches):
        yield from zip(*[batch[name].to_pylist() for name in _RECORD_SCHEMA.names])


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += (
            _ENTRY_BYTES
            + len(row.get("text", b""))
            + _ID_BYTES * len(row.get("ids", ()))
        )
        if buffer_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
