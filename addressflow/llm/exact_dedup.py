"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-oka, 1983).

Records are hash-partitioned by content, first by Spark's shuffle and then recursively into spill
files, until each bucket fits in an open-addressing hash table. The table compares full content, so
hash collisions cannot merge distinct texts.

Duplicates are combined map-side before the shuffle. A text that makes up a third of the corpus
therefore reaches its bucket as one record per map-side hash table. Its documents resolve their
group through that record's ``ticket`` (a partial group ID), without being collected in one task.
When only the deduplicated rows are needed, the records carry the full rows, avoiding a join back.
"""

import hashlib
import os
import pickle
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_first,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StringType, StructType

from addressflow.llm.batches import SLICE_BYTES
from addressflow.llm.id_filter import NO_ID, doc_id_or_sentinel
from addressflow.session import new_scratch_folder

TABLE_BYTES = 64 << 20
FAN_OUT = 16

_RECORD_OVERHEAD = 300
_ROWS_PER_BATCH = 1_000
# Shuffled rows with content are combined records; the rest map a document to its partial group ID.
_SENT = "route BIGINT, ticket BIGINT, doc_id BIGINT, copies BIGINT, content BINARY"
_JUDGED = """ticket BIGINT, doc_id BIGINT, keep_id BIGINT, group_size BIGINT, digest BINARY,
    wins BOOLEAN"""
_SURVIVORS = "route BIGINT, doc_id BIGINT, text BINARY, others BINARY"


def find_duplicate_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group rows whose ``text`` is identical after ASCII lowercasing.

    For each row, returns ``doc_id``, ``keep_id`` (the largest ID in its group), ``group_size``,
    ``kept`` (true for one row per group) and ``text_sha256`` of the lowercased text. Null and empty
    texts form one group. Repeated rows are all counted but kept at most once. A null ID sorts below
    all others. Each task holds up to ``table_bytes`` of text in memory, or a single text if that
    is larger.
    """
    # Sort so that row IDs are deterministic across task retries.
    with_row_ids = (
        docs.select(doc_id_or_sentinel(), _text_bytes())
        .sortWithinPartitions("doc_id", "text")
        .select(monotonically_increasing_id(), "doc_id", coalesce("text", lit(b"")))
    )
    shuffle_schema, resolved_schema = (
        to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (_SENT, _JUDGED)
    )
    spill_folder = new_scratch_folder(docs.sparkSession)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _as_batches(
            _combine_duplicates(_as_rows(batches), table_bytes), shuffle_schema
        )

    def resolve_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _as_batches(
            _resolve_duplicate_groups(_as_rows(batches), table_bytes, spill_folder),
            resolved_schema,
        )

    resolved = (
        with_row_ids.mapInArrow(combine, _SENT)
        .repartition("route")
        .mapInArrow(resolve_groups, _JUDGED)
    )
    group_window = Window.partitionBy("ticket").orderBy(desc_nulls_first("doc_id"))
    group_columns = ("keep_id", "group_size", "digest", "wins")
    return (
        resolved.select(
            "doc_id",
            *(first(name).over(group_window).alias(name) for name in group_columns),
            (row_number().over(group_window) - 1).alias("place"),
        )
        .where("place > 0")
        .select(
            nullif("doc_id", lit(NO_ID)).alias("doc_id"),
            nullif("keep_id", lit(NO_ID)).alias("keep_id"),
            "group_size",
            expr("wins AND place = 1 AS kept"),
            expr("lower(hex(digest)) AS text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return the row that ``find_duplicate_groups`` keeps per group, with all columns unchanged.

    The input is scanned once, deduplicated map-side and shuffled once. Ties between duplicates with
    equal or null IDs are broken by comparing their bytes, so the result never depends on the order
    of the rows.
    """
    # Pass strings through Python as bytes to skip decoding and preserve invalid UTF-8.
    payload_schema = StructType()
    for i, field in enumerate(docs.schema):
        is_string = isinstance(field.dataType, StringType)
        payload_schema.add(f"_{i}", BinaryType() if is_string else field.dataType)
    payload = struct("*").withField("text", lit(None)).cast(payload_schema)
    rows = docs.select(doc_id_or_sentinel(), _text_bytes(), payload.alias("others"))
    output_schema = StructType().add("text", BinaryType()).add("others", payload_schema)
    shuffle_schema, arrow_output_schema = map(
        to_arrow_schema, (StructType.fromDDL(_SURVIVORS), output_schema)
    )
    spill_folder = new_scratch_folder(docs.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        survivors = _deduplicate_map_side(_as_rows(batches), table_bytes)
        return _as_batches(
            ((_partition_key(row), *row.parts()) for row in survivors), shuffle_schema
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _as_batches(
            _deduplicate_reduce_side(_as_rows(batches), table_bytes, spill_folder),
            arrow_output_schema,
        )

    deduplicated = (
        rows.mapInArrow(map_partition, _SURVIVORS)
        .repartition("route")
        .mapInArrow(reduce_partition, output_schema)
    )
    text = col("text").cast(docs.select("text").schema[0].dataType)
    restored_row = col("others").cast(docs.schema.toNullable()).withField("text", text)
    return deduplicated.select(restored_row.alias("row")).select("row.*")


@dataclass
class Record:
    """A duplicate group: its largest doc ID, row count and partial group IDs (that doc's first)."""

    content: bytes
    doc_id: int
    copies: int
    tickets: list[int]

    @property
    def n_bytes(self) -> int:
        """Estimated memory usage in bytes."""
        return len(self.content) + _RECORD_OVERHEAD

    def parts(self) -> tuple:
        """Return the constructor arguments, for serialization."""
        return self.content, self.doc_id, self.copies, self.tickets

    def absorb(self, other: "Record") -> None:
        """Merge ``other`` into this record."""
        offset = len(self.tickets)
        self.copies += other.copies
        self.tickets += other.tickets
        if other.tickets and (other.doc_id, other.tickets[0]) > (
            self.doc_id,
            self.tickets[0],
        ):
            self.tickets[0], self.tickets[offset] = (
                self.tickets[offset],
                self.tickets[0],
            )
        self.doc_id = max(self.doc_id, other.doc_id)


@dataclass
class Survivor:
    """The row retained for a duplicate group, with its non-text columns pickled in ``others``."""

    doc_id: int
    text: bytes | None
    others: bytes

    @property
    def content(self) -> bytes:
        """The deduplication key."""
        return (self.text or b"").lower()

    @property
    def n_bytes(self) -> int:
        """Estimated memory usage in bytes."""
        return len(self.text or b"") + len(self.others) + _RECORD_OVERHEAD

    def parts(self) -> tuple:
        """Return the constructor arguments, for serialization."""
        return self.doc_id, self.text, self.others

    def absorb(self, other: "Survivor") -> None:
        """Replace this row's values with those of ``other`` if it ranks higher."""
        winner = max(
            self, other, key=lambda r: (r.doc_id, r.text is not None, r.text, r.others)
        )
        self.doc_id, self.text, self.others = winner.parts()


AnyRecord = Record | Survivor


class ContentHashTable:
    """An open-addressing hash table with linear probing, keyed by record content."""

    def __init__(self):
        self._slots: list[AnyRecord | None] = [None] * 8
        self.n_records = self.n_bytes = 0

    def add(self, record: AnyRecord) -> AnyRecord:
        """Insert ``record`` or merge it into an existing duplicate; return the stored record."""
        slot = self._slot_of(record.content)
        if (stored := self._slots[slot]) is not None:
            self.n_bytes -= stored.n_bytes
            stored.absorb(record)
            self.n_bytes += stored.n_bytes
            return stored
        self._slots[slot] = record
        self.n_records += 1
        self.n_bytes += record.n_bytes
        if 2 * self.n_records > len(self._slots):
            old_slots, self._slots = self._slots, [None] * (4 * len(self._slots))
            for entry in filter(None, old_slots):
                self._slots[self._slot_of(entry.content)] = entry
        return record

    def drain(self) -> Iterator[AnyRecord]:
        """Clear the table and return its records."""
        slots, self._slots, self.n_records, self.n_bytes = self._slots, [None] * 8, 0, 0
        return filter(None, slots)

    def _slot_of(self, content: bytes) -> int:
        slot = xxhash.xxh3_64_intdigest(content) % len(self._slots)
        while (stored := self._slots[slot]) is not None and stored.content != content:
            slot = (slot + 1) % len(self._slots)
        return slot


class SpillableBucket(ExitStack):
    """A deduplication bucket that spills to ``FAN_OUT`` files whenever its hash table is full.

    The files are written to a new subfolder of ``spill_folder``; closing the bucket deletes it.
    """

    def __init__(self, table_bytes: int, spill_folder: str, depth: int = 1):
        super().__init__()
        self._table_bytes = table_bytes
        self._spill_folder = spill_folder
        self._depth = depth
        self._table, self._files = ContentHashTable(), {}

    def add(self, record: AnyRecord) -> None:
        """Add a record. All records in a bucket must have the same type."""
        self._kind = type(record)
        self._table.add(record)
        if self._table.n_bytes > self._table_bytes and self._table.n_records > 1:
            self._spill()

    def distinct(self) -> Iterator[AnyRecord]:
        """Yield one merged record per key, recursing into each spill file with a new hash seed."""
        if not self._files:
            yield from self._table.drain()
            return
        self._spill()
        for file in self._files.values():
            file.close()
        for path in self._files:
            with SpillableBucket(
                self._table_bytes, self._spill_folder, self._depth + 1
            ) as sub_bucket:
                with self._system.open_input_stream(path, "zstd", 1 << 16) as file:
                    while length_prefix := file.read(8):
                        sub_bucket.add(
                            self._kind(
                                *pickle.loads(file.read(int.from_bytes(length_prefix)))
                            )
                        )
                yield from sub_bucket.distinct()

    def _spill(self) -> None:
        files = list(self._files.values()) or self._open_files()
        for record in self._table.drain():
            serialized = pickle.dumps(record.parts())
            partition = xxhash.xxh3_64_intdigest(record.content, self._depth) % FAN_OUT
            files[partition].write(len(serialized).to_bytes(8) + serialized)

    def _open_files(self) -> list[pa.NativeFile]:
        spill_uri = f"{self._spill_folder}/{uuid.uuid4().hex}"
        # Hadoop and Arrow use different URI schemes for S3.
        spill_uri = re.sub("^s3[an]:", "s3:", spill_uri)
        self._system, folder = FileSystem.from_uri(
            spill_uri if ":/" in spill_uri else os.path.abspath(spill_uri)
        )
        self._system.create_dir(folder)
        self.callback(self._system.delete_dir, folder)
        for path in (f"{folder}/{partition}" for partition in range(FAN_OUT)):
            self._files[path] = self.enter_context(
                self._system.open_output_stream(path, "zstd")
            )
        return list(self._files.values())


def _text_bytes() -> Column:
    return col("text").cast("string").cast("binary").alias("text")


def _partition_key(record: AnyRecord) -> int:
    return xxhash.xxh64_intdigest(record.content) >> 1


def _combine_duplicates(rows: Iterable[tuple], table_bytes: int) -> Iterator[tuple]:
    table = ContentHashTable()

    def flush_records() -> Iterator[tuple]:
        for record in table.drain():
            yield _partition_key(record), record.tickets[
                0
            ], record.doc_id, record.copies, record.content

    n_rows = 0
    for row_id, doc_id, text in rows:
        record = table.add(Record(text.lower(), doc_id, 1, []))
        record.tickets = record.tickets or [row_id]
        yield row_id, record.tickets[0], doc_id, None, None
        n_rows += 1
        # Also flush on row count, to bound the number of documents per partial group.
        if max(table.n_bytes, n_rows * _RECORD_OVERHEAD) > table_bytes:
            yield from flush_records()
            n_rows = 0
    yield from flush_records()


def _resolve_duplicate_groups(
    rows: Iterable[tuple], table_bytes: int, spill_folder: str
) -> Iterator[tuple]:
    with SpillableBucket(table_bytes, spill_folder) as bucket:
        for _, partial_group_id, doc_id, count, content in rows:
            if content is None:
                yield partial_group_id, doc_id, None, None, None, None
            else:
                bucket.add(Record(content, doc_id, count, [partial_group_id]))
        for group in bucket.distinct():
            digest = hashlib.sha256(group.content).digest()
            for i, partial_group_id in enumerate(group.tickets):
                yield partial_group_id, None, group.doc_id, group.copies, digest, i == 0


def _deduplicate_map_side(
    rows: Iterable[tuple], table_bytes: int
) -> Iterator[Survivor]:
    table = ContentHashTable()
    for doc_id, text, payload in rows:
        table.add(Survivor(doc_id, text, pickle.dumps(tuple(payload.values()))))
        if table.n_bytes > table_bytes:
            yield from table.drain()
    yield from table.drain()


def _deduplicate_reduce_side(
    rows: Iterable[tuple], table_bytes: int, spill_folder: str
) -> Iterator[tuple]:
    with SpillableBucket(table_bytes, spill_folder) as bucket:
        for _, *fields in rows:
            bucket.add(Survivor(*fields))
        for survivor in bucket.distinct():
            yield survivor.text, pickle.loads(survivor.others)


def _as_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            columns = batch.slice(start, _ROWS_PER_BATCH).columns
            yield from zip(*(column.to_pylist() for column in columns))


def _as_batches(rows: Iterable[tuple], layout: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``SLICE_BYTES`` to bound output buffering for long texts."""
    rows = iter(rows)
    while True:
        buffer, n_bytes = [], 0
        while n_bytes < SLICE_BYTES and (row := next(rows, None)):
            buffer.append(row)
            n_bytes += _RECORD_OVERHEAD + sum(
                len(value) for value in row if isinstance(value, bytes)
            )
        if not buffer:
            return
        yield pa.record_batch([list(column) for column in zip(*buffer)], schema=layout)
