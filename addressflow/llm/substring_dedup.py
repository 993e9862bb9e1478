"""Find and remove duplicate passages in a corpus by iteratively doubling the window length.

A window of words can be a duplicate only if every shorter window inside it is. Each pass therefore
keeps only the passages made of duplicate windows, and the next checks those with windows twice as
long, until no candidates remain or the target length is reached. The first pass prunes most text.

Each pass hash-partitions the passages into chunks. A chunk sends one fingerprint per distinct
window to that fingerprint's hash bucket and receives a duplicate flag for each. This limits skew:
even a passage shared by a third of all documents adds only one entry per chunk to its buckets.
Window positions are never shuffled, because the flags are returned in request order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, nullif, pmod, xxhash64

from addressflow.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    as_lists,
    bytes_of,
    hash_spans,
    mix64,
    n_distinct_before,
    lengths_to_offsets,
    parent_indices,
    span_indices,
    run_sums,
    true_spans,
)
from addressflow.llm.batches import text_or_empty, text_bytes, text_slices
from addressflow.llm.id_filter import NO_ID, doc_id_or_sentinel
from addressflow.llm.shingles import is_space
from addressflow.operators.skew import spread_join
from addressflow.session import get_parallelism, stage

# A chunk needs about 30x its size in memory. Texts are not split, so a longer one enlarges its chunk.
CHUNK_BYTES = 6 << 20

# The hash distinguishes different texts that share an id.
_ROW = ("doc_id", "text_hash")
_PASSAGES = (
    "doc_id BIGINT, text_hash BIGINT, first_word BIGINT, n_words BIGINT, text BINARY"
)
_CUT_TEXTS = """
    doc_id BIGINT, n_words BIGINT, n_removed BIGINT,
    spans ARRAY<STRUCT<first_word BIGINT, n_words BIGINT>>, text STRING"""
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 13, first_length: int = 4
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as zero-based
    word positions, and the remaining ``text`` with its whitespace preserved. Words are split on
    ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input, so the first occurrence is always kept, as are repeats within a single document.

    A null or empty text has no words. A null id sorts first. Rows with the same id are never
    deduplicated against each other, and duplicate input rows produce identical output rows.
    """
    if min(min_words, first_length) < 1:
        raise ValueError("min_words and first_length must be positive")
    rows = _rows(docs)
    passages = rows.withColumn("first_word", lit(0))
    length = first_length
    while length < min_words:
        passages = _DedupPass(length, min_words).survivors(passages)
        length *= 2
    duplicates = _DedupPass(
        min_words, min_words, exact=True, earlier_only=True
    ).survivors(passages)
    spans = duplicates.groupBy(*_ROW).agg(
        expr("collect_list(struct(first_word, n_words)) spans")
    )
    deduplicated = spread_join(rows, stage(spans), _ROW, "left").mapInArrow(
        _remove_spans, _CUT_TEXTS
    )
    return deduplicated.withColumn("doc_id", nullif("doc_id", lit(NO_ID)))


def longest_repeats(docs: DataFrame, first_length: int = 8) -> DataFrame:
    """Estimate the length of each document's longest duplicate passage.

    Use this to choose ``min_words`` for ``remove_duplicate_substrings``. The window length doubles
    from ``first_length`` until no duplicates remain. For each ``doc_id``, ``n_words`` is the largest
    tested length at which one of its windows occurs at least twice in the corpus. Documents with
    no such window are omitted.
    """
    passages = _rows(docs).withColumn("first_word", lit(0))
    length = first_length
    results = []
    while not results or not passages.isEmpty():
        passages = _DedupPass(length, length, exact=True).survivors(passages)
        results.append(
            passages.select("doc_id", lit(length).cast("long").alias("n_words"))
        )
        length *= 2
        passages = passages.filter(col("n_words") >= length)
    return (
        reduce(DataFrame.union, results)
        .groupBy("doc_id")
        .agg(expr("max(n_words) AS n_words"))
    )


def fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """Hash each window of ``length`` words to 64 bits by combining the hashes of its two halves."""
    hashes, width = mix64(words), 1
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        width = width + step
    return hashes


@dataclass(frozen=True)
class _DedupPass:
    """One pass over windows of ``length`` words that keeps passages of at least ``min_words``.

    A window is a duplicate if it occurs at least twice or, with ``earlier_only``, if it also occurs
    under a smaller id. In addition to the bits that select its bucket, a fingerprint has 96 bits if
    ``exact`` is set. Otherwise it has 32, which gives a few false positives per ten thousand
    windows but no false negatives. The bucket count scales with the corpus, so this rate is
    independent of corpus size.
    """

    length: int
    min_words: int
    exact: bool = False
    earlier_only: bool = False

    def survivors(self, passages: DataFrame) -> DataFrame:
        """Return the spans of ``passages`` in which every window is a duplicate."""
        passages = passages.select(*_ROW, "first_word", "text")
        if not (total_bytes := text_bytes(passages)):
            return passages.withColumn("n_words", lit(0)).limit(0)
        n_partitions = max(
            math.ceil(total_bytes / CHUNK_BYTES), get_parallelism(passages.sparkSession)
        )
        chunked = passages.withColumn("chunk", pmod(xxhash64(*_ROW), lit(n_partitions)))
        chunks = chunked.repartition(n_partitions, "chunk").distinct().groupBy("chunk")
        requests = chunks.applyInArrow(
            lambda chunk: _WindowChunk(chunk, self, n_partitions).questions(),
            "chunk BIGINT, bucket BIGINT, prints BINARY, first_ids BINARY",
        )
        buckets = requests.repartition(n_partitions, "bucket").groupBy("bucket")
        responses = buckets.applyInArrow(
            lambda bucket: self._answers(bucket),
            "chunk BIGINT, bucket BIGINT, flags BINARY",
        )
        duplicates = chunks.cogroup(responses.groupBy("chunk")).applyInArrow(
            lambda chunk, flags: _WindowChunk(chunk, self, n_partitions).survivors(
                flags
            ),
            _PASSAGES,
        )
        return _stage_and_release_shuffles(duplicates)

    def _answers(self, bucket: pa.Table) -> pa.Table:
        width = 12 if self.exact else 4
        hashes, offsets = bytes_of(bucket["prints"])
        codes = _factorize_rows(hashes.reshape(-1, width))
        if self.earlier_only:
            first_ids = bytes_of(bucket["first_ids"])[0].view(np.int64)
            min_ids = np.full(len(codes), np.iinfo(np.int64).max)
            np.minimum.at(min_ids, codes, first_ids)
            is_duplicate = first_ids > min_ids[codes]
        else:
            is_duplicate = np.bincount(codes)[codes] > 1
        request_keys = bucket.select(["chunk", "bucket"])
        return request_keys.append_column(
            "flags", as_binary(is_duplicate, offsets // width)
        )


class _WindowChunk:
    """The word windows of one chunk of passages. Results do not depend on input row order."""

    def __init__(self, passages: pa.Table, dedup_pass: _DedupPass, n_buckets: int):
        sort_keys = [(name, "ascending") for name in (*_ROW, "first_word")]
        self._passages = passages.sort_by(sort_keys)
        self._level = dedup_pass
        self._data, offsets = bytes_of(self._passages["text"])
        self._starts, self._lengths = true_spans(~is_space(self._data), offsets)
        self._word_offsets = np.searchsorted(self._starts, offsets)
        n_windows = np.maximum(np.diff(self._word_offsets) - dedup_pass.length + 1, 0)
        self._window_offsets = lengths_to_offsets(n_windows)

        words = hash_spans(self._data, self._starts, self._lengths)
        windows = span_indices(self._word_offsets[:-1], n_windows)
        hash_parts = [
            fingerprints(words + seed, dedup_pass.length)[windows]
            for seed in range(1 + dedup_pass.exact)
        ]
        hashes = np.column_stack(hash_parts).view(np.uint32)
        self._numbers = _factorize_rows(hashes)
        self._firsts = np.flatnonzero(self._numbers == n_distinct_before(self._numbers))
        buckets = (hashes[self._firsts, 0] % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        self._asked = np.argsort(buckets, kind="stable")
        self._per_bucket = np.bincount(buckets)
        self._prints = hashes[:, 1:]

    def questions(self) -> pa.Table:
        """Build a request per bucket: distinct fingerprints and, if needed, each one's minimum id."""
        buckets = np.flatnonzero(self._per_bucket)
        windows = self._firsts[self._asked]
        offsets = lengths_to_offsets(self._per_bucket[buckets])
        hashes = as_binary(
            self._prints[windows].ravel(), offsets * self._prints.shape[1]
        )
        first_ids = pa.nulls(len(buckets), pa.binary())
        if self._level.earlier_only:
            first_ids = as_binary(self._doc_ids()[windows], offsets)
        chunk = pa.repeat(self._passages["chunk"][0], len(buckets))
        return pa.table(
            dict(chunk=chunk, bucket=buckets, prints=hashes, first_ids=first_ids)
        )

    def survivors(self, responses: pa.Table) -> pa.Table:
        """Return the runs of windows that are duplicated in this chunk or flagged in ``responses``."""
        is_remote_dup = np.empty(len(self._asked), bool)
        is_remote_dup[self._asked] = bytes_of(responses.sort_by("bucket")["flags"])[0]
        if self._level.earlier_only:
            doc_ids = self._doc_ids()
            is_local_dup = doc_ids > doc_ids[self._firsts][self._numbers]
        else:
            is_local_dup = np.bincount(self._numbers)[self._numbers] > 1
        windows, n_windows = true_spans(
            is_local_dup | is_remote_dup[self._numbers], self._window_offsets
        )
        n_words = n_windows + self._level.length - 1
        windows, n_words = (
            values[n_words >= self._level.min_words] for values in (windows, n_words)
        )

        passage_indices = np.searchsorted(self._window_offsets, windows, "right") - 1
        relative_starts = windows - self._window_offsets[passage_indices]
        first_word = self._word_offsets[passage_indices] + relative_starts
        ends = (
            self._starts[first_word + n_words - 1]
            + self._lengths[first_word + n_words - 1]
        )
        texts = [
            self._data[start:end].tobytes()
            for start, end in zip(self._starts[first_word], ends)
        ]
        return pa.table(
            {
                **{name: self._passages[name].take(passage_indices) for name in _ROW},
                "first_word": self._passages["first_word"].to_numpy()[passage_indices]
                + relative_starts,
                "n_words": n_words,
                "text": pa.array(texts, pa.binary()),
            }
        )

    def _doc_ids(self) -> np.ndarray:
        return self._passages["doc_id"].to_numpy()[parent_indices(self._window_offsets)]


def _rows(docs: DataFrame) -> DataFrame:
    rows = docs.select(
        doc_id_or_sentinel(), text_or_empty("text").cast("binary").alias("text")
    )
    return rows.withColumn("text_hash", xxhash64("text"))


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct matrix row, in order of first appearance."""
    width = rows.shape[1] * rows.itemsize
    arrow_type = {4: pa.uint32(), 8: pa.uint64()}.get(width, pa.binary(width))
    packed = pa.Array.from_buffers(
        arrow_type, len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    return packed.dictionary_encode().indices.to_numpy()


def _stage_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` with shuffle cleanup on, so unused shuffle files do not accumulate per pass."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLES)
    conf.set(_RELEASE_SHUFFLES, True)
    try:
        return stage(rows)
    finally:
        conf.set(_RELEASE_SHUFFLES, previous_value)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in text_slices(batches):
        data, offsets = bytes_of(docs["text"])
        starts, lengths = true_spans(~is_space(data), offsets)
        word_offsets = np.searchsorted(starts, offsets)
        spans = docs["spans"].flatten()
        n_spans = docs["spans"].value_lengths().fill_null(0)
        first_word = (
            np.repeat(word_offsets[:-1], n_spans) + spans.field("first_word").to_numpy()
        )
        is_removed = np.zeros(len(starts), bool)
        is_removed[span_indices(first_word, spans.field("n_words").to_numpy())] = True

        first_word, n_words = true_spans(is_removed, word_offsets)
        last_word = first_word + n_words - 1
        spans = np.searchsorted(first_word, word_offsets)
        n_bytes = starts[last_word] + lengths[last_word] - starts[first_word]
        remaining = np.delete(data, span_indices(starts[first_word], n_bytes))
        merged_spans = [first_word - word_offsets[parent_indices(spans)], n_words]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": np.diff(word_offsets),
                "n_removed": run_sums(n_words, spans),
                "spans": as_lists(
                    pa.StructArray.from_arrays(merged_spans, ["first_word", "n_words"]),
                    spans,
                ),
                "text": as_binary(
                    remaining, offsets - lengths_to_offsets(n_bytes)[spans]
                ).cast(pa.string()),
            }
        )
