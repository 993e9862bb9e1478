"""Ranked lexical search: integer BM25 with term-at-a-time evaluation and accumulator pruning.

The index is partitioned by document into segments, so building it needs no shuffle, and a term that
appears in every text has one short posting list per segment rather than a huge one. Queries are
hashed into blocks, and each block is cogrouped, per segment, with the posting lists of its terms.

Within a segment, query terms are scored from rarest to most common. Once the remaining terms
cannot lift a new document to the kth best partial score, no more accumulators are created, and the
long lists that follow only update the remaining top-k candidates (the "continue" strategy of Moffat
and Zobel, "Self-indexing inverted files for fast text retrieval", 1996, with a bound that makes it
exact). Terms are compared as strings, and weights come from corpus-wide counts.
"""

import math
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    translate,
    xxhash64,
)

from addressflow.llm.arrays import (
    as_binary,
    bytes_of,
    lengths_to_offsets,
    parent_indices,
    run_sums,
    true_spans,
)
from addressflow.llm.batches import (
    is_one_long_text,
    text_or_empty,
    split_long_text,
    sum_by_key,
    text_shards,
)
from addressflow.llm.id_filter import NO_ID, doc_id_or_sentinel
from addressflow.operators.rows import first_n_per_key
from addressflow.operators.skew import spread_join
from addressflow.session import stage

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEGMENT_BYTES = 12 << 20
TERMS_PER_BLOCK = 50_000

# The empty term never occurs in text, so its row stores the segment's documents instead of postings.
INDEX = (
    "segment BIGINT, term STRING, n_docs BIGINT, n_occurrences BIGINT, entries BINARY"
)
_POSTING = np.dtype([("document", "<i4"), ("count", "<i4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("length", "<i8")])
_IN_TERM = np.array([re.match(TERM, chr(byte)) is not None for byte in range(256)])


class PostingList(NamedTuple):
    """The ``documents`` containing a term, in ascending order, with their unweighted scores."""

    documents: np.ndarray
    impacts: np.ndarray
    max_impact: int


def build_index(docs: DataFrame) -> DataFrame:
    """Build the inverted index with ``index_rows`` and stage it in shared storage."""
    return stage(index_rows(docs))


def index_rows(docs: DataFrame) -> DataFrame:
    """Build ``INDEX`` rows from ``doc_id`` and ``text``. Write them to storage before searching.

    Only A-Z is lowercased. Every row is a document, including duplicates, and null or empty text
    gives a document with no terms. A segment needs about 25 times its size in memory. A text that
    exceeds the segment size gets its own segment and is counted in chunks.
    """
    rows = docs.select(doc_id_or_sentinel(), text_or_empty("text"))
    return rows.mapInArrow(partial(_build_segments, limit=SEGMENT_BYTES), INDEX)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 75,
) -> DataFrame:
    """Return the top ``k`` hits (``rank``, ``doc_id``, ``score``) per query (``item_id``, ``text``).

    A term's weight is floor(1000 ln((2N + 2) / (2 df + 1))) times its frequency in the query, where
    N is the number of documents with terms. See ``_BM25Ranker`` for the rest of the formula.

    Ties are broken by ascending ``doc_id``, nulls first. A score of 0 is not a match, so a query
    with no indexed terms returns no rows. Queries are deduplicated, and different texts with the
    same ``item_id``, which may be null, are merged into one query.
    """
    terms = stage(_query_terms(queries))
    n_blocks = max(math.ceil(terms.count() / TERMS_PER_BLOCK), 1)
    terms = terms.withColumn("block", pmod(xxhash64("item_id"), lit(n_blocks)))
    vocabulary = terms.selectExpr(
        "block", "explode(array(term, '')) AS term"
    ).distinct()
    postings = spread_join(index, stage(vocabulary), ["term"])

    segments = index.filter("term = ''")
    n_docs, n_terms = (
        n or 0 for n in segments.groupBy().sum("n_docs", "n_occurrences").first()
    )
    weight_expr = (
        f"count * floor(1000 * ln({2 * n_docs + 2}D / (2 * df + 1))) AS weight"
    )
    query_blocks = stage(
        postings.groupBy("block", "term")
        .agg(expr("sum(n_docs) AS df"))
        .join(terms, ["block", "term"])
        .groupBy("block", "item_id")
        .agg(
            expr(f"sort_array(collect_list(struct(df, term, {weight_expr}))) AS terms")
        )
        .groupBy("block")
        .agg(expr("collect_list(struct(item_id, terms)) AS queries"))
    )
    segment_queries = spread_join(
        postings.filter("term = ''").select("block", "segment"), query_blocks, ["block"]
    )
    segment_queries = segment_queries.selectExpr(
        "block AS of_block", "segment AS in_segment", "inline(queries)"
    )
    ranker = _BM25Ranker(n_docs, n_terms, k, k1_tenths, b_percent)
    segment_hits = (
        postings.select("block", "segment", "term", "entries")
        .groupBy("block", "segment")
        .cogroup(segment_queries.groupBy("of_block", "in_segment"))
        .applyInArrow(
            lambda posting_lists, query_block: ranker.best_in_segment(
                posting_lists, query_block
            ),
            "item_id BIGINT, doc_id BIGINT, score BIGINT",
        )
    )
    top_hits = first_n_per_key(segment_hits, ["item_id"], ["score DESC", "doc_id"], k)
    return top_hits.selectExpr(
        "item_id", "rank", f"nullif(doc_id, {NO_ID}L) AS doc_id", "score"
    )


def accumulate(
    terms: Sequence[tuple[int, PostingList]], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate documents and their exact scores, covering the top ``k`` and any ties.

    ``terms`` holds (weight, posting list) pairs, rarest term first.
    """
    max_remaining = sum(weight * postings.max_impact for weight, postings in terms)
    candidates = np.zeros(0, np.int32)
    scores = np.zeros(0, np.int64)
    kth_score = 0
    for weight, (documents, impacts, max_impact) in terms:
        if max_remaining >= kth_score:
            merged_docs = np.union1d(candidates, documents)
            merged_scores = np.zeros(len(merged_docs), np.int64)
            merged_scores[merged_docs.searchsorted(candidates)] = scores
            candidates, scores = merged_docs, merged_scores
        positions = documents[:-1].searchsorted(candidates)
        scores += weight * impacts[positions] * (documents[positions] == candidates)
        max_remaining -= weight * max_impact
        if len(candidates) >= k:
            kth_score = np.partition(scores, -k)[-k]
            is_competitive = scores + max_remaining >= kth_score
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
    return candidates, scores


@dataclass(frozen=True)
class _BM25Ranker:
    """BM25 ranker for ``n_docs`` documents totalling ``n_terms`` terms. Impacts are scaled by 1e6."""

    n_docs: int
    n_terms: int
    k: int
    k1_tenths: int
    b_percent: int

    def best_in_segment(self, postings: pa.Table, queries: pa.Table) -> pa.Table:
        """Return each query's top ``k`` documents within one segment."""
        entries = dict(
            zip(postings["term"].to_pylist(), postings["entries"].to_pylist())
        )
        documents = np.frombuffer(entries.pop(""), _DOCUMENT)
        norms = np.array(
            [self._norm(length) for length in documents["length"].tolist()], np.int64
        )
        posting_lists = {
            term: self._impacts(packed, norms) for term, packed in entries.items()
        }
        hits = {"item_id": [], "doc_id": [], "score": []}
        for query in queries.to_pylist():
            terms = [
                (t["weight"], posting_lists[t["term"]])
                for t in query["terms"]
                if t["term"] in posting_lists
            ]
            candidates, scores = accumulate(terms, self.k)
            doc_ids = documents["doc_id"][candidates]
            top_indices = np.lexsort((doc_ids, -scores))[
                : min(self.k, np.count_nonzero(scores))
            ]
            hits["item_id"] += [query["item_id"]] * len(top_indices)
            hits["doc_id"] += doc_ids[top_indices].tolist()
            hits["score"] += scores[top_indices].tolist()
        return pa.table(
            {name: pa.array(values, pa.int64()) for name, values in hits.items()}
        )

    def _norm(self, length: int) -> int:
        """Return the length norm, 100 at average length. The product may exceed 64 bits."""
        scaled_length = self.b_percent * length * self.n_docs // max(self.n_terms, 1)
        return 100 - self.b_percent + scaled_length

    def _impacts(self, packed: bytes, norms: np.ndarray) -> PostingList:
        postings = np.frombuffer(packed, _POSTING)
        documents = postings["document"].copy()
        counts = postings["count"].astype(np.int64)
        impacts = 10**9 * counts // (1000 * counts + self.k1_tenths * norms[documents])
        return PostingList(documents, impacts, int(impacts.max()))


def _query_terms(queries: DataFrame) -> DataFrame:
    distinct_queries = queries.select(
        col("item_id").cast("long"), text_or_empty("text")
    ).distinct()
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    term = explode(regexp_extract_all(lowercase_text, lit(TERM), 0)).alias("term")
    return distinct_queries.select("item_id", term).groupBy("item_id", "term").count()


def _build_segments(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, docs in enumerate(text_shards(batches, limit), first_segment_id):
        is_long = is_one_long_text(docs["text"], limit)
        for columns in (
            _invert_long_document(docs, limit // 8)
            if is_long
            else _invert_segment(docs)
        ):
            batch = pa.record_batch(
                list(columns), ["term", "n_docs", "n_occurrences", "entries"]
            )
            yield batch.add_column(0, "segment", np.full(len(batch), segment_id))


def _extract_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize ``texts`` and return the dictionary-encoded terms with per-text offsets."""
    data, offsets = bytes_of(pc.ascii_lower(texts))
    in_term = _IN_TERM[data]
    starts, lengths = true_spans(in_term, offsets)
    terms = as_binary(data[in_term], lengths_to_offsets(lengths)).dictionary_encode()
    return terms, np.searchsorted(starts, offsets)


def _invert_long_document(doc: pa.RecordBatch, size: int) -> Iterator[tuple]:
    """Index a single long text in chunks, with the same output format as ``_invert_segment``.

    Only its distinct terms and those of one chunk of about ``size`` bytes are held in memory.
    """

    def count_terms(chunk: pa.Array) -> pa.Table:
        terms = _extract_terms(chunk)[0]
        return pa.table(
            {"term": terms.dictionary, "count": np.bincount(terms.indices.to_numpy())}
        )

    chunks = split_long_text(doc["text"], lambda data: ~_IN_TERM[data], size)
    schema = pa.schema({"term": pa.binary(), "count": pa.int64()})
    partial_counts = pa.Table.from_batches(sum_by_key(map(count_terms, chunks)), schema)
    term_counts = partial_counts.group_by("term", use_threads=False).aggregate(
        [("count", "sum")]
    )
    vocabulary = term_counts["term"].combine_chunks().cast(pa.string())
    counts = term_counts["count_sum"].to_numpy()

    document = np.rec.fromarrays([doc["doc_id"].to_numpy(), [counts.sum()]], _DOCUMENT)
    yield [""], [int(counts.any())], [int(counts.sum())], [document.tobytes()]

    postings = np.rec.fromarrays([np.zeros_like(counts), counts], _POSTING).view(
        np.int64
    )
    yield vocabulary, np.ones_like(counts), counts, as_binary(
        postings, np.arange(len(counts) + 1)
    )


def _invert_segment(docs: pa.RecordBatch) -> Iterator[tuple]:
    """Yield a segment's document list, followed by the posting lists of all its terms."""
    terms, offsets = _extract_terms(docs["text"])
    documents = np.rec.fromarrays(
        [docs["doc_id"].to_numpy(), np.diff(offsets)], _DOCUMENT
    )
    yield [""], [np.count_nonzero(documents.length)], [len(terms)], [
        documents.tobytes()
    ]

    term_doc_keys = terms.indices.to_numpy().astype(np.int64) * len(
        docs
    ) + parent_indices(offsets)
    term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
    doc_freqs = np.bincount(term_doc_keys // len(docs))
    postings = np.rec.fromarrays([term_doc_keys % len(docs), counts], _POSTING).view(
        np.int64
    )
    posting_offsets = lengths_to_offsets(doc_freqs)
    vocabulary = terms.dictionary.cast(pa.string())
    yield vocabulary, doc_freqs, run_sums(counts, posting_offsets), as_binary(
        postings, posting_offsets
    )
