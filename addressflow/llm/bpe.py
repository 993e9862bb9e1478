"""Byte-pair encoding and decoding, with the same results as the ``tokenizers`` library.

Spark counts the words in the corpus. The most frequent ones are encoded once and compiled into a
transducer, which every executor memory-maps. All other words fall back to exact BPE merging, so the
lexicon affects only performance, never the token IDs.

Token IDs are packed into one binary value per document, as little-endian unsigned 32-bit integers.
Null or empty text encodes to an empty sequence, which decodes to the empty string.
"""

from collections.abc import Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from addressflow.llm.arrays import as_binary, as_lists, bytes_of, lengths_to_offsets
from addressflow.llm.batches import (
    text_or_empty,
    map_to_struct,
    share,
    sum_by_key,
    text_slices,
)
from addressflow.llm.lexicon import Lexicon, compile_lexicon
from addressflow.llm.merges import SHORT_WORD, MergeTable
from addressflow.llm.selection import most_frequent
from addressflow.llm.tokenizer import SLICE_BYTES, TokenIds, TokenizerFile
from addressflow.session import new_scratch_folder

LEXICON_WORDS = 100_000


def word_counts(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Pre-tokenize the ``text`` column and return each distinct ``word`` with its ``count``."""
    broadcast = share(docs.sparkSession, tokenizer)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = text_slices(batches, limit=SLICE_BYTES)
        slice_counts = (broadcast.value.count_words(batch["text"]) for batch in slices)
        return sum_by_key(
            pa.table(list(counts), ["word", "count"]) for counts in slice_counts
        )

    partial_counts = docs.select(text_or_empty("text")).mapInArrow(
        count_partition, "word BINARY, count BIGINT"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


class BpeCodec:
    """Document encoder and decoder backed by a lexicon of the given distinct ``words``."""

    def __init__(
        self, spark: SparkSession, tokenizer: TokenizerFile, words: list[bytes]
    ):
        merges = MergeTable(tokenizer)
        ids, offsets = _group_ids_by_word(
            [merges.merge(*bytes_of(pa.array(words, pa.binary())))], len(words)
        )
        ids = ids.tolist()
        entries = {
            w: tuple(ids[a:b]) for w, (a, b) in zip(words, pairwise(offsets.tolist()))
        }
        entries |= {
            token: (token_id,) for token, token_id in tokenizer.added_ids.items()
        }
        self._lexicon_file = _distribute_file(spark, compile_lexicon(entries.items()))
        self._shared = share(spark, (tokenizer, merges))

    @staticmethod
    def fit(
        docs: DataFrame, tokenizer: TokenizerFile, n_words: int = LEXICON_WORDS
    ) -> "BpeCodec":
        """Build a codec with a lexicon of the ``n_words`` most frequent short words in ``docs``."""
        short_words = word_counts(docs, tokenizer).filter(
            octet_length("word") <= SHORT_WORD
        )
        top_words = most_frequent(short_words, n_words)
        return BpeCodec(
            docs.sparkSession, tokenizer, top_words.toArrow()["word"].to_pylist()
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` and return ``(doc_id, n_tokens, ids)``. No special tokens are added."""

        def encode_batch(texts: pa.Array) -> list:
            ids, offsets = self._encode(texts)
            return [np.diff(offsets), as_binary(ids, offsets)]

        result = map_to_struct(
            encode_batch,
            text_or_empty("text"),
            "n_tokens BIGINT, ids BINARY",
            SLICE_BYTES,
        )
        return docs.select("doc_id", result.alias("coded")).select("doc_id", "coded.*")

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` and return ``(doc_id, decoded)``. Special tokens are preserved."""

        def decode_batch(packed_ids: pa.Array) -> list:
            data, offsets = bytes_of(packed_ids)
            return [self._decode(data.view("<u4"), offsets // 4)]

        result = map_to_struct(
            decode_batch, coalesce("ids", lit(b"")), "decoded STRING", SLICE_BYTES
        )
        return encoded.select("doc_id", result["decoded"].alias("decoded"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return the columns of both ``encode`` and ``decode`` in one pass over the documents."""

        def round_trip_batch(texts: pa.Array) -> list:
            ids, offsets = self._encode(texts)
            return [
                np.diff(offsets),
                as_binary(ids, offsets),
                self._decode(ids, offsets),
            ]

        fields = "n_tokens BIGINT, ids BINARY, decoded STRING"
        result = map_to_struct(
            round_trip_batch, text_or_empty("text"), fields, SLICE_BYTES
        )
        return docs.select("doc_id", result.alias("coded")).select("doc_id", "coded.*")

    def _encode(self, texts: pa.Array) -> TokenIds:
        tokenizer, merges = self._shared.value
        lexicon = Lexicon(SparkFiles.get(self._lexicon_file))

        def encode_words(words: pa.Array) -> TokenIds:
            ids, hits = lexicon.look_up(*bytes_of(words))
            misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
            merged_ids, miss_indices = merges.merge(*bytes_of(words.take(misses)))
            return _group_ids_by_word(
                [(ids, hits), (merged_ids, misses[miss_indices])], len(words)
            )

        return tokenizer.encode_by_word(texts, encode_words)

    def _decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array | list[str]:
        tokenizer, _ = self._shared.value
        tokens = as_lists(tokenizer.tokens.take(ids), offsets)
        if (decoder := tokenizer.library.decoder) is not None:
            return [decoder.decode(row) for row in tokens.to_pylist()]
        return pc.binary_join(tokens, " ")


def _group_ids_by_word(
    parts: list[tuple[np.ndarray, np.ndarray]], n_words: int
) -> TokenIds:
    """Combine ``(token IDs, word indices)`` pairs into a ragged array with one run per word."""
    ids, word_indices = map(np.concatenate, zip(*parts))
    counts = np.bincount(word_indices, minlength=n_words)
    return ids[np.argsort(word_indices, kind="stable")].astype(
        "<u4"
    ), lengths_to_offsets(counts)


def _distribute_file(spark: SparkSession, content: bytes) -> str:
    """Write a file to shared storage, register it with Spark and return its name.

    All executors, including those added later, can fetch the file by that name.
    """
    name = f"lexicon-{uuid4().hex}.bin"
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        f"{new_scratch_folder(spark)}/{name}"
    )
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()
    spark.sparkContext.addFile(fs.makeQualified(path).toString())
    return name
