"""A compact store of token ids, Huffman-coded using corpus-wide token frequencies.

A store is a directory of three Parquet tables, so it works on any file system and relies on
Spark's commit protocol for atomic writes:

- ``code``: each ``id`` with the ``length`` of its canonical code, and the ``block_size``.
- ``tokens``: one file per ``shard``, sorted by ascending ``doc_id`` within and across files. Each
  row holds a document's ``n_tokens``, its token ``offset`` within the shard, its encoded ``bits``,
  and ``checkpoints``, the bit offset of each independently decodable block of ids.
- ``shards``: the global token offset of each shard. It is written last and marks the store complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from addressflow.llm.arrays import as_binary, as_lists, bytes_of, lengths_to_offsets
from addressflow.llm.batches import text_or_empty, map_to_struct, share, text_slices
from addressflow.llm.huffman import CanonicalCode, code_lengths
from addressflow.llm.tokenizer import SLICE_BYTES, LibraryEncoder, TokenizerFile
from addressflow.session import get_parallelism, new_scratch_folder

IDS_PER_SHARD = 128_000_000
# Readers broadcast eight bytes per shard.
MAX_SHARDS = 1_000_000

_CODE_SCHEMA = "id BIGINT, length BIGINT, block_size BIGINT"
_TOKENS_SCHEMA = """doc_id BIGINT, shard INT, offset BIGINT, n_tokens BIGINT, bits BINARY,
    checkpoints ARRAY<BIGINT>"""
_SHARDS_SCHEMA = "shard INT, start BIGINT"


def write_token_store(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    path: str,
    eos_id: int,
    max_code_bits: int = 20,
    block_size: int = 256,
) -> None:
    """Tokenize each ``text``, append ``eos_id``, and write a store to ``path``, which must be new.

    A null or empty text is stored as just ``eos_id``. Rows that share a ``doc_id`` are all stored,
    ordered by their token ids, and a null ``doc_id`` sorts first.
    """
    spark = docs.sparkSession
    vocab_size = max(len(tokenizer.tokens), eos_id + 1)
    id_dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
    tokenized = _stage_ids(docs, tokenizer, eos_id, id_dtype)

    counts = _count_ids(tokenized, id_dtype, vocab_size)
    lengths = code_lengths(counts, max_code_bits).astype(np.int64)
    code_columns = {
        "id": np.arange(vocab_size),
        "length": lengths,
        "block_size": [block_size] * vocab_size,
    }
    spark.createDataFrame(pa.table(code_columns), _CODE_SCHEMA).coalesce(
        1
    ).write.parquet(f"{path}/code")
    code = share(spark, CanonicalCode(lengths, block_size))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in text_slices(batches, "ids"):
            data, offsets = bytes_of(batch["ids"])
            offsets //= id_dtype.itemsize
            bits, checkpoints = code.value.encode(data.view(id_dtype), offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": batch_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "bits": as_binary(*bits),
                    "checkpoints": as_lists(*checkpoints),
                }
            )
            batch_offset += offsets[-1]

    n_shards = min(
        max(get_parallelism(spark), int(counts.sum()) // IDS_PER_SHARD), MAX_SHARDS
    )
    ordered = tokenized.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "ids"
    )
    shards = ordered.withColumn("shard", spark_partition_id()).mapInArrow(
        compress, _TOKENS_SCHEMA
    )
    shards.write.parquet(f"{path}/tokens")

    sizes = _tokens(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    sizes.select("shard", start.alias("start")).write.parquet(f"{path}/shards")


def read_token_store(
    spark: SparkSession, path: str, predicate: str = "true"
) -> DataFrame:
    """Decode a store's documents, optionally filtered by a SQL ``predicate`` on ``doc_id``.

    Returns ``doc_id``, the document's global token offset as ``start``, ``n_tokens``, and the
    ``ids`` as little-endian unsigned 32-bit integers.
    """
    code_table = (
        spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").toArrow().sort_by("id")
    )
    code = CanonicalCode(
        code_table["length"].to_numpy(), code_table["block_size"][0].as_py()
    )
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards").toArrow()
    shard_starts = np.zeros(shards["shard"].to_numpy().max(initial=0) + 1, np.int64)
    shard_starts[shards["shard"].to_numpy()] = shards["start"].to_numpy()
    metadata = share(spark, (code, shard_starts))

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, shard_starts = metadata.value
        for batch in text_slices(batches, "bits"):
            sizes = batch["n_tokens"].to_numpy()
            checkpoints = batch["checkpoints"].flatten()
            ids = code.decode(*bytes_of(batch["bits"]), checkpoints.to_numpy(), sizes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": shard_starts[batch["shard"].to_numpy()]
                    + batch["offset"].to_numpy(),
                    "n_tokens": sizes,
                    "ids": as_binary(ids, lengths_to_offsets(sizes)),
                }
            )

    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return _tokens(spark, path).filter(predicate).mapInArrow(decompress, schema)


def _tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _stage_ids(
    docs: DataFrame, tokenizer: TokenizerFile, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize once and stage the ids to Parquet, since both counting and compression read them."""
    spark = docs.sparkSession
    encoder = share(spark, LibraryEncoder(tokenizer))

    def encode(texts: pa.Array) -> list:
        ids, offsets = encoder.value.encode(texts)
        ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
        return [as_binary(ids_with_eos, offsets + np.arange(len(offsets)))]

    ids = map_to_struct(encode, text_or_empty("text"), "ids BINARY", SLICE_BYTES)["ids"]
    tokenized = docs.select(col("doc_id").cast("long"), ids.alias("ids"))
    folder = new_scratch_folder(spark)
    tokenized.write.parquet(folder, compression="zstd")
    return spark.read.schema(tokenized.schema).parquet(folder)


def _count_ids(tokenized: DataFrame, id_dtype: np.dtype, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in text_slices(batches, "ids"):
            local_counts += np.bincount(
                bytes_of(batch["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(local_counts),
                "count": local_counts[local_counts > 0],
            }
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id BIGINT, count BIGINT"
    )
    ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    counts = np.zeros(vocab_size, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    return counts
