"""Filter documents by id while shuffling as little text as possible."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from addressflow.session import stage

# Maximum Bloom filter size in 64-bit words, which also caps the number of broadcast rows.
FILTER_WORDS = 1 << 20
# Sentinel for a null id; it sorts before every other id.
NO_ID = -(2**63)


def doc_id_or_sentinel() -> Column:
    """Return ``doc_id`` with nulls replaced by ``NO_ID``."""
    return coalesce(col("doc_id").cast("long"), lit(NO_ID)).alias("doc_id")


def with_bloom_filter_flag(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Add a ``maybe_listed`` flag that is true for every row whose ``doc_id`` is in ``listed``.

    The flag comes from a fixed-size Bloom filter. Its false positive rate is 1% at three million
    ids and rises with more, so callers must follow up with an exact join.
    """
    word_idx = pmod(xxhash64("doc_id"), lit(FILTER_WORDS)).alias("_word")
    bitmask = expr("shiftleft(1L, hash(doc_id, 1)) | shiftleft(1L, hash(doc_id, 2))")
    bloom_filter = listed.groupBy(word_idx).agg(bit_or(bitmask).alias("_bits"))
    return (
        rows.select("*", word_idx)
        .join(broadcast(bloom_filter), "_word", "left")
        .withColumn(
            "maybe_listed", bitmask.eqNullSafe(bitmask.bitwiseAND(col("_bits")))
        )
        .drop("_word", "_bits")
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the ``docs`` whose nullable ``doc_id`` is marked ``kept``, deduplicated by id and text.

    ``decisions`` has one row per row of ``docs``. Only dropped or duplicated ids are joined. They
    are staged so that Spark knows their actual size: below the broadcast threshold no text is
    shuffled, and above it Spark uses a sort-merge join.
    """
    id_stats = decisions.groupBy(doc_id_or_sentinel()).agg(
        expr("any(kept) kept"), expr("count(*) n_rows")
    )
    flagged_ids = stage(id_stats.filter("NOT kept OR n_rows > 1").drop("n_rows"))
    keyed_docs = docs.select(doc_id_or_sentinel(), struct("*").alias("row"))
    result = keyed_docs.join(flagged_ids, "doc_id", "left_anti")
    if not (duplicate_ids := flagged_ids.filter("kept")).isEmpty():
        # Keys that differ from the join key force a new shuffle, with map-side deduplication.
        dedup_window = Window.partitionBy(xxhash64("doc_id"), xxhash64("row.text"))
        ranked_docs = keyed_docs.join(duplicate_ids, "doc_id", "left_semi").withColumn(
            "repeat", row_number().over(dedup_window.orderBy("doc_id"))
        )
        result = result.union(ranked_docs.filter("repeat = 1").drop("repeat"))
    return result.select("row.*")
