"""Exact token counts, computed from a histogram of tokenized document lengths.

The histogram has one row per distinct length, so at most about ``sqrt(2 * total_tokens)`` rows.
Its suffix sums give totals, quantiles and truncated totals without rescanning the corpus.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from addressflow.llm.batches import text_or_empty, map_to_struct, share
from addressflow.llm.tokenizer import SLICE_BYTES, LibraryEncoder, TokenizerFile
from addressflow.operators.ordered import group_sum, ordered_scan, running_sum
from addressflow.session import stage


def length_histogram(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Count the rows (``n_docs``) for each tokenized length (``n_tokens``) of the ``text`` column.

    Null and empty texts have length 0, and duplicate rows are counted separately.
    """
    encoder = share(docs.sparkSession, LibraryEncoder(tokenizer))

    def count_tokens(texts: pa.Array) -> list:
        return [np.diff(encoder.value.encode(texts)[1])]

    length = map_to_struct(
        count_tokens, text_or_empty("text"), "n_tokens BIGINT", SLICE_BYTES
    )["n_tokens"]
    lengths = docs.select(length.alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums to a length histogram, or to a union of histograms from several corpora.

    ``docs_at_least`` and ``tokens_at_least`` cover documents of this length or longer, while
    ``total_docs`` and ``total_tokens`` cover all documents. ``quantile`` is the fraction of
    documents that fit in a context of this length, and ``truncated_tokens`` is the token count
    after truncating every document to it.
    """
    merged = histogram.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    cumulative = ordered_scan(
        stage(merged).withColumn("longest_first", -col("n_tokens")),
        [],
        ["longest_first"],
        docs_at_least=running_sum("n_docs"),
        tokens_at_least=running_sum("n_docs * n_tokens"),
        total_docs=group_sum("n_docs"),
        total_tokens=group_sum("n_docs * n_tokens"),
    )
    return cumulative.drop("longest_first").selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def length_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers each given fraction (``share``) of documents."""
    probability_col = explode(lit(list(map(float, probabilities)))).alias("share")
    candidates = profile.select("n_tokens", "quantile", probability_col).filter(
        "quantile >= share"
    )
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and the remaining tokens for each ``context_limit``."""
    limit_col = explode(lit(list(limits)).cast("array<bigint>")).alias("context_limit")
    template = "max(if(n_tokens > context_limit, {}, 0L))"
    n_long_docs = template.format("docs_at_least")
    long_doc_tokens = template.format("tokens_at_least")
    return (
        profile.select("*", limit_col)
        .groupBy("context_limit")
        .agg(
            expr(f"{n_long_docs} AS docs_cut"),
            expr(
                f"max(total_tokens) - {long_doc_tokens} + context_limit * {n_long_docs} AS n_tokens"
            ),
        )
    )
