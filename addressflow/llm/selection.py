"""Bounded sampling and top-N selection for model training.

``orderBy().limit(n)`` sends ``n`` rows from every task to a single partition, which scales poorly
with many tasks. These helpers filter by a threshold first, so few extra rows are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, floor, log2, xxhash64

from addressflow.session import materialize, stage

_EXTRA_ROWS = 100


def sample_by_hash(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return a deterministic sample of up to ``n`` distinct rows with the smallest ``key`` hashes."""
    fraction = 2 * (n + _EXTRA_ROWS) / max(df.count(), 1)
    candidates = df.filter(xxhash64(key) / 2.0**64 + 0.5 <= fraction).distinct()
    return materialize(candidates.orderBy(xxhash64(key), *df.columns).limit(n))


def most_frequent(counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``count``, which must be positive. Other columns break ties."""
    counts = stage(counts)
    bucket = floor(4 * log2("count"))
    min_bucket, cumulative_rows = 0, 0
    for min_bucket, n_rows in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + n_rows) >= n:
            break
    return (
        counts.filter(bucket >= min_bucket)
        .orderBy(desc("count"), *counts.columns)
        .limit(n)
    )
