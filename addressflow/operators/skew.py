"""Salted equi-joins that distribute hot keys across tasks.

Adaptive query execution splits skewed partitions only for some plan shapes, and detects skew by
input bytes rather than output rows. These joins estimate key frequencies first and salt only the
hot keys: their rows are hashed into salt buckets (``lanes``), and the matching rows on the other
side are replicated to every bucket.

Estimation takes one extra pass over the left side. If that is expensive, materialize it, or pass
as ``gauge`` a cheaper DataFrame in which the keys are at least as frequent.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from addressflow.session import materialize, get_parallelism, compute_num_tasks

ROWS_PER_LANE = 10_000
PAIR_ROWS_PER_LANE = 500
GROUPED_ROWS_PER_TASK = 400_000
# Rows sampled per salt bucket to estimate key frequencies. The estimate only determines a key's
# bucket count and never affects the join result.
COUNTED_PER_LANE = 25
# Maximum number of hot keys inlined in the plan. Beyond this, a lookup table is joined instead.
MAX_HOT_KEYS = 2_000
LANE_TIERS = (4, 16, 64, 256, 1_024, 4_096, 16_384)

# Adds a ``_lanes`` column with the number of salt buckets for each row's key.
SaltCountAssigner = Callable[[DataFrame], DataFrame]


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    gauge: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, salting any hot keys in ``rows``.

    Keys outside the top ``MAX_HOT_KEYS`` hold too small a share of the rows to need salting. Skew
    detection is skipped if Spark will broadcast the lookup, since ``rows`` is then not shuffled.
    Otherwise ``tasks``, if given, overrides the session's number of shuffle partitions.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be spread")
    if is_broadcastable(lookup):
        return rows.join(lookup, list(keys), how)
    if salt_counts := _salt_counts_per_key(
        rows if gauge is None else gauge, keys, ROWS_PER_LANE
    ):
        rows = _add_salt(rows, salt_counts)
        lookup = _replicate_per_salt(lookup, salt_counts)
        keys = [*keys, "_lane"]
    if tasks:
        rows = rows.repartition(tasks, *keys)
        lookup = lookup.repartition(tasks, *keys)
    return rows.join(lookup, list(keys), how).drop("_lane")


def pair_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generate candidate pairs with an inner join whose output is much larger than its input.

    A key may be hot on either side, or on both. Salt buckets are small, partitions are not
    coalesced, and neither side is broadcast, since Spark's size estimates do not account for the
    fan-out of an ``explode``.
    """
    left_salt_counts = _salt_counts_per_key(
        left, keys, PAIR_ROWS_PER_LANE, every_key=True
    )
    right_salt_counts = _salt_counts_per_key(right, keys, ROWS_PER_LANE, every_key=True)
    join_keys = list(keys)
    if left_salt_counts is not None:
        join_keys.append(salt_col := "_left_lane")
        left = _add_salt(left, left_salt_counts, salt_col)
        right = _replicate_per_salt(right, left_salt_counts, salt_col)
    if right_salt_counts is not None:
        join_keys.append(salt_col := "_right_lane")
        left = _replicate_per_salt(left, right_salt_counts, salt_col)
        right = _add_salt(right, right_salt_counts, salt_col)
    tasks = get_parallelism(left.sparkSession)
    left = left.repartition(tasks, *join_keys)
    right = right.repartition(tasks, *join_keys)
    return left.join(right.hint("merge"), join_keys).drop("_left_lane", "_right_lane")


def salted_aggregate(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate ``rows`` and compute ``aggregates`` per key in a single shuffle.

    A hot key yields one partial result per salt bucket. Duplicate rows always share a bucket.
    """
    if is_broadcastable(rows):
        return rows.repartition(*keys).distinct().groupBy(*keys).agg(*aggregates)
    tasks = compute_num_tasks(rows, GROUPED_ROWS_PER_TASK)
    if salt_counts := _salt_counts_per_key(rows, keys, ROWS_PER_LANE):
        rows = _add_salt(rows, salt_counts)
        keys = [*keys, "_lane"]
    return (
        rows.repartition(tasks, *keys)
        .distinct()
        .groupBy(*keys)
        .agg(*aggregates)
        .drop("_lane")
    )


class SkewedGroups:
    """The groups with more than ``limit`` rows. Falsy if there are none.

    Operators use this to handle normal groups directly and split only the skewed ones. Groups are
    identified by key hash; a collision only causes a small group to be treated as skewed.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], limit: float):
        self._key_hash = key_hash(keys)
        groups = _find_hot_keys(rows, keys, limit).select("_hash")
        self._listed = [hash_value for (hash_value,) in groups.take(MAX_HOT_KEYS + 1)]
        self._table = materialize(groups) if len(self._listed) > MAX_HOT_KEYS else None

    def __bool__(self) -> bool:
        return bool(self._listed)

    def within(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` in skewed groups. Accepts any DataFrame with the same key columns."""
        return self._select(rows, crowded=True)

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that are not in a skewed group."""
        return self._select(rows, crowded=False)

    def _select(self, rows: DataFrame, crowded: bool) -> DataFrame:
        if self._table is None:
            return rows.filter(
                f"{_in_list_sql(self._key_hash, self._listed)} = {crowded}"
            )
        hashed = rows.selectExpr("*", f"{self._key_hash} AS _hash")
        how = "left_semi" if crowded else "left_anti"
        return spread_join(hashed, self._table, ["_hash"], how).drop("_hash")


def key_hash(keys: Sequence[str]) -> str:
    """Build SQL for a 64-bit hash of ``keys``, used where a fixed-size key is needed."""
    return f"xxhash64({', '.join(keys)})"


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate (file size for stored data) without running a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return (
        estimated_bytes(lookup)
        <= lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str], limit: float) -> DataFrame:
    return (
        rows.groupBy(expr(f"{key_hash(keys)} AS _hash"))
        .count()
        .filter(col("count") > limit)
    )


def _in_list_sql(value: str, hashes: Sequence[int]) -> str:
    return f"({value} IN ({', '.join(f'{h}L' for h in hashes)}))" if hashes else "false"


def _salt_counts_per_key(
    rows: DataFrame, keys: Sequence[str], rows_per_bucket: int, every_key: bool = False
) -> SaltCountAssigner | None:
    """Build an assigner for the top hot keys (all if ``every_key``), or None if no key is hot."""
    samples_per_bucket = min(rows_per_bucket, COUNTED_PER_LANE)
    hot_keys = _find_hot_keys(
        rows.sample(samples_per_bucket / rows_per_bucket, seed=0),
        keys,
        samples_per_bucket,
    )
    top_keys = hot_keys.orderBy(desc("count")).take(MAX_HOT_KEYS)
    if not top_keys:
        return None
    if every_key and len(top_keys) == MAX_HOT_KEYS:
        count_sql = f"int(least(ceil(count / {samples_per_bucket}), {LANE_TIERS[-1]})) AS _needed"
        lookup = materialize(hot_keys.selectExpr("_hash", count_sql))

        def assign_salt_counts(df: DataFrame) -> DataFrame:
            hashed = df.selectExpr("*", f"{key_hash(keys)} AS _hash")
            joined = spread_join(hashed, lookup, ["_hash"], "left")
            return joined.selectExpr("*", "coalesce(_needed, 1) AS _lanes").drop(
                "_hash", "_needed"
            )

        return assign_salt_counts
    tiers = defaultdict(list)
    for hash_value, count in top_keys:
        eligible_tiers = (
            tier for tier in LANE_TIERS if tier * samples_per_bucket >= count
        )
        tiers[next(eligible_tiers, LANE_TIERS[-1])].append(hash_value)
    cases = " ".join(
        f"WHEN {_in_list_sql(key_hash(keys), tiers[n])} THEN {n}" for n in tiers
    )
    return lambda df: df.selectExpr("*", f"CASE {cases} ELSE 1 END AS _lanes")


def _add_salt(
    rows: DataFrame, lanes: SaltCountAssigner, name: str = "_lane"
) -> DataFrame:
    # Derive the salt from the row's contents so that it is deterministic across task retries.
    return (
        lanes(rows).selectExpr("*", f"pmod(hash(*), _lanes) AS {name}").drop("_lanes")
    )


def _replicate_per_salt(
    rows: DataFrame, lanes: SaltCountAssigner, name: str = "_lane"
) -> DataFrame:
    return (
        lanes(rows)
        .selectExpr("*", f"explode(sequence(0, _lanes - 1)) AS {name}")
        .drop("_lanes")
    )
