"""Exact similarity joins that avoid all-pairs comparison within a block.

Each row gets signatures such that any two similar rows share at least one. Candidate generation
shuffles only row IDs and signatures; the candidate pairs are then verified on the full rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    levenshtein,
    monotonically_increasing_id,
    struct,
)

from addressflow.functions.text import jaccard
from addressflow.operators.incremental import is_small, prefilter_by_batch
from addressflow.operators.rows import first_n_per_key, with_columns_once
from addressflow.operators.skew import SkewedGroups, pair_join, spread_join
from addressflow.session import materialize, get_parallelism, stage

# Up to this block size, direct comparison is cheaper than generating signatures.
SMALL_BLOCK = 256
# Strings with more deletion variants (about 50 characters at two edits) are indexed by segment.
MAX_VARIANTS = 1_200
# Three nested segments cover 70% of a long string at two edits, so a common prefix is not enough.
NESTED_SEGMENTS = 3
# Larger sets have too many pairs of rare tokens, and are indexed by single tokens.
SMALL_SET = 80
# Number of most frequent tokens shipped to the tasks. All others tie, which does not affect recall.
RANKED_TOKENS = 100_000
# Tolerance so that floating-point error in a bound cannot exclude a pair exactly at the threshold.
_SLACK = 1e-9
_INDEX_COLUMNS = ("_signature", "_right", "_right_size", "_right_room", "_right_bits")


class EditDistanceIndex:
    """Index for finding ``rows`` in the same block whose ``text`` is within ``max_distance`` edits.

    The index is built once and can be searched many times. For a large index, a search shuffles
    only the probed signatures, unless the probe side is also large. Both inputs are read more than
    once, so materialize them if they are expensive to compute.
    """

    def __init__(
        self, rows: DataFrame, block_keys: Sequence[str], text: str, max_distance: int
    ):
        self._block = block_keys
        self._text = text
        self._max_distance = max_distance
        self._crowded = SkewedGroups(rows, block_keys, SMALL_BLOCK)
        self._in_small_blocks = self._crowded.outside(rows)
        if self._crowded:
            self._indexed = _with_row_ids(self._crowded.within(rows), "_right")
            signatures = _edit_index(text, max_distance)
            # Every search scans the signatures, and Parquet scans much faster than a checkpoint.
            self._signatures = stage(
                _explode_signatures(self._indexed, "_right", block_keys, signatures)
            )

    def search(self, probes: DataFrame, text: str) -> DataFrame:
        """Fuzzy join ``probes`` on ``text``, returning both sides' columns and ``distance``."""
        pairs = spread_join(probes, self._in_small_blocks, self._block)
        if self._crowded:
            skewed_probes = _with_row_ids(self._crowded.within(probes), "_left")
            signatures = _edit_probes(text, self._max_distance)
            probe_signatures = materialize(
                _explode_signatures(skewed_probes, "_left", self._block, signatures)
            )
            candidates = pair_join(
                probe_signatures, self._asked_for(probe_signatures), ["_signature"]
            )
            pairs = pairs.unionByName(
                _full_rows(candidates, skewed_probes, self._indexed, self._block)
            )
        distance = levenshtein(text, self._text, self._max_distance)
        return pairs.withColumn("distance", distance).filter("distance >= 0")

    def _asked_for(self, probe_signatures: DataFrame) -> DataFrame:
        """Return a superset of the index entries that match ``probe_signatures``."""
        if is_small(self._signatures):
            return self._signatures
        filtered = prefilter_by_batch(
            self._signatures, probe_signatures, ["_signature"]
        )
        return filtered if filtered is self._signatures else materialize(filtered)


def jaccard_join(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    tokens: tuple[str, str],
    threshold: float,
) -> DataFrame:
    """Return pairs with equal ``block_keys`` whose ``tokens`` sets meet a Jaccard ``threshold``.

    Tokens are non-negative integers. The result has the columns of both sides and ``similarity``.
    """
    sort_by_rarity = _token_sorter(right, tokens[1])
    left = _with_row_ids(left, "_left", {tokens[0]: sort_by_rarity(tokens[0])})
    right = _with_row_ids(right, "_right", {tokens[1]: sort_by_rarity(tokens[1])})
    index = _set_index(right, block_keys, tokens[1], threshold, threshold)
    candidates = _set_candidates(left, index, block_keys, tokens[0], f"{threshold}D")
    return _filter_by_similarity(
        _full_rows(candidates, left, right, block_keys), tokens, threshold
    )


def best_jaccard_pairs(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    tokens: tuple[str, str],
    threshold: float,
    top_k: int,
    tie_break: str,
) -> DataFrame:
    """Return a subset of ``jaccard_join`` that includes the ``top_k`` matches of every left row.

    Equally similar right rows are ranked by ``tie_break``. Each left row is first compared with
    the smallest sets containing each of its tokens, and the kth best similarity becomes its
    threshold for the exact search. Among sets guaranteed to tie under a signature, that search
    keeps only the first ``top_k``.
    """
    sort_by_rarity = _token_sorter(right, tokens[1])
    left = _with_row_ids(left, "_left", {tokens[0]: sort_by_rarity(tokens[0])})
    right = _with_row_ids(right, "_right", {tokens[1]: sort_by_rarity(tokens[1])})

    right_with_size = right.withColumn("_size", F.size(tokens[1]))
    token_index = _explode_signatures(
        right_with_size, "_right", block_keys, tokens[1], "_size", tie_break
    )
    smallest_sets = materialize(
        first_n_per_key(token_index, ["_signature"], ["_size", tie_break], top_k)
    )
    seed_pairs = spread_join(
        _explode_signatures(left, "_left", block_keys, tokens[0]),
        smallest_sets,
        ["_signature"],
    )
    probes = left.withColumn("_asking", col("_left"))
    seed_matches = _filter_by_similarity(
        _full_rows(seed_pairs, probes, right, block_keys), tokens, threshold
    )
    ranked = first_n_per_key(seed_matches, ["_asking"], ["similarity DESC"], top_k)
    thresholds = ranked.filter(f"rank = {top_k}").selectExpr(
        "_asking AS _left", "similarity AS _bar"
    )
    left_with_threshold = materialize(left.join(thresholds, "_left", "left"))

    index = _set_index(right, block_keys, tokens[1], threshold, threshold)
    tie_group_keys = ["_signature", "_right_size", "_right_rest"]
    index = first_n_per_key(index, tie_group_keys, [tie_break], top_k).select(
        *_INDEX_COLUMNS
    )
    row_threshold = f"coalesce(_bar, {threshold}D)"
    candidates = _set_candidates(
        left_with_threshold, materialize(index), block_keys, tokens[0], row_threshold
    )
    return _filter_by_similarity(
        _full_rows(candidates, left, right, block_keys), tokens, threshold
    )


def jaccard_self_join(
    rows: DataFrame, block_keys: Sequence[str], tokens: str, threshold: float
) -> DataFrame:
    """Self-join like ``jaccard_join``, returning each pair once with column suffixes _a and _b."""
    value_cols = [name for name in rows.columns if name not in block_keys]
    sort_by_rarity = _token_sorter(rows, tokens)
    rows = _with_row_ids(rows, "_left", {tokens: sort_by_rarity(tokens)})
    left = rows.withColumnsRenamed({name: f"{name}_a" for name in value_cols})
    right = rows.withColumnsRenamed(
        {"_left": "_right"} | {name: f"{name}_b" for name in value_cols}
    )
    token_cols = (f"{tokens}_a", f"{tokens}_b")
    # Only the smaller set of a pair needs indexing, and a larger fraction of it must overlap.
    index = _set_index(
        right,
        block_keys,
        token_cols[1],
        threshold,
        share=2 * threshold / (1 + threshold),
    )
    candidates = _set_candidates(
        left, index, block_keys, token_cols[0], f"{threshold}D"
    ).filter("_left_size > _right_size OR _left_size = _right_size AND _left < _right")
    return _filter_by_similarity(
        _full_rows(candidates, left, right, block_keys), token_cols, threshold
    )


def _with_row_ids(
    rows: DataFrame, name: str, changes: Mapping[str, Column] | None = None
) -> DataFrame:
    """Repartition ``rows`` across all tasks, apply ``changes`` and add a stable, unique row ID."""
    repartitioned = rows.repartition(get_parallelism(rows.sparkSession))
    columns = {**(changes or {}), name: monotonically_increasing_id()}
    return materialize(repartitioned.withColumns(columns))


def _explode_signatures(
    rows: DataFrame,
    number: str,
    block_keys: Sequence[str],
    signatures: str,
    *columns: str,
) -> DataFrame:
    return rows.selectExpr(
        number, *columns, *block_keys, f"explode({signatures}) AS _part"
    ).selectExpr(
        number, *columns, f"xxhash64({', '.join(block_keys)}, _part) AS _signature"
    )


def _full_rows(
    candidates: DataFrame, left: DataFrame, right: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Join candidate ID pairs back to their full rows. Either ID may be a hot key."""
    id_pairs = materialize(candidates.select("_left", "_right").distinct())
    right_rows = right.withColumn("_block", struct(*block_keys)).drop(*block_keys)
    pairs = spread_join(
        spread_join(id_pairs, left, ["_left"]), right_rows, ["_right"], gauge=id_pairs
    )
    return pairs.filter(col("_block") == struct(*block_keys)).drop(
        "_left", "_right", "_block"
    )


def _edit_index(text: str, edits: int) -> str:
    """Build SQL for index signatures: deletion variants for short strings, otherwise segments."""
    segments = _segments(text, edits, growth="0", shifts="array(0)")
    return f"if(length({text}) <= {_max_short_text_length(edits)}, {_deletion_variants(text, edits)}, {segments})"


def _edit_probes(text: str, edits: int) -> str:
    """Build SQL for all signatures ``text`` may share with indexed strings within ``edits`` edits.

    Two such strings become equal after deleting at most ``edits`` characters from each. Likewise,
    one of ``edits + 1`` segments is unchanged, and shifted only by the edits before it (Li et al.,
    "Pass-Join", 2011).
    """
    shifts = f"""sequence(greatest(-part, growth - {edits} + part),
                          least(part, growth + {edits} - part))"""
    segments = f"""flatten(transform(sequence(-{edits}, {edits}),
                                     growth -> {_segments(text, edits, "growth", shifts)}))"""
    return f"""concat(
        if(length({text}) <= {_max_short_text_length(edits) + edits}, {_deletion_variants(text, edits)}, array()),
        if(length({text}) > {_max_short_text_length(edits) - edits}, {segments}, array()))"""


def _max_short_text_length(edits: int) -> int:
    return max(n for n in range(MAX_VARIANTS) if math.comb(n, edits) <= MAX_VARIANTS)


def _deletion_variants(text: str, edits: int) -> str:
    variants = f"array({text})"
    for _ in range(edits):
        variants = f"""array_distinct(flatten(transform({variants}, kept ->
            transform(sequence(1, length(kept) + 1), i -> overlay(kept, '', i, 1)))))"""
    return variants


def _segments(text: str, edits: int, growth: str, shifts: str) -> str:
    """Build SQL for every way to extract a segment from ``text``, recursing on the remainder.

    Segment boundaries are those of an indexed string that is ``growth`` characters shorter.
    """
    start, end = (
        f"int((length(cut.rest) - {growth}) * {boundary} div {edits + 1})"
        for boundary in ("part", "(part + 1)")
    )
    span = f"{start} + shift + 1, {end} - {start}"
    next_split = f"""named_struct(
        'taken', concat_ws(':', cut.taken, string(part), substring(cut.rest, {span})),
        'rest', overlay(cut.rest, '', {span}))"""
    splits = f"array(named_struct('taken', string(length({text}) - {growth}), 'rest', {text}))"
    for _ in range(NESTED_SEGMENTS):
        splits = f"""flatten(transform({splits}, cut ->
            flatten(transform(sequence(0, {edits}), part ->
                transform({shifts}, shift -> {next_split})))))"""
    return f"{splits}.taken"


def _token_sorter(rows: DataFrame, tokens: str) -> Callable[[str], Column]:
    """Return a UDF that sorts a token set by token frequency in ``rows``, rarest first."""
    counts = rows.selectExpr(f"explode({tokens}) AS token").groupBy("token").count()
    frequent_tokens = (
        counts.orderBy(desc("count")).limit(RANKED_TOKENS).toArrow()["token"]
    )

    @arrow_udf("ARRAY<BIGINT>")
    def sort_by_rarity(sets: pa.Array) -> pa.Array:
        token = sets.flatten()
        rarity = pc.index_in(token, frequent_tokens).fill_null(len(frequent_tokens))
        members = pa.table(
            {"set": sets.value_parent_indices(), "rarity": rarity, "token": token}
        )
        sort_keys = [
            ("set", "ascending"),
            ("rarity", "descending"),
            ("token", "ascending"),
        ]
        offsets = pc.subtract(sets.offsets, sets.offsets[0])
        return pa.ListArray.from_arrays(
            offsets, token.take(pc.sort_indices(members, sort_keys))
        )

    return sort_by_rarity


def _set_signatures(
    rows: DataFrame,
    side: str,
    block_keys: Sequence[str],
    tokens: str,
    share: str,
    **conditions: str,
) -> DataFrame:
    """Generate prefix-filter signatures from single tokens (``singly``) or pairs (``paired``).

    If the overlap is at least ``share`` of the set, the first two tokens common to two sets fall
    in each set's prefix of rarest tokens (Xiao et al., "Efficient similarity joins for near
    duplicate detection", 2008). The remaining overlap must come from the tokens after them.

    Each token also toggles one bit of its set's 64-bit bitmap, so the Hamming distance between two
    bitmaps is a lower bound on the differing tokens (Sandes et al., "Bitmap filter", 2017).
    """
    bitmap = f"aggregate({tokens}, 0L, (bits, token) -> bits ^ shiftleft(1L, pmod(hash(token), 64)))"
    size = f"size({tokens})"
    prefix = f"slice({tokens}, 1, {size} - int(ceil({share} * {size} - {_SLACK})) + 2)"
    preceding_tokens = f"""concat(if({conditions["singly"]}, array(-1L), array()),
                         if({conditions["paired"]}, slice({tokens}, 1, _position), array()))"""
    return (
        rows.selectExpr("*", f"{bitmap} AS {side}_bits")
        .selectExpr("*", f"posexplode({prefix}) AS (_position, _token)")
        .selectExpr(
            "*", f"xxhash64(slice({tokens}, _position + 2, {size})) AS {side}_rest"
        )
        .selectExpr("*", f"explode({preceding_tokens}) AS _earlier")
        .selectExpr(
            "*",
            f"xxhash64({', '.join(block_keys)}, _earlier, _token) AS _signature",
            f"{size} AS {side}_size",
            f"{size} - _position + 1 AS {side}_room",
        )
    )


def _set_index(
    right: DataFrame,
    block_keys: Sequence[str],
    tokens: str,
    threshold: float,
    share: float,
) -> DataFrame:
    use_pairs = f"size({tokens}) BETWEEN {1 / threshold + _SLACK} AND {SMALL_SET}"
    return _set_signatures(
        right,
        "_right",
        block_keys,
        tokens,
        f"{share}D",
        singly=f"NOT ({use_pairs})",
        paired=use_pairs,
    )


def _set_candidates(
    left: DataFrame,
    index: DataFrame,
    block_keys: Sequence[str],
    tokens: str,
    threshold: str,
) -> DataFrame:
    """Return the row IDs of candidate pairs that pass the prefix, positional and bitmap filters.

    ``threshold`` is a SQL expression on the left row, and must be at least the index's threshold.
    """
    use_pairs = f"{threshold} * size({tokens}) <= {SMALL_SET + _SLACK}"
    probes = _set_signatures(
        left, "_left", block_keys, tokens, threshold, singly="true", paired=use_pairs
    ).selectExpr(
        "_signature",
        "_left",
        "_left_size",
        "_left_room",
        "_left_bits",
        f"{threshold} AS _least",
    )
    min_overlap = f"_least / (1 + _least) * (_left_size + _right_size) - {_SLACK}"
    bitmap_bound = (
        "(_left_size + _right_size - bit_count(_left_bits ^ _right_bits)) div 2"
    )
    return pair_join(probes, index.select(*_INDEX_COLUMNS), ["_signature"]).filter(
        f"least(_left_room, _right_room, {bitmap_bound}) >= {min_overlap}"
    )


def _filter_by_similarity(
    pairs: DataFrame, tokens: tuple[str, str], threshold: float
) -> DataFrame:
    scored = with_columns_once(pairs, {"similarity": jaccard(*tokens)})
    return scored.filter(col("similarity") >= threshold)
