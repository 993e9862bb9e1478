"""Match misspelt streets using learnt edit costs, allowing matches beyond edit distance 2."""

import math
from collections.abc import Iterator
from dataclasses import replace
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from addressflow.cleaning.dedup import distinct_addresses, join_prepared_records
from addressflow.geocoding.gazetteer import BLOCK, GazetteerGeocoder, with_scope
from addressflow.learning.bounds import prune_candidate_pairs
from addressflow.learning.edit_costs import EDIT_COSTS, EditCosts
from addressflow.operators.ordered import ordered_scan, running_sum
from addressflow.operators.skew import spread_join
from addressflow.session import materialize, get_parallelism
from addressflow.sources.tables import Table

MATCH_REPORT = "method STRING, n_reviews BIGINT, n_hits BIGINT, n_true_hits BIGINT"
STREETS_PER_TILE, ADDRESSES_PER_TILE = 4_096, 256
# Up to this many pairs, aligning them all is cheaper than pruning.
FEW_PAIRS = 512
PAIRS_PER_SLICE = 100_000


def street_tiles(geocoder: GazetteerGeocoder) -> DataFrame:
    """Group each block's distinct streets and their smallest ``place_id`` into bounded tiles."""
    places = geocoder.scoped_places().groupBy(*BLOCK, "known_street")
    streets = materialize(places.agg(expr("min(place.place_id) AS place_id")))
    tiles = _build_tiles(streets, ("place_id", "known_street"), STREETS_PER_TILE)
    return materialize(tiles.toDF(*BLOCK, "tile", "known"))


def lowest_cost_places(
    addresses: DataFrame, tiles: DataFrame, costs: EditCosts
) -> DataFrame:
    """Return the ``place_id`` and ``cost`` of each address's lowest-cost street, or nulls.

    Ties are broken by smallest ID. The edit distance is unbounded, so no index can exclude a
    street: each address is compared with every tile in its block, and only the best match per tile
    is emitted. Exact matches in large tiles skip this search, since every edit has a positive cost.
    """
    large_tiles = tiles.filter(F.size("known") > STREETS_PER_TILE // 16)
    known_streets = large_tiles.selectExpr(
        *BLOCK, "inline(known) AS (place_id, street)"
    )
    queries = with_scope(addresses).select("address_key", "postcode", *BLOCK, "street")
    queries = materialize(queries.join(known_streets, [*BLOCK, "street"], "left"))
    exact_matches = queries.filter("place_id IS NOT NULL").selectExpr(
        "address_key", "0D cost", "place_id"
    )
    per_tile = cheapest_per_tile(
        queries.filter("place_id IS NULL"), tiles, costs
    ).union(exact_matches)
    best_matches = per_tile.groupBy("address_key").agg(
        expr("min(struct(cost, place_id)) AS best")
    )
    joined = addresses.join(best_matches, "address_key", "left")
    return joined.select("address_key", "best.place_id", "best.cost")


def cheapest_per_tile(
    addresses: DataFrame,
    tiles: DataFrame,
    costs: EditCosts,
    n: int = 1,
    max_cost: float = math.inf,
) -> DataFrame:
    """Return ``cost`` and ``place_id`` for the ``n`` lowest-cost streets per address and tile.

    Streets above ``max_cost`` are dropped. Addresses are also tiled, so that each street tile is
    shuffled once per address tile rather than once per address.
    """

    def select_top_n(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, typed = batch["asking"].flatten().flatten()
            place_ids, meant = batch["known"].flatten().flatten()
            for row, column in _pairs_to_align(batch, costs, n, max_cost):
                totals = costs.between(
                    typed.take(row).to_pylist(), meant.take(column).to_pylist()
                )
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                best = np.lexsort((totals, row))[rank < n]
                best = best[totals[best] <= max_cost]
                columns = [
                    keys.take(row[best]),
                    totals[best],
                    place_ids.take(column[best]),
                ]
                yield pa.record_batch(columns, ["address_key", "cost", "place_id"])

    address_tiles = _build_tiles(
        with_scope(addresses), ("address_key", "street"), ADDRESSES_PER_TILE
    )
    tile_pairs = address_tiles.toDF(*BLOCK, "part", "asking").join(
        tiles.hint("merge"), list(BLOCK)
    )
    repartitioned = tile_pairs.repartition(
        get_parallelism(tiles.sparkSession), *BLOCK, "part", "tile"
    )
    schema = "address_key STRING, cost DOUBLE, place_id STRING"
    return repartitioned.select("asking", "known").mapInArrow(select_top_n, schema)


def with_match_flag(candidates: DataFrame, costs: EditCosts) -> DataFrame:
    """Add ``matched`` to ``lowest_cost_places`` output: true if the cost is within the limit."""
    return candidates.withColumn(
        "matched", coalesce(col("cost") <= costs.limit, lit(False))
    )


def learn_costs(
    raw: DataFrame,
    gazetteer: DataFrame,
    reviews: DataFrame,
    held_out_from: date,
    min_precision: float = 0.8,
) -> EditCosts:
    """Fit costs and limit as in ``match_with_learnt_costs``, matching only labelled addresses."""
    geocoder = GazetteerGeocoder(gazetteer)
    unmatched = materialize(geocoder.unlisted(distinct_addresses(raw)))
    labels = _labels(reviews, raw, unmatched, held_out_from).filter("NOT held_out")
    costs = _learn_costs_without_threshold(labels, geocoder)
    labelled = labels.select(*unmatched.columns).distinct()
    candidates = materialize(
        lowest_cost_places(labelled, street_tiles(geocoder), costs)
    )
    return replace(
        costs,
        limit=_best_cost_threshold(_with_hit_flag(labels, candidates), min_precision),
    )


def match_with_learnt_costs(
    raw: DataFrame,
    gazetteer: DataFrame,
    reviews: DataFrame,
    held_out_from: date,
    costs_path: str,
    report_path: str,
    min_precision: float = 0.8,
) -> DataFrame:
    """Return ``lowest_cost_places`` and a ``matched`` flag for addresses without an exact match.

    The costs and cost limit are learnt from labels queued before ``held_out_from``, then saved.
    The limit is raised as far as the additional matches meet ``min_precision``. The report counts
    held-out labels that refer to a matched place, for both the learnt costs and a two-edit baseline.
    """
    spark = raw.sparkSession
    geocoder = GazetteerGeocoder(gazetteer)
    unmatched = materialize(geocoder.unlisted(distinct_addresses(raw)))
    labels = _labels(reviews, raw, unmatched, held_out_from)
    costs = _learn_costs_without_threshold(labels, geocoder)

    candidates = materialize(
        lowest_cost_places(unmatched, street_tiles(geocoder), costs)
    )
    costs = replace(
        costs,
        limit=_best_cost_threshold(_with_hit_flag(labels, candidates), min_precision),
    )
    Table(spark, costs_path, EDIT_COSTS).replace(costs.as_table(spark))
    candidates = with_match_flag(candidates, costs)

    held_out = labels.filter("held_out")
    baseline = geocoder(held_out.select(*unmatched.columns).distinct())
    report = _summarize_hits("learnt costs", held_out, candidates.filter("matched"))
    Table(spark, report_path, MATCH_REPORT).replace(
        report.union(_summarize_hits("two edits", held_out, baseline))
    )
    return candidates


def _build_tiles(rows: DataFrame, fields: tuple[str, str], size: int) -> DataFrame:
    """Collect ``fields`` per block into numbered, sorted arrays of at most ``size`` elements."""
    numbered = ordered_scan(
        rows.select(*BLOCK, *fields), BLOCK, fields, number=running_sum("1")
    )
    tiles = numbered.groupBy(*BLOCK, expr(f"number div {size} AS tile"))
    return tiles.agg(sort_array(collect_list(struct(*fields))))


def _pairs_to_align(
    batch: pa.RecordBatch, costs: EditCosts, n: int, max_cost: float
) -> Iterator[np.ndarray]:
    """Yield sorted (address, street) candidate indices in chunks that never split a tile pair."""
    sides = batch["asking"], batch["known"]
    typed, meant = (side.flatten().field(1) for side in sides)
    offsets = (
        pairwise([0, *np.cumsum(side.value_lengths()).tolist()]) for side in sides
    )
    buffer, n_buffered = [], 0
    for (row_start, row_end), (col_start, col_end) in zip(*offsets):
        if (n_pairs := (row_end - row_start) * (col_end - col_start)) <= FEW_PAIRS:
            row, column = np.divmod(np.arange(n_pairs), col_end - col_start)
        else:
            texts = (
                typed[row_start:row_end].to_pylist(),
                meant[col_start:col_end].to_pylist(),
            )
            row, column = prune_candidate_pairs(costs, *texts, n, max_cost)
        buffer.append(np.array([row_start + row, col_start + column]))
        if (n_buffered := n_buffered + len(row)) >= PAIRS_PER_SLICE:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.hstack(buffer)


def _labels(
    reviews: DataFrame, raw: DataFrame, unmatched: DataFrame, cutoff: date
) -> DataFrame:
    labelled = reviews.filter("is_match IS NOT NULL").distinct()
    labelled = labelled.withColumn(
        "held_out", expr(f"queued_at >= TIMESTAMP_NTZ '{cutoff}'")
    )
    keyed = join_prepared_records(labelled, raw, gauge=reviews)
    keyed = materialize(
        keyed.select(*unmatched.columns, "place_id", "is_match", "held_out")
    )
    return materialize(
        spread_join(keyed, unmatched[["address_key"]], ["address_key"], "left_semi")
    )


def _learn_costs_without_threshold(
    labels: DataFrame, geocoder: GazetteerGeocoder
) -> EditCosts:
    approved = with_scope(labels.filter("is_match AND NOT held_out"))
    known_streets = geocoder.scoped_places().select(
        *BLOCK, "place.place_id", "known_street"
    )
    pairs = spread_join(approved, known_streets, [*BLOCK, "place_id"]).selectExpr(
        "address_key", "street AS typed", "known_street AS meant"
    )
    return EditCosts.learn(pairs.distinct())


def _with_hit_flag(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Flag each label as a ``hit`` if it refers to the place predicted for its address."""
    flagged = predictions.withColumn("hit", lit(True))
    return spread_join(labels, flagged, ["address_key", "place_id"], "left")


def _best_cost_threshold(hits: DataFrame, min_precision: float) -> float:
    """Return the integer threshold that maximises ``true hits - min_precision * all hits``."""
    gain = F.sum(col("is_match").cast("int") - min_precision)
    gains = sorted(
        hits.filter("hit AND NOT held_out").groupBy(ceil("cost")).agg(gain).collect()
    )
    thresholds, marginal_gains = zip((0, 0), *gains)
    return float(thresholds[np.argmax(np.cumsum(marginal_gains))])


def _summarize_hits(
    method: str, labels: DataFrame, predictions: DataFrame
) -> DataFrame:
    return _with_hit_flag(labels, predictions).selectExpr(
        f"'{method}' AS method",
        "count(*) AS n_reviews",
        "count_if(hit) AS n_hits",
        "count_if(hit AND is_match) AS n_true_hits",
    )
