"""Near-duplicate documents: the components of a Jaccard similarity join on word shingles.

1. One scan gives each document a MinHash signature and a 128-bit hash of its shingle set. Of equal
   sets, only one goes on.
2. Chosen-path trees over the signatures connect the sets that may be similar into neighbourhoods.
3. Each text of a neighbourhood travels to one task, where links are confirmed on the full sets.

Only components are wanted, so sets that are already connected are never compared. A neighbourhood
too large for a task is cut into blocks that all get its most central document, the pivot. A huge
group of near copies thereby costs one comparison per member. A member that the pivot's component
has not reached is a stray. Unless so many of its shingles are its own that no link is possible, it
then meets the members that share one of its rarest shingles, as any linked pair must (Bayardo et
al., "Scaling up all pairs similarity search", 2007). For that, shingles with the very same holders
are bundled, so the text that a template gives to all its documents travels as one number.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
)

from addressflow.llm.arrays import (
    as_binary,
    as_lists,
    bytes_of,
    mix64,
    lengths_to_offsets,
    span_indices,
    run_sums,
)
from addressflow.llm.batches import (
    SLICE_BYTES,
    slices_by_size,
    group_offsets,
    text_or_empty,
    map_to_struct,
    rebatch_by_group,
)
from addressflow.llm.chosen_paths import TOKENS, candidate_edges, minhash_signatures
from addressflow.llm.id_filter import filter_kept_documents, with_bloom_filter_flag
from addressflow.llm.shingles import shingle_sets
from addressflow.operators.graph import connected_components
from addressflow.operators.skew import spread_join
from addressflow.session import materialize, get_parallelism, stage

# A block holds about so many shingles. Each document counts for some more, to bound their number.
BLOCK_SHINGLES = 400_000
_DOCUMENT_COST = 250
_BUNDLED_DOCUMENT_COST = 25
_SET = ["set_hash", "set_check"]

# Sets as their elements, the number of shingles that each stands for, and the offsets of the sets.
WeightedSets = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.9999
) -> DataFrame:
    """Group documents by chains of links, each of Jaccard similarity ``threshold`` or more.

    Sets are those of ``shingle_sets``. No link is ever false, and one at the threshold is found
    with probability ``recall``. Returns for every row its ``doc_id``, ``n_shingles``, the smallest
    id that it reaches as ``component_id``, and whether it has that id and so is ``kept``.

    A document without words or without an id is linked with nothing, and kept. Rows that share an
    id count as one document.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1], and recall in (0, 1)")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text"))
    sketch = map_to_struct(
        partial(_compute_sketches, width=width),
        col("text"),
        "n_shingles BIGINT, set_hash BIGINT, set_check BIGINT, signature BINARY",
    )
    sketches = stage(
        texts.select("doc_id", sketch.alias("set")).select("doc_id", "set.*")
    )
    linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = (F.min(name).alias(name) for name in ("doc_id", "n_shingles", "signature"))
    sets = stage(linkable.groupBy(*_SET).agg(*firsts))

    members = _candidate_neighbourhoods(
        stage(candidate_edges(sets, threshold, recall)), sets, texts
    )
    labels = connected_components(
        _verify_candidate_edges(members, Fraction(str(threshold)), width)
    )
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    linked = spread_join(labels, smallest, ["component"]).selectExpr(
        "node AS doc_id", "smallest"
    )
    by_set = sets.join(linked, "doc_id", "left").selectExpr(
        *_SET, "coalesce(smallest, doc_id) AS smallest"
    )
    return (
        spread_join(sketches.drop("signature"), by_set, _SET, "left")
        .withColumn(
            "component_id", expr("if(doc_id IS NULL, NULL, least(smallest, doc_id))")
        )
        .selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.9999
) -> DataFrame:
    """The rows of ``docs`` that ``near_copy_groups`` keeps, with all columns and no repeats."""
    return filter_kept_documents(
        docs, find_near_duplicate_groups(docs, threshold, width, recall)
    )


def _compute_sketches(texts: pa.Array, width: int) -> list:
    shingles, offsets = shingle_sets(texts, width)
    hashes = (
        run_sums(values, offsets).view(np.int64)
        for values in (shingles, mix64(shingles))
    )
    tokens = minhash_signatures(shingles, offsets).ravel()
    return [
        np.diff(offsets),
        *hashes,
        as_binary(tokens, np.arange(len(offsets)) * TOKENS),
    ]


def _candidate_neighbourhoods(
    edges: DataFrame, sets: DataFrame, texts: DataFrame
) -> DataFrame:
    """The text of each candidate, with the ``pivot`` and ``n_blocks`` of its neighbourhood."""
    centrality = edges.groupBy(col("a").alias("doc_id")).agg(
        F.sum("n_close").alias("n_close")
    )
    costs = sets.selectExpr(
        "doc_id", "n_shingles", f"n_shingles + {_DOCUMENT_COST} AS cost"
    )
    labels = connected_components(edges).toDF("doc_id", "neighbourhood")
    members = stage(labels.join(centrality, "doc_id").join(costs, "doc_id"))
    plans = members.groupBy("neighbourhood").agg(
        expr("max_by(doc_id, struct(n_close, doc_id)) AS pivot"),
        expr(f"least(count(*), ceil(sum(cost) / {BLOCK_SHINGLES})) AS n_blocks"),
    )
    wanted = (
        with_bloom_filter_flag(texts, members)
        .filter("maybe_listed")
        .drop("maybe_listed")
    )
    return stage(
        spread_join(members, plans, ["neighbourhood"]).join(wanted, "doc_id").distinct()
    )


def _verify_candidate_edges(members: DataFrame, bar: Fraction, width: int) -> DataFrame:
    """Edges ``(a, b)`` with the same components as all true links within neighbourhoods."""

    def compare(
        tiles: DataFrame, unpack: Callable[[pa.Array], WeightedSets]
    ) -> DataFrame:
        rows = tiles.select("tile", "doc_id", "label", "seeks", "is_pivot", "content")
        confirm = partial(_label_tile_components, bar=bar, unpack=unpack)
        return (
            rows.repartition(get_parallelism(tiles.sparkSession), "tile")
            .sortWithinPartitions("tile", desc("is_pivot"), "doc_id")
            .mapInArrow(confirm, "doc_id BIGINT, label BIGINT, stray BOOLEAN")
        )

    members = members.selectExpr(
        "*", "doc_id = pivot AS is_pivot", "pmod(xxhash64(doc_id), n_blocks) AS block"
    )
    blocks = members.selectExpr(
        "*", "explode(if(is_pivot, sequence(0L, n_blocks - 1), array(block))) AS at"
    ).selectExpr(
        "*", "xxhash64(neighbourhood, at) AS tile", "doc_id AS label", "true AS seeks"
    )
    blocks = blocks.withColumnRenamed("text", "content")
    links = stage(compare(blocks, partial(_weighted_sets_from_texts, width=width)))

    divided = members.filter("n_blocks > 1")
    unfinished = materialize(
        divided.join(links.filter("stray"), "doc_id", "left")
        .groupBy("neighbourhood")
        .agg(F.min("n_shingles").alias("smallest"), count("stray").alias("n_strays"))
        .filter("n_strays > 0")
    )
    if not unfinished.isEmpty():
        crowd = spread_join(divided, unfinished, ["neighbourhood"])
        crowd = _flag_unmatched_candidates(crowd, links.distinct(), bar, width)
        if not crowd.filter("stray").isEmpty():
            links = links.union(
                compare(_stray_tiles(crowd, bar, width), _unpack_weighted_sets)
            )
    return links.selectExpr("doc_id AS a", "label AS b")


def _explode_shingles(width: int) -> Column:
    def listed(texts: pa.Array) -> list:
        shingles, offsets = shingle_sets(texts, width)
        return [as_lists(shingles.view(np.int64), offsets)]

    hashes = map_to_struct(listed, col("text"), "hashes ARRAY<BIGINT>")["hashes"]
    return explode(hashes).alias("shingle")


def _flag_unmatched_candidates(
    crowd: DataFrame, labels: DataFrame, bar: Fraction, width: int
) -> DataFrame:
    """The members with their labels; a ``stray`` is now only one that may yet have a link."""
    private = (
        crowd.select("neighbourhood", "doc_id", _explode_shingles(width))
        .groupBy("neighbourhood", "shingle")
        .agg(expr("if(count(*) = 1, min(doc_id), NULL) AS doc_id"))
        .groupBy("doc_id")
        .agg(count("*").alias("n_private"))
    )
    shared = expr("n_shingles - coalesce(n_private, 0)")
    least_union = col("n_shingles") + greatest(col("smallest") - shared, lit(0))
    return stage(
        crowd.join(labels, "doc_id")
        .join(private, "doc_id", "left")
        .withColumn("stray", col("stray") & _meets_threshold(shared, least_union, bar))
    )


def _stray_tiles(crowd: DataFrame, bar: Fraction, width: int) -> DataFrame:
    """Each meeting's strays, cut into bands, each of which meets each block of it in a tile."""
    unfinished = crowd.filter("stray").select("neighbourhood").distinct()
    crowd = spread_join(crowd, unfinished, ["neighbourhood"], "left_semi")
    crowd = stage(crowd.withColumn("member", monotonically_increasing_id()))
    bundles = _group_shingles(crowd, width)
    packed = expr(
        "unhex(listagg(lpad(hex(bundle), 16, '0') || lpad(hex(weight), 16, '0')))"
    )
    sets = bundles.groupBy("member").agg(
        packed.alias("content"), expr(f"count(*) + {_BUNDLED_DOCUMENT_COST} AS cost")
    )
    members = crowd.select("member", "doc_id", "label", "is_pivot").join(sets, "member")
    met = stage(_prefix_filter_blocks(crowd, bundles, bar).join(members, "member"))

    def n_parts(which: str) -> Column:
        size = f"sum(cost) FILTER (WHERE {which})"
        return expr(f"least(count_if({which}), ceil({size} / {BLOCK_SHINGLES}))")

    plans = met.groupBy("meeting").agg(
        n_parts("stray").alias("n_bands"), n_parts("true").alias("n_blocks")
    )
    tiles = """explode(array_union(
        transform(sequence(0L, n_bands - 1), other -> array(other, block)),
        if(stray, transform(sequence(0L, n_blocks - 1), other -> array(band, other)), array())))"""
    return (
        spread_join(met, plans, ["meeting"])
        .withColumn("block", expr("pmod(xxhash64(doc_id), n_blocks)"))
        .withColumn("band", expr("pmod(xxhash64(doc_id, 1), n_bands)"))
        .withColumn("at", expr(tiles))
        .selectExpr(
            "*", "xxhash64(meeting, at) AS tile", "stray AND at[0] = band AS seeks"
        )
    )


def _group_shingles(crowd: DataFrame, width: int) -> DataFrame:
    """Each ``member``'s shingles, those with the same holders as one ``bundle`` of a ``weight``."""
    shingles = stage(crowd.select("neighbourhood", "member", _explode_shingles(width)))
    holders = shingles.groupBy("neighbourhood", "shingle").agg(
        expr("bit_xor(xxhash64(member)) AS bundle"), expr("count(*) AS n_holders")
    )
    held = spread_join(shingles, stage(holders), ["neighbourhood", "shingle"])
    return stage(
        held.groupBy("member", "bundle", "n_holders").agg(expr("count(*) AS weight"))
    )


def _prefix_filter_blocks(
    crowd: DataFrame, bundles: DataFrame, bar: Fraction
) -> DataFrame:
    """Groups of members, such that each stray is in one ``meeting`` with any that it links to.

    The rarest bundle that two linked sets share leaves each enough for their whole overlap. If even
    those bundles are common, it costs less to let the whole neighbourhood meet once.
    """
    onward = "sum(weight) OVER (PARTITION BY member ORDER BY n_holders DESC, bundle DESC) AS onward"
    least_union = expr("n_shingles + greatest(smallest - onward, 0)")
    by_bundle = stage(
        bundles.selectExpr("*", onward)
        .join(crowd, "member")
        .filter(
            (col("n_holders") > 1) & _meets_threshold(col("onward"), least_union, bar)
        )
        .selectExpr(
            "neighbourhood", "member", "stray", "bundle AS meeting", "true AS split"
        )
    )
    whole = crowd.selectExpr(
        "neighbourhood", "member", "stray", "neighbourhood", "false"
    )
    ways = by_bundle.union(whole)
    meeting = ["neighbourhood", "split", "meeting"]
    work = expr(
        f"double(count(*)) * (count_if(stray) + {_BUNDLED_DOCUMENT_COST}) AS work"
    )
    needed = stage(
        ways.groupBy(*meeting).agg(work, expr("any(stray) sought")).filter("sought")
    )
    totals = needed.groupBy("neighbourhood")
    cheaper = totals.agg(expr("sum(if(split, work, -work)) < 0 AS split"))
    chosen = spread_join(needed, cheaper, ["neighbourhood", "split"], "left_semi")
    return spread_join(ways, chosen, meeting, "left_semi").select(
        "meeting", "member", "stray"
    )


def _weighted_sets_from_texts(texts: pa.Array, width: int) -> WeightedSets:
    shingles, offsets = shingle_sets(texts, width)
    return shingles, np.ones(len(shingles), np.uint8), offsets


def _unpack_weighted_sets(packed: pa.Array) -> WeightedSets:
    data, offsets = bytes_of(packed)
    return *data.view(">i8").astype(np.int64).reshape(-1, 2).T, offsets // 16


def _meets_threshold(common, union, bar: Fraction):
    """Whether overlaps are large enough, for arrays and for columns alike."""
    return common * float(bar.denominator) >= union * float(bar.numerator)


def _label_tile_components(
    batches: Iterator[pa.RecordBatch],
    bar: Fraction,
    unpack: Callable[[pa.Array], WeightedSets],
) -> Iterator[pa.RecordBatch]:
    """Give linked documents of a tile one ``label``; a ``stray`` lacks that of the tile's first."""
    for batch in rebatch_by_group(batches, "tile"):
        borders = group_offsets(batch["tile"])
        labels = batch["label"].to_numpy().copy()
        strays = np.zeros(len(batch), bool)
        seeks = batch["seeks"].to_numpy(zero_copy_only=False)
        n_bytes = run_sums(
            pc.binary_length(batch["content"]).to_numpy(), borders, np.int64
        )
        for tiles in slices_by_size(n_bytes, SLICE_BYTES):
            first = borders[tiles.start]
            last = borders[tiles.stop]
            elements, weights, offsets = unpack(batch["content"][first:last])
            for start, end in pairwise(borders[tiles.start : tiles.stop + 1]):
                own = offsets[start - first : end - first + 1]
                rows = slice(start, end)
                tile = (
                    elements[own[0] : own[-1]],
                    weights[own[0] : own[-1]],
                    own - own[0],
                )
                _merge_labels(tile, labels[rows], seeks[rows], bar)
                strays[rows] = labels[rows] != labels[start]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "label": labels, "stray": strays}
        )


def _merge_labels(
    sets: WeightedSets, labels: np.ndarray, seeks: np.ndarray, bar: Fraction
) -> None:
    """Compare each seeking set with all of another label; the earliest label of a link wins."""
    elements, weights, offsets = sets
    _, numbers, counts = np.unique(elements, return_inverse=True, return_counts=True)
    sizes = run_sums(weights, offsets, np.int64)
    is_shared = counts[numbers] > 1
    numbers = numbers[is_shared]
    weights = weights[is_shared]
    lengths = run_sums(is_shared, offsets, np.int64)
    starts = lengths_to_offsets(lengths)
    n_shared = run_sums(weights, starts, np.int64)
    # A set is out of the running if it fails even with all its shared shingles in the smallest set.
    pending = _meets_threshold(
        n_shared, sizes + np.maximum(sizes.min() - n_shared, 0), bar
    )
    held = np.zeros(len(counts), weights.dtype)
    for seeker in np.flatnonzero(pending & seeks):
        pending[seeker] = False
        others = np.flatnonzero(pending & (labels != labels[seeker]))
        at_most = np.minimum(n_shared[others], n_shared[seeker])
        others = others[
            _meets_threshold(at_most, sizes[others] + sizes[seeker] - at_most, bar)
        ]
        if len(others):
            own = slice(starts[seeker], starts[seeker + 1])
            held[numbers[own]] = weights[own]
            found = held[numbers[span_indices(starts[others], lengths[others])]]
            held[numbers[own]] = 0
            common = run_sums(found, lengths_to_offsets(lengths[others]), np.int64)
            linked = others[
                _meets_threshold(common, sizes[others] + sizes[seeker] - common, bar)
            ]
            merged = np.isin(labels, labels[np.append(linked, seeker)])
            labels[merged] = labels[merged.argmax()]
