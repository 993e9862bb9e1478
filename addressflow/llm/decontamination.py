"""Detect benchmark contamination in training documents.

A window of exactly an item's length slides over each document, one word at a time. Its SimHash is
looked up in an index of the items of that length. Each candidate within the Hamming radius is then
verified using the exact weighted Jaccard similarity of the two shingle multisets.

Words are lowercased runs of letters and digits, so markup and punctuation do not hide a match.
Shingles are weighted by character count because long words are stronger evidence than short ones.
A window is pruned before fingerprinting only if too little of its weight occurs in items of that
length for it to pass verification.

Tasks index the benchmark in shards, which executors memory-map from disk. Documents are therefore
read and shingled once regardless of benchmark size, and no process loads the whole benchmark.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode_outer,
    lit,
    regexp_count,
    size,
    sort_array,
    xxhash64,
)

from addressflow.llm.arrays import (
    GOLDEN_GAMMA,
    hash_spans,
    mix64,
    lengths_to_offsets,
    span_indices,
    true_spans,
)
from addressflow.llm.batches import (
    slices_by_size,
    text_or_empty,
    map_to_struct,
    share,
    text_bytes,
    text_shards,
)
from addressflow.llm.characters import Alphabet
from addressflow.llm.shared_files import MappedModels, write_model
from addressflow.llm.shingles import hash_windows
from addressflow.llm.simhash import HammingIndex, window_fingerprints
from addressflow.llm.windows import (
    incremental_coverage,
    covered_positions,
    intersection_weights,
)
from addressflow.session import new_scratch_folder

# Maximum benchmark text per index shard, unless a single item is larger.
BENCHMARK_BYTES_PER_PART = 4 << 20
_SHINGLES_PER_SEARCH = 20_000
_SLOTS_PER_SHINGLE = 8
# Tolerance: well above the rounding error in a sum of weights, and well below the minimum weight.
_SLACK = 1e-3
_MATCHES = "matches ARRAY<STRUCT<item_id BIGINT, similarity DOUBLE, first_word BIGINT>>"


class MatchConfig(NamedTuple):
    """Match criteria: the minimum similarity over shingles of ``width`` words.

    Changing a word alters ``width`` shingles. The defaults tolerate about one change per 15 words.
    At the default threshold, two fingerprints differ in about 22 of 128 bits and exceed the default
    ``radius`` in 1 of 60 cases; at a similarity of 0.8, in 1 of 400.
    """

    threshold: float = 0.75
    width: int = 2
    radius: int = 31


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report per ``doc_id`` whether its ``text`` contains items of ``benchmark(item_id, text)``.

    Returns ``contaminated``, ``n_items``, the maximum ``similarity`` (0 if none) and ``matches``,
    the best window per item, with ties going to the earliest. Items shorter than a shingle must
    appear in full, and items with no words never match. A document shorter than an item is treated
    as a single window. Rows with the same ID, including null, are aggregated together.
    """
    exploded = docs.select(
        "doc_id", explode_outer(_build_match_column(benchmark, config)).alias("match")
    )
    matches_by_doc = exploded.groupBy("doc_id").agg(
        sort_array(collect_set("match")).alias("matches")
    )
    return matches_by_doc.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "CAST(size(array_distinct(matches.item_id)) AS BIGINT) AS n_items",
        "coalesce(array_max(matches.similarity), 0D) AS similarity",
        "matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that match no item, with all columns and without a shuffle."""
    return docs.filter(size(_build_match_column(benchmark, config)) == 0)


@dataclass
class Shingles:
    """The weighted shingles of a batch of texts, in order."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def words_of(texts: pa.Array, alphabet: Alphabet) -> "Shingles":
        """Tokenize ``texts`` into single-word shingles."""
        symbols, offsets = alphabet.spell(texts)
        starts, lengths = true_spans(symbols != 0, offsets)
        hashes = hash_spans(symbols.view(np.uint8), 2 * starts, 2 * lengths)
        return Shingles(
            hashes, lengths.astype(np.int32), np.searchsorted(starts, offsets)
        )

    def widened(self, width: int) -> "Shingles":
        """Combine single-word shingles into shingles of ``width`` words."""
        hashes, offsets = hash_windows(self.hashes, self.offsets, width, GOLDEN_GAMMA)
        return Shingles(
            mix64(hashes),
            hash_windows(self.weights, self.offsets, width, 1)[0],
            offsets,
        )

    def weight_of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the total weight of each window."""
        return self.weight_before[starts + lengths] - self.weight_before[starts]

    @cached_property
    def weight_before(self) -> np.ndarray:
        """Exclusive prefix sums of the weights."""
        return lengths_to_offsets(self.weights)


class ShingleFilter:
    """A prefilter that rejects text spans with too few benchmark shingles to match an item."""

    def __init__(self, hashes: np.ndarray, min_weight: int, threshold: float):
        self.least_weight = min_weight
        self._threshold = threshold
        self._shift = 64 - (_SLOTS_PER_SHINGLE * hashes.size).bit_length()
        self._maybe_known = np.zeros(1 << 64 - self._shift, bool)
        self._maybe_known[hashes >> self._shift] = True

    def hits(self, texts: Shingles, positions: np.ndarray | None = None) -> np.ndarray:
        """Return positions of likely benchmark shingles, including all those in a matching window.

        In a matching window, hits make up at least the threshold fraction of both the window's and
        the item's weight. So for each hit, find the longest span ending there with that density.
        """
        hashes = texts.hashes if positions is None else texts.hashes[positions]
        hits = np.flatnonzero(self._maybe_known[hashes >> self._shift])
        hits = hits if positions is None else positions[hits]
        cum_hit_weight = lengths_to_offsets(texts.weights[hits])
        deficit_before = (
            self._threshold * texts.weight_before[hits] - cum_hit_weight[:-1]
        )
        deficit_after = (
            self._threshold * texts.weight_before[hits + 1] - cum_hit_weight[1:]
        )
        first_hit = np.searchsorted(
            np.maximum.accumulate(deficit_before), deficit_after - _SLACK
        )
        first_hit[
            cum_hit_weight[1:] - cum_hit_weight[first_hit]
            < self._threshold * self.least_weight - _SLACK
        ] = len(hits)
        return hits[
            np.minimum.accumulate(first_hit[::-1])[::-1] <= np.arange(len(hits))
        ]


class SameLengthItemIndex:
    """A Hamming index over the items with exactly ``length`` shingles."""

    def __init__(self, rows: np.ndarray, shingles: Shingles, config: MatchConfig):
        self.length = int(shingles.offsets[rows[0] + 1] - shingles.offsets[rows[0]])
        self._rows = rows
        self._threshold = config.threshold
        starts = shingles.offsets[rows]
        lengths = np.full(len(rows), self.length)
        self.hashes = shingles.hashes[span_indices(starts, lengths)].reshape(
            len(rows), -1
        )
        self._weights = shingles.weight_of(starts, lengths)
        fingerprints = [
            window_fingerprints(
                shingles.hashes, shingles.weights, starts[batch], lengths[batch]
            )
            for batch in slices_by_size(lengths, _SHINGLES_PER_SEARCH)
        ]
        self._index = HammingIndex(np.concatenate(fingerprints), config.radius)
        self.filter = ShingleFilter(self.hashes, self._weights.min(), config.threshold)

    def matches(
        self, texts: Shingles, hits: np.ndarray
    ) -> Iterator[tuple[int, int, float, int]]:
        """Yield (text, item, similarity, first word) for the best windows around ``hits``."""
        if len(hits := self.filter.hits(texts, hits)) == 0:
            return
        text_indices, starts, lengths = self._possible_windows(texts, hits)
        for windows, entries in self._candidates(texts, starts, lengths):
            similarity = self._similarities(
                texts, entries, starts[windows], lengths[windows]
            )
            pair_keys = entries * len(texts.offsets) + text_indices[windows]
            best = np.lexsort((-similarity, pair_keys))[
                np.unique(pair_keys, return_index=True)[1]
            ]
            best = best[similarity[best] >= self._threshold]
            matched_texts = text_indices[windows[best]]
            first_words = starts[windows[best]] - texts.offsets[matched_texts]
            yield from zip(
                matched_texts, self._rows[entries[best]], similarity[best], first_words
            )

    def _candidates(
        self, texts: Shingles, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window-item pairs within the Hamming radius, in bounded batches sorted by item."""
        costs = incremental_coverage(starts, lengths) + len(self._rows) // 16 + 64
        for batch in slices_by_size(costs, _SHINGLES_PER_SEARCH):
            fingerprints = window_fingerprints(
                texts.hashes, texts.weights, starts[batch], lengths[batch]
            )
            windows, entries = self._index.search(fingerprints)
            by_item = np.argsort(entries, kind="stable")
            windows = windows[by_item] + batch.start
            entries = entries[by_item]
            shifted_starts = entries * len(texts.hashes) + starts[windows]
            for chunk in slices_by_size(
                incremental_coverage(shifted_starts, lengths[windows]),
                _SHINGLES_PER_SEARCH,
            ):
                yield windows[chunk], entries[chunk]

    def _similarities(
        self,
        texts: Shingles,
        entries: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        # Offset positions and keys per item so that all items can be verified in one pass.
        covered, window_starts = covered_positions(
            entries * len(texts.hashes) + starts, lengths
        )
        entry, position = np.divmod(covered, len(texts.hashes))
        text_keys = texts.hashes[position] + entry.view(np.uint64) * GOLDEN_GAMMA
        items = np.unique(entries)
        item_keys = np.sort(
            self.hashes[items] + items.view(np.uint64)[:, None] * GOLDEN_GAMMA,
            axis=None,
        )
        intersection = intersection_weights(
            text_keys, texts.weights[position], window_starts, lengths, item_keys
        )
        return intersection / (
            texts.weight_of(starts, lengths) + self._weights[entries] - intersection
        )

    def _possible_windows(
        self, texts: Shingles, hits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        # Generate each window only once, from its first hit.
        text_indices = np.searchsorted(texts.offsets, hits, "right") - 1
        text_starts = texts.offsets[text_indices]
        text_ends = texts.offsets[text_indices + 1]
        min_starts = np.maximum(
            np.maximum(hits - self.length, np.r_[-1, hits[:-1]]) + 1, text_starts
        )
        max_starts = np.minimum(hits, np.maximum(text_ends - self.length, text_starts))
        counts = np.maximum(max_starts - min_starts + 1, 0)
        starts = span_indices(min_starts, counts)
        first_hit = np.repeat(np.arange(len(hits)), counts)
        ends = np.minimum(starts + self.length, text_ends[first_hit])

        cum_hit_weight = lengths_to_offsets(texts.weights[hits])
        hit_weight = (
            cum_hit_weight[np.searchsorted(hits, ends)] - cum_hit_weight[first_hit]
        )
        miss_weight = texts.weight_of(starts, ends - starts) - hit_weight
        min_union = np.maximum(hit_weight, self.filter.least_weight) + miss_weight
        can_match = hit_weight / min_union >= self._threshold
        return (
            text_indices[first_hit][can_match],
            starts[can_match],
            (ends - starts)[can_match],
        )


class BenchmarkShard:
    """A shard of benchmark items, grouped by shingle width and item length."""

    def __init__(self, item_ids: list, words: Shingles, config: MatchConfig):
        self.item_ids = pa.array(item_ids, pa.int64())
        self._by_width = {}
        n_words = np.diff(words.offsets)
        widths = np.minimum(n_words, config.width)
        for width in np.unique(widths[widths > 0]).tolist():
            shingles = words.widened(width)
            groups = [
                SameLengthItemIndex(np.flatnonzero(n_words == length), shingles, config)
                for length in np.unique(n_words[widths == width])
            ]
            hashes = np.concatenate([group.hashes.ravel() for group in groups])
            min_weight = min(group.filter.least_weight for group in groups)
            self._by_width[width] = (
                ShingleFilter(hashes, min_weight, config.threshold),
                groups,
            )

    def matches(self, get_shingles: Callable[[int], Shingles]) -> Iterator[tuple]:
        """Run ``SameLengthItemIndex.matches`` for each group on ``get_shingles(width)``."""
        for width, (prefilter, groups) in self._by_width.items():
            # The shared prefilter rejects nearly all text, which avoids a check per item length.
            if len(hits := prefilter.hits(get_shingles(width))):
                for group in groups:
                    yield from group.matches(get_shingles(width), hits)


def best_matches(words: Shingles, parts: Iterable[BenchmarkShard]) -> list[list[tuple]]:
    """For each text, return the ID, best similarity and first word of every matching item."""
    get_shingles = cache(words.widened)
    best = [{} for _ in words.offsets[1:]]
    for shard_index, shard in enumerate(parts):
        for text_index, row, *window in shard.matches(get_shingles):
            if (shard_index, row) not in best[text_index] or window[0] > best[
                text_index
            ][shard_index, row][1]:
                best[text_index][shard_index, row] = (
                    shard.item_ids[row].as_py(),
                    *window,
                )
    return [list(matches.values()) for matches in best]


def _build_match_column(benchmark: DataFrame, config: MatchConfig) -> Column:
    """Index the benchmark and return a column of the matches in each document's ``text``."""
    spark = benchmark.sparkSession
    folder = new_scratch_folder(benchmark.sparkSession)
    alphabet = share(spark, Alphabet(digits=True))

    def write_index_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for items in text_shards(batches, BENCHMARK_BYTES_PER_PART):
            words = Shingles.words_of(items["text"], alphabet.value)
            shard = BenchmarkShard(items["item_id"].to_pylist(), words, config)
            yield pa.record_batch({"name": [write_model(shard, folder)]})

    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty("text")
    ).distinct()
    # Items of equal length share windows, so sort to minimize the distinct lengths per shard.
    n_words = regexp_count("text", lit(r"[\p{L}\p{M}\p{N}]+"))
    by_length = items.sort(n_words, xxhash64("item_id", "text"))
    # Each shard costs one lookup per shingle, so the shard count depends only on benchmark size.
    n_tasks = text_bytes(items) // BENCHMARK_BYTES_PER_PART + 1
    shard_names = by_length.coalesce(n_tasks).mapInArrow(
        write_index_shards, "name STRING"
    )
    shards = MappedModels(spark, folder, [name for (name,) in shard_names.collect()])

    def find_matches(texts: pa.Array) -> list:
        return [best_matches(Shingles.words_of(texts, alphabet.value), shards)]

    return map_to_struct(find_matches, text_or_empty("text"), _MATCHES)["matches"]
