"""Collocation mining: find frequent phrases whose parts rarely occur separately.

Each corpus shard sorts its n-grams and builds one count transducer per prefix range. The
transducers of each range are then unioned, which sums their counts. Range boundaries are sampled
and affect only load balancing: all text is counted, and words are compared as text. Subphrase
counts are looked up by composing an acceptor of all queried subphrases with the transducer for
their range.

A transducer's first arc is the language, so its count is that language's total word count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from addressflow.llm import transducers
from addressflow.llm.arrays import (
    as_binary,
    as_lists,
    bytes_of,
    lengths_to_offsets,
    parent_indices,
    span_indices,
    true_spans,
)
from addressflow.llm.batches import (
    SLICE_BYTES,
    is_one_long_text,
    text_or_empty,
    split_long_text,
    share,
    text_bytes,
    text_shards,
    text_slices,
)
from addressflow.llm.transducers import PhrasePaths
from addressflow.operators.ordered import ordered_scan, running_sum
from addressflow.operators.rows import first_n_per_key, first_per_key
from addressflow.operators.skew import spread_join
from addressflow.session import materialize, get_parallelism, stage

UNDETERMINED = "und"
# Phrases never cross a segment delimiter (PIECE_ENDS); BLANKS only separate words.
PIECE_ENDS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
# Sorting a shard takes about 50 times its size in memory. Longer texts are split across shards.
SHARD_BYTES = 2 << 20
# Target bytes of input text per range. Ranges grow beyond this once ``MAX_RANGES`` is reached.
RANGE_BYTES = 2 << 20
MAX_RANGES = 1 << 20
LOOKUPS_PER_TASK = 500_000

# Sample this much text per range and take its n-grams at a fixed stride. Boundaries store only a
# prefix of each word, which bounds the size of the broadcast.
_SAMPLE_BYTES = 64 << 10
_SAMPLE_STRIDE = 197
_BORDER_BYTES = 12
_ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))
_IN_WORD = ~np.isin(np.arange(256), list(PIECE_ENDS + BLANKS))


@dataclass(frozen=True)
class PhraseCounts:
    """Counts of frequent phrases by language, stored as one transducer per prefix range."""

    automata: DataFrame
    borders: Broadcast
    max_words: int

    @classmethod
    def of(cls, docs: DataFrame, max_words: int = 4, min_count: int = 30) -> Self:
        """Count phrases in ``text`` by ``lang``, keeping those seen at least ``min_count`` times.

        Only ASCII letters are lowercased. Overlapping occurrences and duplicate rows are all
        counted. Null text is treated as empty, and a null language as ``UNDETERMINED``. Very long
        texts are counted shard by shard, which does not change the result.
        """
        spark = docs.sparkSession
        lang = (
            when(isnull("lang"), UNDETERMINED)
            .otherwise(text_or_empty("lang"))
            .alias("lang")
        )
        docs = docs.select(lang, text_or_empty("text"))
        size = max(text_bytes(docs), 1)
        n_ranges = min(
            max(math.ceil(size / RANGE_BYTES), get_parallelism(spark)), MAX_RANGES
        )
        sample = docs.sample(min(n_ranges * _SAMPLE_BYTES / size, 1.0), seed=0)
        borders = share(spark, _range_boundaries(sample, max_words, n_ranges))

        def merge_shards(shards: pa.Table) -> pa.Table:
            pa.default_memory_pool().release_unused()
            merged = transducers.union(
                transducers.load(shards), shards["range"][0].as_py()
            )
            return pa.table(
                transducers.build_automata(transducers.prune(merged, min_count))
            )

        schema = transducers.automaton_schema(1 + max_words)
        count_fn = partial(
            _count_shards, borders=borders, max_words=max_words, limit=SHARD_BYTES
        )
        by_range = (
            docs.mapInArrow(count_fn, schema)
            .repartition(n_ranges, "range")
            .groupBy("range")
        )
        return cls(
            stage(by_range.applyInArrow(merge_shards, schema)), borders, max_words
        )

    def phrases(self) -> DataFrame:
        """Return ``lang``, ``phrase`` and ``count``. The empty phrase has the total word count."""
        return self.automata.mapInArrow(
            _decode_phrases, "lang STRING, phrase STRING, count BIGINT"
        )

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Add the ``count`` for each row's ``lang`` and ``phrase``, or 0 if absent or pruned.

        Hot ranges, such as the one with the most common word, are salted and replicated across
        tasks. Only the number of salt buckets per range is broadcast.
        """
        borders = self.borders
        n_layers = 1 + self.max_words

        def assign_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in text_shards(batches, SHARD_BYTES, "phrase"):
                paths = PhrasePaths.of_lists(shard["path"], n_layers)
                yield shard.append_column(
                    "range", transducers.assign_prefix_ranges(paths, borders.value)
                )

        def look_up_counts(queries: pa.Table, automaton: pa.Table) -> pa.Table:
            paths = queries["path"].combine_chunks()
            counts = np.zeros(len(queries), np.int64)
            if len(automaton):
                acceptor, nodes = transducers.build_trie(
                    PhrasePaths.of_lists(paths, n_layers)
                )
                outputs = transducers.compose(acceptor, transducers.load(automaton))
                within_max_length = paths.value_lengths().to_numpy() <= n_layers
                counts = transducers.terminal_values(nodes, outputs) * within_max_length
            return pa.table({"row": queries["row"], "count": counts})

        path_expr = "array_prepend(array_remove(split(phrase, ' '), ''), lang) AS path"
        wrapped = rows.selectExpr("struct(*) AS row", "phrase", path_expr)
        with_range = wrapped.mapInArrow(
            assign_ranges, f"{wrapped.schema.toDDL()}, range BIGINT"
        )
        with_range = stage(with_range.drop("phrase"))
        n_salts = expr(f"int(ceil(count(*) / {LOOKUPS_PER_TASK})) AS n_lanes")
        salt_counts = broadcast(with_range.groupBy("range").agg(n_salts))
        salted_queries = with_range.join(salt_counts, "range").selectExpr(
            "row", "path", "range", "pmod(hash(row), n_lanes) AS lane"
        )
        replicas = self.automata.join(salt_counts, "range").selectExpr(
            "*", "range AS for_range", "explode(sequence(0, n_lanes - 1)) AS for_lane"
        )
        cogrouped = salted_queries.groupBy("range", "lane").cogroup(
            replicas.groupBy("for_range", "for_lane")
        )
        with_counts = cogrouped.applyInArrow(
            look_up_counts, f"{with_range.select('row').schema.toDDL()}, count BIGINT"
        )
        return with_counts.select("row.*", "count")


def score_phrases(counts: PhraseCounts, nested_percent: int = 80) -> DataFrame:
    """Return each multiword ``phrase`` with its ``count``, ``score`` and language's ``n_words``.

    The score is the minimum Dice coefficient over all split points, in millionths rounded down;
    ``first_count`` and ``rest_count`` are the subphrase counts at that split. Ties go to the
    earliest split. A phrase is dropped if a longer one accounts for at least ``nested_percent``
    percent of its occurrences.
    """
    phrases = stage(counts.phrases())
    totals = phrases.filter("phrase = ''").selectExpr("lang", "count AS n_words")
    candidates = phrases.selectExpr("*", "size(split(phrase, ' ')) AS length").filter(
        "length > 1"
    )

    # Extending a phrase never increases its count, so checking one-word extensions is enough.
    subphrase_exprs = "substring_index(phrase, ' ', length - 1), substring_index(phrase, ' ', 1 - length)"
    extension_counts = (
        candidates.filter("length > 2")
        .selectExpr("lang", f"explode(array({subphrase_exprs})) AS phrase", "count")
        .groupBy("lang", "phrase")
        .agg(expr("max(count) AS longer"))
    )
    non_nested = candidates.join(extension_counts, ["lang", "phrase"], "left").filter(
        f"longer IS NULL OR 100BD * longer < {nested_percent}BD * count"
    )

    split_exprs = (
        "substring_index(whole, ' ', cut), substring_index(whole, ' ', cut - length)"
    )
    subphrases = non_nested.selectExpr(
        "lang",
        "phrase AS whole",
        "count AS n",
        "length",
        "explode(sequence(1, length - 1)) AS cut",
    ).selectExpr(
        "lang",
        "whole",
        "n",
        "cut",
        f"posexplode(array({split_exprs})) AS (side, phrase)",
    )
    split_scores = (
        counts.look_up(subphrases)
        .groupBy("lang", "whole", "n", "cut")
        .agg(
            expr("min_by(count, side) AS first_count"),
            expr("max_by(count, side) rest_count"),
        )
        .withColumnsRenamed({"whole": "phrase", "n": "count"})
        .withColumn(
            "score", expr("(2000000BD * count) div (1BD * first_count + rest_count)")
        )
    )
    min_scores = first_per_key(split_scores, ["lang", "phrase"], ["score", "cut"]).drop(
        "cut"
    )
    return spread_join(min_scores, stage(totals), ["lang"], gauge=phrases)


def top_phrases_per_language(scored: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` phrases per language, with ``rank`` by score, count and UTF-8 order."""
    order = ["score DESC", "count DESC", "phrase"]
    # Spark only pushes small rank limits below the shuffle, so take the top n per salt first.
    salt = pmod(xxhash64("phrase"), lit(get_parallelism(scored.sparkSession)))
    partial_top_n = first_n_per_key(
        scored.withColumn("lane", salt), ["lang", "lane"], order, n
    )
    top_n = first_n_per_key(partial_top_n.drop("lane", "rank"), ["lang"], order, n)
    return top_n.withColumn("rank", col("rank").cast("long"))


def _overlapping_chunks(
    batches: Iterator[pa.RecordBatch], max_words: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the texts, splitting those over ``size`` bytes into multiple rows at word boundaries.

    Phrases starting in a row's last ``n_carried`` words may continue into the next row. These words
    are repeated at the start of that row and count as phrase starts only there.
    """
    for docs in text_slices(batches, limit=size):
        docs = docs.append_column("n_carried", pa.repeat(0, len(docs)))
        if not is_one_long_text(docs["text"], size):
            yield docs
            continue
        overlap = []
        for chunk in split_long_text(docs["text"], lambda data: ~_IN_WORD[data], size):
            text = b" ".join(overlap) + bytes_of(chunk)[0].tobytes()
            trailing_words = text[max(map(text.rfind, PIECE_ENDS)) + 1 :].rsplit(
                None, max_words - 1
            )
            overlap = trailing_words[max(len(trailing_words) - max_words + 1, 0) :]
            yield pa.record_batch(
                [docs["lang"], [text], [len(overlap)]], schema=docs.schema
            )
        yield pa.record_batch(
            [docs["lang"], [b" ".join(overlap)], [0]], schema=docs.schema
        )


def _ngrams(docs: pa.RecordBatch, max_words: int) -> PhrasePaths:
    """Return the language and longest n-gram starting at each word from ``_overlapping_chunks``."""
    data, offsets = bytes_of(pc.ascii_lower(docs["text"]))
    in_word = _IN_WORD[data]
    starts, lengths = true_spans(in_word, offsets)
    segment_offsets = np.searchsorted(
        starts, np.sort(np.append(offsets, np.flatnonzero(_ENDS_PIECE[data])))
    )
    positions = (
        np.arange(len(starts), dtype="i4") + np.arange(max_words, dtype="i4")[:, None]
    )
    positions[positions >= segment_offsets[parent_indices(segment_offsets) + 1]] = -1
    row_offsets = np.searchsorted(starts, offsets)
    n_overlap = docs["n_carried"].to_numpy()
    steps = np.vstack(
        [len(starts) + parent_indices(row_offsets), positions], dtype=np.int32
    )
    words = as_binary(data[in_word], lengths_to_offsets(lengths))
    symbols = pa.concat_arrays([words, docs["lang"].cast(pa.binary())])
    if n_overlap.any():
        steps = np.delete(
            steps, span_indices(row_offsets[1:] - n_overlap, n_overlap), axis=1
        )
    return PhrasePaths(symbols, steps)


def _range_boundaries(sample: DataFrame, max_words: int, n_ranges: int) -> PhrasePaths:
    """Return up to ``n_ranges - 1`` boundaries that evenly partition the n-grams of ``sample``."""

    def sample_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in _overlapping_chunks(batches, max_words, SLICE_BYTES):
            symbols, steps = _ngrams(docs, max_words)
            # Pad short phrases with an arbitrary word.
            sampled = np.maximum(steps[:, ::_SAMPLE_STRIDE], 0).T
            prefixes = pc.binary_slice(symbols.take(sampled.ravel()), 0, _BORDER_BYTES)
            paths = as_lists(prefixes, np.arange(len(sampled) + 1) * (1 + max_words))
            yield pa.record_batch({"path": paths})

    path_counts = materialize(
        sample.mapInArrow(sample_ngrams, "path ARRAY<BINARY>").groupBy("path").count()
    )
    stride = (path_counts.agg(F.sum("count")).first()[0] or 0) // n_ranges + 1
    cumulative = ordered_scan(path_counts, [], ["path"], reached=running_sum("count"))
    boundaries = cumulative.filter(
        f"reached div {stride} > (reached - count) div {stride}"
    )
    return PhrasePaths.of_lists(
        boundaries.select("path").toArrow()["path"].combine_chunks(), 1 + max_words
    )


def _count_shards(
    batches: Iterator[pa.RecordBatch], borders: Broadcast, max_words: int, limit: int
) -> Iterator[pa.RecordBatch]:
    for shard in text_shards(
        _overlapping_chunks(batches, max_words, limit // 4), limit
    ):
        automata = transducers.build_automata(
            transducers.split_by_range(_ngrams(shard, max_words), borders.value)
        )
        rows_per_batch = max(len(automata) * SLICE_BYTES // max(automata.nbytes, 1), 1)
        yield from pa.table(automata).to_batches(rows_per_batch)


def _decode_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for automaton in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        for depth, layer in enumerate(transducers.union(transducers.load(automaton))):
            words = layer.words.take(layer.labels).cast(pa.string())
            if depth == 0:
                langs, phrases = words, pa.repeat("", len(words))
            else:
                langs = langs.take(layer.parents)
                separator = " " if depth > 1 else ""
                phrases = pc.binary_join_element_wise(
                    phrases.take(layer.parents), words, separator
                )
            phrase_counts = pa.record_batch(
                {"lang": langs, "phrase": phrases, "count": layer.counts}
            )
            yield phrase_counts.filter(layer.counts > 0)
