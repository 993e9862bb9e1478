"""Language identification using character n-gram models with interpolated Kneser-Ney smoothing.

Spark counts the four-grams of all labelled documents and fits one model per language. Each text is
assigned the language with the lowest cross-entropy per character, and is rejected if that exceeds
the language's threshold. Thresholds are calibrated on a held-out fold, using a separate set of
models trained without it.

Texts are lower-cased, and each run of characters other than letters and marks is one separator.
Long texts are counted and scored in one-megabyte chunks, which does not change their four-grams.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from addressflow.llm.arrays import lengths_to_offsets, span_indices, run_sums
from addressflow.llm.batches import (
    SLICE_BYTES,
    is_one_long_text,
    text_or_empty,
    map_to_struct,
    split_long_text,
    share,
    sum_by_key,
    text_slices,
)
from addressflow.llm.characters import Alphabet, starts_character
from addressflow.llm.hash_arrays import HashArrays
from addressflow.operators.skew import spread_join
from addressflow.session import stage

UNDETERMINED = "und"
FALSE_REJECTION_RATE = 0.01
PIECE_BYTES = SLICE_BYTES

# An n-gram packs its 16-bit symbols into one integer, with the last symbol in the highest bits.
_ORDER, _BITS = 4, 16
_SLICE_BYTES = 2 << 20
_N_FOLDS, _LEAST_CALIBRATED = 5, 10
# Above this many characters, cross-entropy varies with topic rather than with sampling noise.
_STABLE_LENGTH = 200
# In squared bits per character. Keeps a fold of duplicates from making the threshold too strict.
_MIN_VARIANCE = 1


@dataclass(frozen=True)
class CharacterModel:
    """The model at index ``number`` in the ``arrays`` returned by ``fit_kneser_ney_models``."""

    arrays: HashArrays
    number: int

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability of each four-gram's last symbol given its context."""
        probs = np.full(len(grams), 2.0**-_BITS)
        for order in range(1, _ORDER + 1):
            level = self.number * _ORDER + order - 1
            suffix = grams >> _BITS * (_ORDER - order)
            backoff = self.arrays.get(
                2 * level + 1, suffix & _context_mask(order), default=1
            )
            probs = self.arrays.get(2 * level, suffix, default=0) + backoff * probs
        return probs


class LanguageProfile(NamedTuple):
    """A language's model, mean cross-entropy (``usual``) and rejection margin (``leeway``)."""

    name: str
    model: CharacterModel
    usual: float = 0.0
    leeway: float = math.inf


class LanguageIdentifier:
    """Classifies texts as one of the given ``languages``."""

    def __init__(self, spark: SparkSession, languages: list[LanguageProfile]):
        self.languages = languages
        self._shared = share(spark, (Alphabet(digits=False), languages))

    @staticmethod
    def fit(
        docs: DataFrame, false_rejection_rate: float = FALSE_REJECTION_RATE
    ) -> "LanguageIdentifier":
        """Train on every row that has a ``lang`` and letters in its ``text``.

        By Cantelli's inequality, at most ``false_rejection_rate`` of a language's documents are
        rejected, regardless of their distribution. A language with fewer than ten documents in the
        calibration fold rejects nothing. Four-grams are never pruned, however large the models
        grow. Duplicate rows are each counted, and other columns are ignored.
        """
        labelled = docs.filter("lang IS NOT NULL").select(
            col("lang").cast("string"),
            text_or_empty("text"),
            (pmod(xxhash64("text"), lit(_N_FOLDS)) == 0).alias("in_fold"),
        )
        profiles, calibration_profiles = _fit_language_profiles(
            stage(ngram_counts(labelled))
        )
        calibrator = LanguageIdentifier(docs.sparkSession, calibration_profiles)
        entropy_stats = calibrator._spreads(labelled.filter("in_fold"))
        n_stddevs = math.sqrt(1 / false_rejection_rate - 1)
        thresholds = {
            name: (mean, n_stddevs * stddev) for name, mean, stddev in entropy_stats
        }
        calibrated = [
            LanguageProfile(name, model, *thresholds.get(name, ()))
            for name, model, *_ in profiles
        ]
        return LanguageIdentifier(docs.sparkSession, calibrated)

    def identify(self, column: str = "text") -> Column:
        """Return a struct column of ``(lang, score, rejected, cross_entropy, n_symbols)``.

        ``score`` is the confidence, from 0 to 1, relative to the other languages and to an unknown
        class. Ties go to the first name. A text without letters is ``und``, scores 0 and is
        rejected. If no language was trained, other texts are also ``und``, but are not rejected.
        """
        shared = self._shared
        schema = "lang STRING, score DOUBLE, rejected BOOLEAN, cross_entropy DOUBLE, n_symbols LONG"
        return map_to_struct(
            lambda texts: _identify_languages(texts, *shared.value),
            text_or_empty(column),
            schema,
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Keep the rows of ``docs`` whose ``text`` is in a known language, without a shuffle."""
        return docs.filter(~self.identify()["rejected"])

    def _spreads(self, labelled: DataFrame) -> list:
        """Return each language's mean cross-entropy and length-adjusted standard deviation."""
        scored = labelled.select("lang", self.identify().alias("found")).selectExpr(
            "lang",
            "found.cross_entropy AS bits",
            f"if(found.lang = lang, pow(1 / found.n_symbols + 1 / {_STABLE_LENGTH}, -0.5), NULL) w",
        )
        return (
            scored.groupBy("lang")
            .agg(
                expr("count(w) AS n"),
                expr("avg(w * bits) / avg(w) AS usual"),
                *(
                    expr(f"avg(w * w * pow(bits, {power})) AS m{power}")
                    for power in range(3)
                ),
            )
            .filter(col("n") >= _LEAST_CALIBRATED)
            .withColumn("variance", expr("m2 - 2 * usual * m1 + usual * usual * m0"))
            .selectExpr("lang", "usual", f"sqrt(greatest(variance, {_MIN_VARIANCE}))")
            .collect()
        )


def ngram_counts(labelled: DataFrame) -> DataFrame:
    """Count each four-gram per ``lang``, both overall and excluding the calibration fold."""
    alphabet = share(labelled.sparkSession, Alphabet(digits=False))

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in text_slices(batches, limit=_SLICE_BYTES):
            langs, folds = batch["lang"], batch["in_fold"]
            for lang, in_fold in set(zip(langs.to_pylist(), folds.to_pylist())):
                mask = pc.and_(pc.equal(langs, lang), pc.equal(folds, in_fold))
                for chunk, _ in _iter_four_gram_chunks(
                    batch["text"].filter(mask), alphabet.value
                ):
                    grams, counts = pc.value_counts(chunk).flatten()
                    keys = (
                        pa.repeat(lang, len(grams)),
                        pa.repeat(in_fold, len(grams)),
                        grams,
                    )
                    yield pa.table(
                        [*keys, counts], ["lang", "in_fold", "gram", "count"]
                    )

    partial_counts = labelled.mapInArrow(
        lambda batches: sum_by_key(count_grams(batches)),
        "lang STRING, in_fold BOOLEAN, gram BIGINT, count BIGINT",
    )
    return partial_counts.groupBy("lang", "gram").agg(
        expr("sum(count) AS count"),
        expr("sum(if(in_fold, 0, count)) AS count_outside_fold"),
    )


def fit_kneser_ney_models(counts: DataFrame, n_models: int) -> HashArrays:
    """Fit Kneser-Ney models from four-gram counts, given as ``(model, gram, count)`` rows.

    Each order of a model is a level with two maps: the discounted probability of each n-gram given
    its context, and the backoff weight that each context assigns to the next lower order.
    """
    counts_by_order = []
    for order in range(_ORDER, 0, -1):
        keys = (
            f"model * {_ORDER} + {order - 1} level",
            f"gram & {_context_mask(order)} context",
        )
        counts_by_order.append(counts.selectExpr(*keys, "gram", "count"))
        # Lower orders use continuation counts: the number of distinct preceding symbols.
        counts = counts.groupBy(
            "model", shiftrightunsigned("gram", _BITS).alias("gram")
        ).count()
    grams = stage(reduce(DataFrame.union, counts_by_order))

    n1, n2 = (f"count_if(count = {frequency})" for frequency in (1, 2))
    discount = expr(f"({n1} + 1) / ({n1} + 2 * {n2} + 2) AS discount")
    # Window partitions are bounded: a context has at most one n-gram per symbol.
    context_window = "OVER (PARTITION BY level, context ORDER BY gram {})".format
    full_window = context_window(
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    entries = (
        spread_join(grams, stage(grams.groupBy("level").agg(discount)), ["level"])
        .selectExpr(
            *("level", "gram", "context"),
            f"(count - discount) / sum(count) {full_window} AS direct",
            f"discount * count(*) {full_window} / sum(count) {full_window} AS handed_down",
            f"row_number() {context_window('')} = 1 AS is_first",
        )
        .selectExpr(
            "is_first",
            "stack(2, 2 * level, gram, direct, 2 * level + 1, context, handed_down)",
        )
        .toDF("is_first", "map", "key", "value")
    )
    deduplicated = entries.filter("is_first OR map % 2 = 0").drop("is_first")
    return HashArrays(deduplicated, 2 * _ORDER * n_models, 2 * grams.count())


def four_grams(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the four-grams ending at each letter and each word end, with per-text offsets."""
    terminated = np.insert(symbols, offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))
    keep_mask = (terminated | np.roll(terminated, 1)) != 0
    lengths = run_sums(keep_mask, offsets, np.int64)
    offsets = lengths_to_offsets(lengths)
    padded = np.insert(terminated[keep_mask], np.repeat(offsets, _ORDER - 1), 0)
    windows = np.ndarray(
        len(padded) - _ORDER + 1, "<i8", padded, strides=(padded.itemsize,)
    )
    return (
        windows[
            span_indices(offsets[:-1] + (_ORDER - 1) * np.arange(len(lengths)), lengths)
        ],
        offsets,
    )


def _iter_four_gram_chunks(
    texts: pa.Array, alphabet: Alphabet
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``four_grams`` of all texts at once, or of a single long text chunk by chunk."""
    if not is_one_long_text(texts, PIECE_BYTES):
        yield four_grams(*alphabet.spell(texts))
        return
    context = np.zeros(_ORDER - 1, np.uint16)
    for chunk in chain(
        split_long_text(texts, starts_character, PIECE_BYTES), [pa.array([" "])]
    ):
        symbols = alphabet.spell(chunk)[0]
        collapsed = symbols[(symbols | np.append(context[-1], symbols[:-1])) != 0]
        padded = np.append(context, collapsed)
        grams = np.ndarray(len(collapsed), "<i8", padded, strides=(padded.itemsize,))
        yield grams.copy(), np.array([0, len(collapsed)])
        context = padded[1 - _ORDER :]


def _context_mask(order: int) -> int:
    return (1 << _BITS * (order - 1)) - 1


def _fit_language_profiles(
    counts: DataFrame,
) -> tuple[list[LanguageProfile], list[LanguageProfile]]:
    """Fit two sets of profiles: one on all rows, and one with the calibration fold held out."""
    train_counts = dict(
        sorted(counts.groupBy("lang").sum("count_outside_fold").collect())
    )
    lang_idx = (
        array_position(lit(list(train_counts)).cast("ARRAY<STRING>"), col("lang")) - 1
    )
    model_counts = counts.withColumn("n", 2 * lang_idx).selectExpr(
        "gram", "stack(2, n, count, n + 1, count_outside_fold) AS (model, count)"
    )
    arrays = fit_kneser_ney_models(
        model_counts.filter("count > 0"), 2 * len(train_counts)
    )
    profiles = []
    calibration_profiles = []
    for i, name in enumerate(train_counts):
        profiles.append(LanguageProfile(name, CharacterModel(arrays, 2 * i)))
        if train_counts[name]:
            calibration_profiles.append(
                LanguageProfile(name, CharacterModel(arrays, 2 * i + 1))
            )
    return profiles, calibration_profiles


def _score_texts(
    grams: np.ndarray,
    offsets: np.ndarray,
    alphabet: Alphabet,
    languages: list[LanguageProfile],
) -> np.ndarray:
    """Return one column per text: letter count, symbol count, and cost in bits per language."""
    encoded = pa.array(grams).dictionary_encode()
    distinct = encoded.dictionary.to_numpy().view(np.uint64)
    indices = encoded.indices.to_numpy().astype(np.intp)
    is_letter = alphabet.is_letter[distinct >> _BITS * (_ORDER - 1)]
    costs = (-np.log2(language.model.probabilities(distinct)) for language in languages)
    bits = (run_sums(cost[indices], offsets) for cost in costs)
    return np.array(
        [run_sums(is_letter[indices], offsets, np.int64), np.diff(offsets), *bits]
    )


def _identify_languages(
    texts: pa.Array, alphabet: Alphabet, languages: list[LanguageProfile]
) -> list:
    totals = sum(
        _score_texts(*chunk, alphabet, languages)
        for chunk in _iter_four_gram_chunks(texts, alphabet)
    )
    no_letters = totals[0] == 0
    n_symbols = np.maximum(totals[1], 1).astype(int)
    rows = np.arange(len(texts))
    if not languages:
        return [
            [UNDETERMINED] * len(rows),
            0.0 * rows,
            no_letters,
            [None] * len(rows),
            n_symbols,
        ]

    entropies = totals[2:] / n_symbols
    best = entropies.argmin(axis=0)
    names, _, mean_entropy, margin = (
        np.array(values)[best] for values in zip(*languages)
    )
    min_entropy = entropies[best, rows]
    noise = np.sqrt(1 / n_symbols + 1 / _STABLE_LENGTH)
    threshold = mean_entropy + margin * noise
    # The threshold enters the softmax as an extra class that represents unknown languages.
    logits = (min_entropy - np.vstack([entropies, threshold])) / noise
    score = np.exp2(-np.logaddexp2.reduce(logits, axis=0))
    return [
        np.where(no_letters, UNDETERMINED, names),
        np.where(no_letters, 0.0, score),
        no_letters | (min_entropy > threshold),
        pa.array(min_entropy, mask=no_letters),
        n_symbols,
    ]
