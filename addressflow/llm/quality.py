"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is classified as good or bad from its own features and the features and labels of its
neighbours. A document's score is the length-weighted mean of its lines' forward-backward marginals,
i.e. the expected fraction of its text that is good.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from addressflow.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    as_lists,
    bytes_of,
    hash_spans,
    mix64,
    parent_indices,
    run_sums,
    true_spans,
)
from addressflow.llm.batches import (
    SLICE_BYTES,
    is_one_long_text,
    text_or_empty,
    map_to_struct,
    split_long_text,
)
from addressflow.llm.random_field import (
    NO_PARENT,
    Forest,
    RandomField,
    chain_marginals,
    fit_random_field,
)
from addressflow.llm.selection import sample_by_hash
from addressflow.llm.shingles import is_space

TRAINING_DOCUMENTS = 8_000
TRAINING_LINES = 60_000
PIECE_BYTES = SLICE_BYTES

# Takes hashes and per-text offsets, and flags each hash that occurred earlier in the same text.
_RepeatDetector = Callable[[np.ndarray, np.ndarray], np.ndarray]

_GOOD_STATE = 1
_N_FEATURES = 25
_L2_PENALTY = 1.0
# Training lines inherit their document's label. They are concatenated across documents into chains
# of this length, so that the CRF also sees transitions between good and bad lines.
_CHAIN_LINES = 48
# Number of consecutive lines of a document that are sampled together.
_SEGMENT_LINES = 16
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
)
_CLASS_BY_BYTE = np.array(
    [
        [byte in members for members in (*_BYTE_CLASSES, [byte])].index(True)
        for byte in range(256)
    ]
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = TRAINING_DOCUMENTS,
    max_lines: int = TRAINING_LINES,
) -> RandomField:
    """Train the CRF on the ``text`` of documents whose ``labels.quality`` is 0 or 1.

    Samples up to ``max_lines`` lines from the ``max_documents`` ids with the smallest hashes. Line
    segments are drawn round-robin across documents, each starting at a pseudo-random segment, so
    long documents cannot dominate the sample. An id with conflicting labels is treated as bad.
    Without labels, all text scores 0.5.
    """
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    sampled_labels = sample_by_hash(doc_labels, "doc_id", max_documents)
    lines = map_to_struct(_pack_line_features, col("text"), "lines ARRAY<BINARY>")[
        "lines"
    ]
    segment_order = (
        f"pmod(pos div {_SEGMENT_LINES} + hash(rank), ceil(n_lines / {_SEGMENT_LINES}))"
    )
    sample = (
        docs.select("doc_id", text_or_empty("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select(xxhash64("doc_id").alias("rank"), "label", lines.alias("lines"))
        .selectExpr("rank", "label", "size(lines) AS n_lines", "posexplode(lines)")
        .orderBy(expr(segment_order), "rank", "pos")
        .limit(max_lines)
        .toArrow()
    )
    features = (
        bytes_of(sample["col"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, _N_FEATURES)
    )
    offsets = np.append(
        np.flatnonzero(sample["pos"].to_numpy() % _SEGMENT_LINES == 0), len(features)
    )
    chains = _build_chain_forest(
        np.append(np.arange(0, len(features), _CHAIN_LINES), len(features))
    )
    states = sample["label"].to_numpy().astype(int)
    return fit_random_field(
        chains, _with_neighbour_features(features, offsets), states, 2, _L2_PENALTY
    )


def quality_score(model: RandomField, column: str = "text") -> Column:
    """Return a quality score from 0 to 1 for each text. Null, empty or blank text scores 0.

    The score depends only on the text, so duplicate rows score the same and other columns are
    ignored. Long texts are processed in chunks of about 1 MB, split at line boundaries. Memory
    retained across chunks is a few hundred bytes per line, plus eight per distinct word bigram.
    """

    def score_batch(texts: pa.Array) -> list:
        good_probs, lengths, offsets = line_marginals(model, texts)
        scores = run_sums(good_probs * lengths, offsets) / np.maximum(
            run_sums(lengths, offsets), 1
        )
        return [scores.clip(0, 1)]

    return map_to_struct(score_batch, text_or_empty(column), "score DOUBLE")["score"]


def line_marginals(model: RandomField, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return P(good) and the length of each non-blank line, plus per-text line offsets."""
    features, lengths, offsets = _extract_line_features(texts)
    weights = np.split(model.weights[:-1], 3)
    potentials = (
        (features @ w)[indices]
        for w, indices in zip(weights, _neighbour_indices(offsets))
    )
    good_probs = chain_marginals(
        offsets, sum(potentials, model.weights[-1]), model.pairs
    )[:, _GOOD_STATE]
    return good_probs, lengths, offsets


class _RepeatTracker:
    """Stateful ``_RepeatDetector`` that tracks hashes across successive chunks of one text."""

    def __init__(self):
        self._seen = np.zeros(0, np.uint64)

    def __call__(self, hashes: np.ndarray, _offsets: np.ndarray) -> np.ndarray:
        unique_hashes, first_indices = np.unique(hashes, return_index=True)
        positions = np.searchsorted(self._seen, unique_hashes)
        is_new = positions == np.searchsorted(self._seen, unique_hashes, "right")
        self._seen = np.insert(self._seen, positions[is_new], unique_hashes[is_new])
        return np.bincount(first_indices[is_new], minlength=len(hashes)) == 0


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not is_one_long_text(texts, PIECE_BYTES):
        return _compute_line_features(texts, _is_repeat, _is_repeat)
    chunks = split_long_text(texts, lambda data: data == ord("\n"), PIECE_BYTES)
    trackers = _RepeatTracker(), _RepeatTracker()
    features, lengths = map(
        np.concatenate,
        zip(*(_compute_line_features(chunk, *trackers)[:2] for chunk in chunks)),
    )
    return features, lengths, np.array([0, len(features)])


def _compute_line_features(
    texts: pa.Array,
    is_repeated_bigram: _RepeatDetector,
    is_repeated_line: _RepeatDetector,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, byte_offsets = bytes_of(texts)
    word_starts, word_lengths = true_spans(~is_space(data), byte_offsets)
    starts, lengths = true_spans(data != ord("\n"), byte_offsets)
    has_words = np.diff(np.searchsorted(word_starts, np.append(starts, len(data)))) > 0
    starts, lengths = starts[has_words], lengths[has_words]
    line_word_offsets = np.searchsorted(word_starts, np.append(starts, len(data)))
    text_line_offsets, text_word_offsets = (
        np.searchsorted(pos, byte_offsets) for pos in (starts, word_starts)
    )

    # Bytes between a line and the next are assigned to the earlier line; they are all whitespace.
    n_classes = len(_BYTE_CLASSES) + 1
    line_by_byte = parent_indices(np.r_[0, starts, len(data)])
    bins = line_by_byte * n_classes + _CLASS_BY_BYTE[data]
    class_counts = np.bincount(bins, minlength=(len(starts) + 1) * n_classes)
    lower, upper, digits, _, punctuation, symbols = (
        class_counts.reshape(-1, n_classes)[1:].T / lengths
    )

    word_hashes = hash_spans(data, word_starts, word_lengths)
    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[line_word_offsets[:-1]] = 0
    word_ratios = (
        run_sums(flags, line_word_offsets, np.int64) / np.diff(line_word_offsets)
        for flags in (
            word_lengths <= 3,
            word_lengths >= 20,
            word_hashes == prev_hashes,
            _is_repeat(word_hashes, line_word_offsets),
            is_repeated_bigram(
                prev_hashes * GOLDEN_GAMMA + word_hashes, text_word_offsets
            ),
        )
    )
    ratios = np.column_stack([lower, upper, digits, punctuation, symbols, *word_ratios])
    last_byte = data[(word_starts + word_lengths - 1)[line_word_offsets[1:] - 1]]
    features = [
        ratios,
        np.sqrt(ratios),
        np.log1p(lengths) / 5,
        np.log(lengths / np.diff(line_word_offsets)) / 2,
        _CLASS_BY_BYTE[data[word_starts[line_word_offsets[:-1]]]] == 1,
        np.isin(last_byte, list(b'.?"')),
        is_repeated_line(run_sums(word_hashes, line_word_offsets), text_line_offsets),
    ]
    return np.column_stack(features).astype(np.float32), lengths, text_line_offsets


def _is_repeat(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag each hash that occurred earlier in the same group, as delimited by ``offsets``."""
    codes = (
        pa.array(hashes ^ mix64(parent_indices(offsets).view(np.uint64)))
        .dictionary_encode()
        .indices
    )
    return np.diff(np.maximum.accumulate(codes.to_numpy()), prepend=-1) == 0


def _pack_line_features(texts: pa.Array) -> list:
    features, _, offsets = _extract_line_features(texts)
    return [
        as_lists(
            as_binary(features.ravel(), np.arange(len(features) + 1) * _N_FEATURES),
            offsets,
        )
    ]


def _neighbour_indices(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the current, previous and next line indices, clamped to each text's boundaries."""
    line_idx = np.arange(offsets[-1])
    text_idx = parent_indices(offsets)
    return (
        line_idx,
        np.maximum(line_idx - 1, offsets[text_idx]),
        np.minimum(line_idx + 1, offsets[text_idx + 1] - 1),
    )


def _with_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    window_features = (features[indices] for indices in _neighbour_indices(offsets))
    return np.hstack([*window_features, np.ones((len(features), 1), np.float32)])


def _build_chain_forest(offsets: np.ndarray) -> Forest:
    line_idx = np.arange(offsets[-1])
    depth = line_idx - offsets[parent_indices(offsets)]
    return Forest(np.where(depth > 0, line_idx - 1, NO_PARENT), depth)
