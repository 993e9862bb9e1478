"""Sequence labelling with a linear-chain conditional random field (CRF) and Viterbi decoding.

A sequence is a list of positions, each with the same number of features. Features are hashed into
slots by ``feature_index_sql``, which bounds the model size regardless of the training set size.
Weights are fitted independently on each shard and then averaged (Mann et al., "Efficient
large-scale distributed training of conditional maximum entropy models", 2009).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, size, xxhash64

from addressflow.session import materialize

# Per-label weights for each feature slot; slot -1 - n holds the transition weights from label n.
WEIGHTS = "slot INT, weights ARRAY<FLOAT>"
N_SLOTS = 1 << 20
POSITIONS_PER_SHARD = 200_000
UNLABELLED = -1

_POSITIONS_PER_STEP = 400
_PASSES = 4
_LEAST_STEPS = 500
_STEP_SIZE, _DAMPING = 0.2, 0.3
_POSITIONS_PER_DECODING = 20_000


def feature_index_sql(*parts: str) -> str:
    """Return SQL that hashes the SQL expressions ``parts`` to a feature index."""
    return f"pmod(hash({', '.join(parts)}), {N_SLOTS})"


def fit_crf(examples: DataFrame, n_labels: int, label_noise: float = 0.01) -> DataFrame:
    """Fit maximum-likelihood ``WEIGHTS`` from ``features``, ``labels`` and a sample ``weight``.

    A label is an index below ``n_labels``, or ``UNLABELLED``. ``label_noise`` is the expected
    fraction of incorrect labels, which keeps the model from overfitting to them.
    """
    examples = materialize(examples.select("features", "labels", "weight"))
    n_positions = examples.agg(F.sum(size("labels"))).first()[0] or 1
    n_shards = math.ceil(n_positions / POSITIONS_PER_SHARD)
    noise_matrix = np.full((n_labels + 1, n_labels), label_noise / n_labels)
    noise_matrix[:n_labels] += (1 - label_noise) * np.eye(n_labels)

    def fit(shard: pa.Table) -> pa.Table:
        return _fit_shard(
            shard.sort_by("order").combine_chunks().to_batches()[0], noise_matrix
        )

    hashed = examples.withColumn("order", xxhash64("features", "labels"))
    shards = hashed.withColumn("shard", pmod("order", lit(n_shards))).groupBy("shard")
    means = ", ".join(f"float(sum(weights[{n}]) / {n_shards})" for n in range(n_labels))
    return (
        shards.applyInArrow(fit, WEIGHTS)
        .groupBy("slot")
        .agg(expr(f"array({means}) weights"))
    )


def predict_labels(weights: DataFrame, n_labels: int, features: str) -> Column:
    """Predict the most likely labels for each sequence in the column ``features``."""
    collected = weights.toArrow()
    values = (
        collected["weights"].combine_chunks().flatten().to_numpy().reshape(-1, n_labels)
    )
    weights_bc = weights.sparkSession.sparkContext.broadcast(
        (collected["slot"].to_numpy(), values)
    )

    @arrow_udf("ARRAY<INT>")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight_matrix = np.zeros((N_SLOTS + n_labels, n_labels), np.float32)
        weight_matrix[weights_bc.value[0]] = weights_bc.value[1]
        for batch in batches:
            slots, offsets = _flatten_sequences(batch)
            labels = np.zeros(len(slots), np.int32)
            for _, positions in _batch_by_length(offsets, _POSITIONS_PER_DECODING):
                scores = weight_matrix[slots[positions]].sum(axis=2)
                labels[positions] = viterbi(
                    scores, weight_matrix[-1 - np.arange(n_labels)]
                )
            yield pa.ListArray.from_arrays(offsets, labels)

    return decode(features)


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode best paths from ``scores[sequence, position, label]`` and ``transitions[from, to]``."""
    best_scores = scores[:, 0].astype(float)
    backpointers = []
    for position in range(1, scores.shape[1]):
        path_scores = best_scores[:, :, None] + transitions
        backpointers.append(path_scores.argmax(axis=1))
        best_scores = path_scores.max(axis=1) + scores[:, position]
    path = [best_scores.argmax(axis=1)]
    for backpointer in reversed(backpointers):
        path.append(backpointer[np.arange(len(backpointer)), path[-1]])
    return np.column_stack(path[::-1])


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return label marginals per position and expected transition counts per sequence.

    The arguments are potentials: the exponentials of the arguments to ``viterbi``.
    """
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    scale = np.ones((*emissions.shape[:2], 1))
    for position in range(emissions.shape[1]):
        if position:
            forward[:, position] *= forward[:, position - 1] @ transitions
        scale[:, position] = forward[:, position].sum(axis=1, keepdims=True)
        forward[:, position] /= scale[:, position]
    emissions = emissions / scale
    for position in range(emissions.shape[1] - 1, 0, -1):
        backward[:, position - 1] = (
            emissions[:, position] * backward[:, position]
        ) @ transitions.T
    pairs = forward[:, :-1].transpose(0, 2, 1) @ (emissions * backward)[:, 1:]
    return forward * backward, pairs * transitions


def _fit_shard(shard: pa.RecordBatch, noise_matrix: np.ndarray) -> pa.Table:
    """Fit one shard's weights by mini-batch gradient ascent with AdaGrad."""
    n_labels, (slots, offsets) = noise_matrix.shape[1], _flatten_sequences(
        shard["features"]
    )
    used_slots, features = np.unique(slots, return_inverse=True)
    labels = shard["labels"].flatten().to_numpy()
    sample_weights = shard["weight"].to_numpy()
    weights = np.zeros((len(used_slots) + n_labels, n_labels))
    grad_sq_sum = np.full_like(weights, _DAMPING)
    transition_idx = len(used_slots) + np.arange(n_labels)

    batches = list(_batch_by_length(offsets, _POSITIONS_PER_STEP))
    rng = np.random.default_rng(0)
    for _ in range(max(_PASSES, math.ceil(_LEAST_STEPS / len(batches)))):
        for rows, positions in (batches[n] for n in rng.permutation(len(batches))):
            scores, transitions = weights[features[positions]].sum(axis=2), np.exp(
                weights[transition_idx]
            )
            emissions = np.exp(scores - scores.max(axis=2, keepdims=True))
            posteriors = forward_backward(
                emissions * noise_matrix[labels[positions]], transitions
            )
            emission_grad, transition_grad = (
                sample_weights[rows, None, None] * (observed - expected)
                for observed, expected in zip(
                    posteriors, forward_backward(emissions, transitions)
                )
            )
            active_idx, inverse = np.unique(
                features[positions].ravel(), return_inverse=True
            )
            repeated_grad = np.repeat(
                emission_grad.reshape(-1, n_labels).T, slots.shape[1], axis=1
            )
            feature_grad = np.column_stack(
                [np.bincount(inverse, label_grad) for label_grad in repeated_grad]
            )
            active_idx = np.append(active_idx, transition_idx)
            grad = np.vstack([feature_grad, transition_grad.sum(axis=0)])
            grad_sq_sum[active_idx] += grad**2
            weights[active_idx] += _STEP_SIZE * grad / np.sqrt(grad_sq_sum[active_idx])

    slots = np.append(used_slots, -1 - np.arange(n_labels)).astype(np.int32)
    rows = pa.FixedSizeListArray.from_arrays(
        weights.astype(np.float32).ravel(), n_labels
    )
    return pa.table({"slot": slots, "weights": rows.cast(pa.list_(pa.float32()))})


def _flatten_sequences(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a slot matrix with one row per position, and the row offsets of the sequences."""
    offsets = np.append(0, np.cumsum(sequences.value_lengths())).astype(np.int32)
    return sequences.flatten().flatten().to_numpy().reshape(offsets[-1], -1), offsets


def _batch_by_length(
    offsets: np.ndarray, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length sequences, each totalling about ``limit`` positions.

    Each batch is a tuple of sequence indices and the matrix of their position indices.
    """
    lengths = np.diff(offsets)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        for batch in np.array_split(
            rows, min(math.ceil(len(rows) * length / limit), len(rows))
        ):
            yield batch, offsets[batch, None] + np.arange(length)
