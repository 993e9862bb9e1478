"""Learn edit costs from pairs of typed and intended street names.

Each intended character is kept, omitted or replaced, and extra characters may be added. Individual
edits are unlabelled, so their probabilities are estimated by expectation-maximisation (EM) over all
alignments (Ristad and Yianilos, "Learning string-edit distance", 1998). Each iteration is one Spark
aggregation over all pairs. The cost of an edit is its negative log-probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from addressflow.learning.alignment import (
    GAP,
    KEPT,
    OTHER,
    best_alignment_scores,
    expected_edits,
)
from addressflow.session import materialize, get_parallelism

# An empty string is a gap and null is any out-of-alphabet character. One row stores the ``limit``.
EDIT_COSTS = "edit STRING, typed STRING, meant STRING, cost DOUBLE"
# Costs are multiples of this power of two, so that sums and tie comparisons are exact.
COST_UNIT = 2.0**-10

# Observations needed before a character's own error rates outweigh the average over all characters.
_PRIOR_PSEUDOCOUNT = 50
# EM stops when the relative improvement in log-likelihood falls below this value.
_TOLERANCE = 2e-3


@dataclass(frozen=True)
class EditCosts:
    """A cost ``matrix[typed, meant]`` over ``alphabet`` and the maximum total cost of a match."""

    alphabet: str
    matrix: np.ndarray
    limit: float = math.inf

    @classmethod
    def learn(cls, pairs: DataFrame, max_letters: int = 500) -> Self:
        """Fit edit costs to the ``typed`` and ``meant`` columns of ``pairs``.

        The ``max_letters`` most frequent code points get individual costs. All others, including
        unseen ones, share costs. If ``pairs`` is empty, all edits of the same type cost the same.
        """
        pairs = pairs.select("typed", "meant").repartition(
            get_parallelism(pairs.sparkSession)
        )
        pairs = materialize(pairs)
        letters = pairs.selectExpr(
            "explode(split(typed || meant, '')) AS letter"
        ).groupBy("letter")
        ranked = letters.count().filter("letter <> ''").orderBy(desc("count"), "letter")
        letter_counts = dict(sorted(ranked.take(max_letters)))
        alphabet = "".join(letter_counts)
        letter_probs = np.array([1, 1, *letter_counts.values()]) / (
            2 + sum(letter_counts.values())
        )

        counts = np.zeros((len(letter_probs) + 1, len(letter_probs)))
        log_likelihood = -math.inf
        while True:
            weights = np.log(_smoothed_probabilities(counts, letter_probs))
            previous = log_likelihood
            counts, log_likelihood = _expectation_step(
                pairs, alphabet, weights, np.log(letter_probs)
            )
            if log_likelihood - previous <= _TOLERANCE * abs(log_likelihood):
                break
        matrix = COST_UNIT * np.ceil(
            -np.log(_smoothed_probabilities(counts, letter_probs)) / COST_UNIT
        ).clip(min=1)
        matrix[KEPT] = 0
        return cls(alphabet, matrix)

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Load costs from a DataFrame produced by ``as_table``."""
        rows = df.collect()
        alphabet = "".join(sorted({row.typed for row in rows if row.typed}))
        letter_index = {letter: n for n, letter in enumerate(["", None, *alphabet])}
        matrix = np.zeros((len(letter_index) + 1, len(letter_index)))
        for row in filter(lambda row: row.edit != "limit", rows):
            matrix[letter_index[row.typed], letter_index[row.meant]] = row.cost
        return cls(
            alphabet, matrix, next(row.cost for row in rows if row.edit == "limit")
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the cost of each ``typed``-to-``meant`` edit using the ``EDIT_COSTS`` schema."""
        rows = [{"edit": "limit", "cost": self.limit}]
        letters = ["", None, *self.alphabet]
        for (row, column), cost in np.ndenumerate(self.matrix[:KEPT]):
            if row != column or row == OTHER:
                edit = (
                    "insert" if row == GAP else "delete" if column == GAP else "replace"
                )
                rows.append(
                    dict(
                        edit=edit, typed=letters[row], meant=letters[column], cost=cost
                    )
                )
        return spark.createDataFrame(pa.Table.from_pylist(rows[::-1]), EDIT_COSTS)

    def between(self, typed: Sequence[str], meant: Sequence[str]) -> np.ndarray:
        """Return each pair's weighted edit distance, editing each code point at most once."""
        return np.abs(best_alignment_scores(typed, meant, self.alphabet, -self.matrix))


def _smoothed_probabilities(counts: np.ndarray, letter_probs: np.ndarray) -> np.ndarray:
    """Estimate edit probabilities, smoothing low ``counts`` towards the edit type's average."""
    meant_counts = counts[:, OTHER:]
    omitted, replaced, unchanged = (
        1 + meant_counts[rows].sum() for rows in (GAP, slice(OTHER, KEPT), KEPT)
    )
    prior = np.array(
        [omitted, *(replaced * letter_probs[OTHER:]), unchanged + _PRIOR_PSEUDOCOUNT]
    )
    smoothed = counts + _PRIOR_PSEUDOCOUNT * prior[:, None] / prior.sum()
    probabilities = smoothed / smoothed.sum(axis=0)
    extra = counts[:KEPT, GAP] + letter_probs + 1 / len(letter_probs)
    probabilities[:KEPT, GAP] = extra / (prior.sum() + extra.sum())
    return probabilities


def _expectation_step(
    pairs: DataFrame, alphabet: str, weights: np.ndarray, background: np.ndarray
) -> tuple[np.ndarray, float]:
    align = partial(
        expected_edits, alphabet=alphabet, weights=weights, background=background
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(weights.size + 1)
        for batch in batches:
            sums += np.append(
                *align(batch["typed"].to_pylist(), batch["meant"].to_pylist())
            )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "amount": sums[sums != 0]})

    partial_sums = pairs.mapInArrow(aggregate_partition, "cell BIGINT, amount DOUBLE")
    cells, amounts = partial_sums.groupBy("cell").sum("amount").toArrow().columns
    sums = np.bincount(cells.to_numpy(), amounts.to_numpy(), weights.size + 1).astype(
        float
    )
    return sums[:-1].reshape(weights.shape), sums[-1]
