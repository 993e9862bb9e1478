"""Naive Bayes classifier over tokens, with the model stored as a DataFrame.

Training is one aggregation and scoring is one join, so the vocabulary can grow with the data
without feature hashing, collecting to the driver or broadcasting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from addressflow.operators.skew import spread_join
from addressflow.session import materialize, compute_num_tasks

# Target number of rows scored per task, regardless of input size.
ROWS_PER_TASK = 100_000

# Bias token added to every example. Its weight is the label's log prior.
_BIAS = "''"
# Weights are rounded to binary fractions, so their sums are exact and independent of row order.
_WEIGHT_GRID = 2**20


def fit_weights(examples: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Fit a ``weight`` per ``token`` and ``label`` from rows of ``tokens`` and ``label``.

    Token counts are smoothed towards the prior. Weights are relative to that baseline, so an
    unseen token-label pair has weight 0 and needs no row.
    """
    counts = materialize(
        _explode_tokens(examples, ["label"]).groupBy("token", "label").count()
    )
    label_counts = counts.filter(f"token = {_BIAS}").selectExpr(
        "label", "count AS size"
    )
    (n_examples,) = label_counts.selectExpr("coalesce(sum(size), 1)").first()
    prior = f"(size / {n_examples})"
    weight = f"if(token = {_BIAS}, ln({prior}), log1p(count / ({smoothing} * {prior})))"
    rounded = f"rint({weight} * {_WEIGHT_GRID}) / {_WEIGHT_GRID} AS weight"
    return materialize(
        spread_join(counts, label_counts, ["label"]).selectExpr(
            "token", "label", rounded
        )
    )


def predict_labels(
    rows: DataFrame, keys: Sequence[str], weights: DataFrame
) -> DataFrame:
    """Predict a ``label`` and its ``confidence`` for each row of ``keys`` and ``tokens``.

    Each token is shuffled with only its row ID and joined to one array of weights for all labels.
    The arrays are exploded only in the task that sums them.
    """
    rows = materialize(
        rows.select(*keys, "tokens", monotonically_increasing_id().alias("_row"))
    )
    n_tasks = compute_num_tasks(rows, ROWS_PER_TASK)
    model = weights.groupBy("token").agg(
        expr("collect_list(struct(label, weight)) AS weights")
    )
    # With an inner join, Spark might broadcast the tokens because it underestimates their count.
    token_weights = spread_join(
        _explode_tokens(rows, ["_row"]), model, ["token"], "left", tasks=n_tasks
    )
    exploded = token_weights.repartition(n_tasks, "_row").selectExpr(
        "_row", "inline_outer(weights)"
    )
    scores = exploded.groupBy("_row", "label").agg(expr("sum(weight) AS score"))
    label_scores = "collect_list(if(label IS NULL, NULL, struct(score, label)))"
    ranked = scores.groupBy("_row").agg(
        expr(f"sort_array({label_scores}, false) AS ranked")
    )
    sum_exp = "aggregate(ranked, 0D, (total, other) -> total + exp(other.score - ranked[0].score))"
    confidence = f"coalesce(try_divide(1, {sum_exp}), 0) AS confidence"
    predictions = ranked.selectExpr("_row", "get(ranked, 0).label AS label", confidence)
    row_keys = rows.select("_row", *keys).repartition(n_tasks, "_row")
    return row_keys.join(predictions.hint("merge"), "_row").drop("_row")


def _explode_tokens(rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    tokens = rows.selectExpr(
        *keep_cols, f"explode(array_union(array({_BIAS}), tokens)) AS token"
    )
    return tokens.filter("token IS NOT NULL")
