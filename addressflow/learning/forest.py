"""Estimate binary class probabilities with a random forest."""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from addressflow.session import materialize, get_parallelism


def feature_array(features: Sequence[str]) -> Column:
    """Build the ``features`` column from SQL expressions, encoding true as 1 and null as -1."""
    values = ", ".join(f"coalesce(double({feature}), -1D)" for feature in features)
    return expr(f"array({values}) AS features")


def with_probability(
    examples: DataFrame, key: str, output_col: str, min_leaf: int
) -> DataFrame:
    """Train on labelled rows and add every row's positive-class probability as ``output_col``.

    Each leaf holds at least ``min_leaf`` examples. If either class is missing from ``label``, no
    model is trained and every row gets the smoothed base rate.
    """
    df = materialize(examples).withColumn("features", array_to_vector("features"))
    training = df.filter("label IS NOT NULL").selectExpr(
        key, "features", "double(label) AS label"
    )
    n_rows, n_positive = training.selectExpr("count(*)", "count_if(label = 1)").first()
    if n_positive in (0, n_rows):
        return df.withColumn(output_col, lit((n_positive + 1) / (n_rows + 2)))
    forest = RandomForestClassifier(
        numTrees=30,
        maxDepth=7,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy="0.5",
        seed=1,
    )
    # Bagging samples by row position, so a deterministic order makes the model reproducible.
    ordered = training.repartition(
        get_parallelism(df.sparkSession), key
    ).sortWithinPartitions(key)
    scored = forest.fit(materialize(ordered)).transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
