"""Small row-level helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, evaluating each expensive expression once per row.

    Catalyst inlines a projection into every filter pushed down through it. Producing the columns
    with a single-row generator blocks that predicate pushdown.
    """
    passthrough_columns = [f"`{name}`" for name in rows.columns if name not in columns]
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(*passthrough_columns, inline(array(values)))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _one_per_key(rows, keys, order_by, "min_by")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _one_per_key(rows, keys, order_by, "max_by")


def first_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, ordered by ``order_by``, with a one-based ``rank``."""
    # Spark also applies the rank limit before the shuffle, so hot keys do not cause skew.
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return rows.selectExpr("*", f"row_number() OVER ({window}) AS rank").filter(
        f"rank <= {n}"
    )


def _one_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    # Unlike a window, an aggregate reduces hot keys map-side, before the shuffle.
    values = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    agg_expr = expr(
        f"{agg_func}(struct({values}), struct({', '.join(order_by)})) AS _chosen"
    )
    return rows.groupBy(*keys).agg(agg_expr).select(*keys, "_chosen.*")
