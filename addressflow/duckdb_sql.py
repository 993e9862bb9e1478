"""SQL helpers shared by the ``expected_sql`` modules.

Those modules are brute-force reference implementations of each query in plain DuckDB SQL, and are
not meant to scale. They document what the Spark jobs compute and serve as the test oracle.
"""


def with_views(body: str, **views: str) -> str:
    """Prepend ``views`` to ``body`` as CTEs. Each may reference earlier CTEs and itself."""
    ctes = ",\n".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in views.items())
    return f"WITH RECURSIVE {ctes}\n{body}"


def has_valid_position(row: str) -> str:
    """Return a predicate checking that the coordinates of ``row`` are in range."""
    # DuckDB may evaluate a range predicate from Parquet statistics, which exclude NaN.
    return f"""coalesce({row}.lat BETWEEN -90 AND 90 AND {row}.lon BETWEEN -180 AND 180
                        AND isfinite({row}.lat) AND isfinite({row}.lon), false)"""


def has_usable_position(row: str) -> str:
    """Return a predicate checking that the coordinates of ``row`` are in range and not (0, 0)."""
    return f"({has_valid_position(row)} AND NOT ({row}.lat = 0 AND {row}.lon = 0))"


def distance_metres(a: str, b: str) -> str:
    """Return SQL for the great-circle distance between two rows; null unless both are valid."""
    return f"""(CASE WHEN {has_valid_position(a)} AND {has_valid_position(b)} THEN 2 * 6371000 * asin(sqrt(least(1,
        sin(radians({b}.lat - {a}.lat) / 2) ** 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
          * sin(radians({b}.lon - {a}.lon) / 2) ** 2))) END)"""


def edits(a: str, b: str) -> str:
    """Return SQL for the Levenshtein distance, in code points, between two normalized strings.

    DuckDB counts bytes, so multibyte characters are first mapped to ASCII characters that cannot
    occur in normalized text.
    """
    multibyte_chars = (
        f"list_sort(list_distinct(regexp_extract_all({a} || {b}, '[^ -~]')))"
    )
    replacement_chars = "abcdefghijklmnopqrstuvwxyz!#$%&()*+,-./:;<=>?@"
    source_chars = f"coalesce(array_to_string({multibyte_chars}, ''), '')"
    ascii_exprs = (
        f"translate({text}, {source_chars}, '{replacement_chars}')" for text in (a, b)
    )
    return f"levenshtein({', '.join(ascii_exprs)})"


def trigrams(text: str) -> str:
    """Return SQL for the distinct code point trigrams of ``text``."""
    return f"list_distinct([substring({text}, i, 3) FOR i IN range(1, length({text}) - 1)])"


def jaccard(a: str, b: str) -> str:
    """Return SQL for the Jaccard similarity of two lists, ignoring duplicates."""
    return f"(len(list_intersect({a}, {b})) / len(list_distinct({a} || {b})))"


def lower_median(value: str) -> str:
    """Return a median aggregate that takes the lower middle value when the count is even."""
    return f"list({value} ORDER BY {value})[(count(*) + 1) // 2]"


def connected_components(nodes: str, edges: str) -> str:
    """Return SQL for each node's ``component``: the smallest node connected by edges (a, b)."""
    return with_views(
        "SELECT node, min(origin) AS component FROM reached GROUP BY node",
        both_ways=f"SELECT a, b FROM {edges} UNION ALL SELECT b, a FROM {edges}",
        reached=f"""
            SELECT node, node AS origin FROM {nodes}
            UNION SELECT b, origin FROM reached JOIN both_ways ON a = node AND origin < b""",
    )
