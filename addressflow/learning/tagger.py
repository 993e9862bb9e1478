"""Tag the words of free-form address lines.

The tagger is trained on clerk-labelled lines or, if there are none, by distant supervision from
the gazetteer. When a line contains a known street in the record's city, its words are labelled
relative to that street. The record's other fields are appended to provide examples of postcodes,
cities and countries entered on the same line.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
)

from addressflow.cleaning.lines import PO_BOX, UNIT
from addressflow.cleaning.steps import DEFAULT_RULES, clean_addresses
from addressflow.functions.address import HOUSE_NUMBER
from addressflow.functions.text import normalize_text, quoted
from addressflow.learning.bayes import fit_weights, predict_labels
from addressflow.operators.rows import first_per_key, with_columns_once
from addressflow.operators.skew import spread_join
from addressflow.schemas import TEXT_FIELDS
from addressflow.session import materialize

LABELS = ("house_no", "street", "unit", "postcode", "city", "country", "note")

# Cap on the distance from either end of a line; larger distances add no information.
_MAX_POSITION = 7
# Combinations of fields that users enter after the street on the same line.
_LINE_ENDINGS = (
    (),
    ("postcode", "city"),
    ("city", "country"),
    ("postcode", "city", "country"),
)


def tag_address_lines(raw: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Tag each word of each record's cleaned line with one of ``LABELS`` and a ``confidence``."""
    return _fit_and_tag(
        raw.select("source_id", "address_line"), confirmed_lines(raw, gazetteer)
    )


def tag_clerk_lines(lines: DataFrame, held_out_from: date) -> DataFrame:
    """Tag the lines queued for review, training on those queued before ``held_out_from``.

    Training uses only lines with one label per word, and skips words labelled outside ``LABELS``.
    """
    lines = lines.withColumn(
        "held_out", expr(f"queued_at >= TIMESTAMP_NTZ '{held_out_from}'")
    )
    labelled = (
        clean_addresses(lines.filter("NOT held_out"))
        .selectExpr("split(address_line, ' ') AS words", "word_labels AS labels")
        .filter("labels IS NOT NULL AND size(words) = size(labels)")
    )
    return _fit_and_tag(
        lines.select("tagged_id", "held_out", "address_line"), labelled.distinct()
    )


def confirmed_lines(raw: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Build training ``words`` and ``labels`` from lines that contain a known street.

    Each line is emitted on its own and with combinations of its record's other fields appended.
    """
    raw_text = (
        raw.select(*TEXT_FIELDS)
        .distinct()
        .withColumn("spaced", normalize_text("postcode"))
    )
    variants = materialize(
        clean_addresses(raw_text)
        .dropna(subset=["address_line", "city", "country"])
        .withColumn("postcode", expr("if(postcode IS NULL, NULL, spaced)"))
        .select(*TEXT_FIELDS)
        .distinct()
        .selectExpr(
            "*",
            "split(address_line, ' ') AS words",
            "monotonically_increasing_id() line",
        )
    )
    confirmed = variants.join(_street_spans(variants, gazetteer), "line")
    labelled = with_columns_once(confirmed, {"labels": _labels_around_street()})
    return labelled.select(
        inline(F.array(*map(_append_labelled_fields, _LINE_ENDINGS)))
    )


def _fit_and_tag(df: DataFrame, labelled: DataFrame) -> DataFrame:
    """Train on ``words`` and ``labels``, then tag each distinct ``address_line`` once."""
    examples = _extract_context_features(labelled).selectExpr(
        "tokens", "labels[position] AS label"
    )
    weights = fit_weights(examples.filter(col("label").isin(*LABELS)))

    records = materialize(clean_addresses(df.distinct()).dropna())
    distinct_lines = records.select("address_line").distinct()
    lines = materialize(
        distinct_lines.withColumn("line", monotonically_increasing_id())
    )
    words = _extract_context_features(
        lines.selectExpr("line", "split(address_line, ' ') AS words")
    )
    tagged = (
        predict_labels(words, ["line", "position", "word"], weights)
        .groupBy("line")
        .agg(
            expr(
                "collect_list(struct(position + 1 AS word_no, word, label, confidence)) tags"
            )
        )
    )
    line_tags = lines.join(tagged, "line").select("address_line", "tags")
    tagged_words = spread_join(records, line_tags, ["address_line"]).selectExpr(
        "*", "inline(tags)"
    )
    return tagged_words.drop("address_line", "tags")


def _labels_around_street() -> Column:
    """Label each word given the street span, treating a nearby number as the house number."""
    context = "concat_ws(' ', slice(words, greatest(i - 2, 1), 7))"
    unit_words = f"split(concat_ws(' ', regexp_extract_all({context}, '{UNIT}|{PO_BOX}', 0)), ' ')"
    return expr(f"""transform(words, (word, i) ->
        CASE WHEN i >= first AND i < first + n_words THEN 'street'
             WHEN word RLIKE '^{HOUSE_NUMBER}$' THEN
                 CASE WHEN concat(get(words, i - 1), ' ', word) RLIKE '{UNIT}|^BOX ' THEN 'unit'
                      WHEN i BETWEEN first - 2 AND first + n_words + 1 THEN 'house_no'
                      ELSE 'note'
                 END
             WHEN array_contains({unit_words}, word) THEN 'unit'
             ELSE 'note'
        END)""")


def _append_labelled_fields(fields: Sequence[str]) -> Column:
    """Append the words of ``fields`` to ``words``, and their field names to ``labels``."""
    words, labels = ["words"], ["labels"]
    for name in fields:
        words.append(f"coalesce(split({name}, ' '), array())")
        labels.append(f"array_repeat('{name}', size({words[-1]}))")
    return expr(
        f"struct({' || '.join(words)} AS words, {' || '.join(labels)} AS labels)"
    )


def _street_spans(variants: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find the longest span (``first``, ``n_words``) matching a known street in each ``line``."""
    abbreviations = (
        f"regexp_replace(street, {quoted(f' {full}$')}, {quoted(f' {short}')})"
        for short, full in DEFAULT_RULES.street_types.items()
    )
    streets = materialize(
        gazetteer.select("country", "city", "street")
        .dropna()
        .distinct()
        .withColumn("street", explode(F.array("street", *map(expr, abbreviations))))
        .distinct()
    )
    (max_words,) = streets.selectExpr(
        "coalesce(max(size(split(street, ' '))), 1)"
    ).first()
    spans = (
        variants.selectExpr("*", "explode(sequence(0, size(words) - 1)) AS first")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({max_words}, size(words) - first))) n_words",
        )
        .withColumn("street", expr("concat_ws(' ', slice(words, first + 1, n_words))"))
        .select("line", "first", "n_words", *streets.columns)
    )
    matches = spread_join(spans, streets, streets.columns, "left_semi").drop(
        *streets.columns
    )
    return first_per_key(matches, ["line"], ["-n_words", "first"])


def _extract_context_features(lines: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``word``, with its ``position`` and feature ``tokens``."""
    masked_letters = r"regexp_replace(concat_ws(' ', words), r'[^0-9 ]+', 'A')"
    shapes = expr(f"split(translate({masked_letters}, '012345678', '999999999'), ' ')")

    def neighbour_sql(array: str, offset: int) -> str:
        return f"coalesce(get({array}, position + {offset}), '|')"

    tokens = f"""array(
        'word:' || if(shapes[position] IN ('9', '99', '999', '9A', '99A'), NULL, word),
        'ending:' || if(shapes[position] = 'A', right(word, 3), NULL),
        concat_ws(':', 'after', {neighbour_sql("words", -1)}, shapes[position]),
        concat_ws(':', 'before', {neighbour_sql("words", 1)}, shapes[position]),
        concat_ws(':', 'shapes', {neighbour_sql("shapes", -1)}, shapes[position], {neighbour_sql("shapes", 1)}),
        concat_ws(':', 'place', shapes[position], string(least(position, {_MAX_POSITION})),
                  string(least(size(words) - position, {_MAX_POSITION}))))"""
    return (
        with_columns_once(lines, {"shapes": shapes})
        .selectExpr("*", "posexplode(words) AS (position, word)")
        .withColumn("tokens", expr(tokens))
    )
