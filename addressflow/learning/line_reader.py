"""Parse free-form address lines into fields.

Whether a number is a house number, a unit or part of a postcode depends on the labels of its
neighbours, so the words of a line are labelled jointly as the most likely sequence. Each word's
features come from its spelling, its context and its roles in the gazetteer.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, try_divide

from addressflow.cleaning.steps import clean_addresses
from addressflow.learning.sequences import (
    WEIGHTS,
    feature_index_sql,
    fit_crf,
    predict_labels,
)
from addressflow.learning.tagger import LABELS
from addressflow.operators.skew import spread_join
from addressflow.session import materialize, get_parallelism
from addressflow.sources.tables import Table

LEXICON = "word STRING, roles STRING"

_LABELS = f"array({', '.join(map(repr, LABELS))})"
# Cap on the distance from either end of a line; larger distances add no information.
_MAX_POSITION = 4
# Feature templates: each combines a list of (word attribute, relative offset) pairs.
_FEATURES = (
    *([(attr, 0)] for attr in ("word", "shape", "kind", "opening", "ending")),
    *([("word", offset)] for offset in (-2, -1, 1, 2)),
    *(
        [(attr, offset), ("shape", 0)]
        for attr in ("word", "ending")
        for offset in (-1, 1)
    ),
    *(
        [(attr, offset) for offset in range(first, last + 1)]
        for attr in ("shape", "kind")
        for first, last in ((-1, 0), (0, 1), (-2, 0), (-1, 1), (0, 2))
    ),
    [("from_start", 0), ("shape", 0)],
    [("from_end", 0), ("shape", 0)],
)


@dataclass(frozen=True)
class LineReader:
    """A CRF address parser persisted as two tables: the gazetteer lexicon and feature weights."""

    lexicon: Table
    weights: Table

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Return a parser backed by the tables under ``path``, which need not exist yet."""
        return cls(
            Table(spark, f"{path}/lexicon", LEXICON),
            Table(spark, f"{path}/chain", WEIGHTS),
        )

    def learn(self, lines: DataFrame, gazetteer: DataFrame) -> None:
        """Train on ``address_line`` and ``word_labels``, and persist the model.

        Only lines with one label per word are used; a label outside ``LABELS`` leaves its word
        unlabelled. Duplicate lines are weighted by their log count so that hubs do not dominate.
        """
        lexicon = self.lexicon.replace(_build_lexicon(gazetteer))
        label_ids = f"transform(word_labels, l -> int(nvl(array_position({_LABELS}, l), 0) - 1))"
        labelled = materialize(
            clean_addresses(lines.select("address_line", "word_labels"))
            .filter("array_size(split(address_line, ' ')) = array_size(word_labels)")
            .groupBy("address_line", expr(f"{label_ids} AS labels"))
            .agg(expr("1 + ln(count(*)) AS weight"))
        )
        examples = labelled.join(
            _extract_word_features(labelled, lexicon), "address_line"
        )
        self.weights.replace(fit_crf(examples, len(LABELS)))

    def read(self, lines: DataFrame) -> DataFrame:
        """Clean and parse ``address_line``, adding a nullable column for each of ``LABELS``.

        Every word is assigned to exactly one field. Each distinct line is decoded once.
        """
        cleaned = materialize(clean_addresses(lines))
        label_ids = predict_labels(self.weights.read(), len(LABELS), "features")
        decoded = _extract_word_features(cleaned, self.lexicon.read()).withColumn(
            "n", label_ids
        )
        fields = line_fields(f"transform(n, label -> {_LABELS}[label])")
        parsed = decoded.selectExpr("address_line", f"inline(array({fields}))")
        return spread_join(cleaned, parsed, ["address_line"], "left").select(
            *lines.columns, *LABELS
        )


def line_fields(labels_sql: str) -> str:
    """Return SQL that groups the words of a cleaned ``address_line`` into a ``LABELS`` struct."""
    words = f"zip_with(split(address_line, ' '), {labels_sql}, (word, label) -> struct(word, label))"
    fields = ", ".join(
        f"nullif(array_join(filter(words, w -> w.label = '{name}').word, ' '), '') AS {name}"
        for name in LABELS
    )
    return f"transform(array({words}), words -> struct({fields}))[0]"


def whole_line_accuracy(parsed: DataFrame) -> DataFrame:
    """Compute exact-match accuracy over the parsed lines with complete ``word_labels``."""
    fully_labelled = parsed.filter(f"""
        array_size(split(address_line, ' ')) = array_size(word_labels)
        AND size(array_except(word_labels, {_LABELS})) = 0""")
    is_correct = f"struct({', '.join(LABELS)}) <=> {line_fields('word_labels')}"
    counts = fully_labelled.selectExpr(
        "count(*) AS n_judged", f"count_if({is_correct}) AS n_right"
    )
    return counts.withColumn("share_right", try_divide("n_right", "n_judged"))


def _build_lexicon(gazetteer: DataFrame) -> DataFrame:
    """Map each gazetteer word to its roles. A street's last word is usually the street type."""
    unpivot_sql = """stack(5,
        'street', regexp_replace(street, ' ?[^ ]+$', ''), 'type', substring_index(street, ' ', -1),
        'postcode', postcode, 'city', city, 'country', country) AS (role, text)"""
    names = (
        gazetteer.select("street", "postcode", "city", "country")
        .distinct()
        .selectExpr(unpivot_sql)
    )
    words = names.selectExpr("role", "explode(split(text, ' ')) AS word").groupBy(
        "word"
    )
    return words.agg(expr("array_join(sort_array(collect_set(role)), ' ') AS roles"))


def _extract_word_features(cleaned: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each distinct ``address_line`` with the hashed ``features`` of its words."""
    words = (
        cleaned.select("address_line")
        .distinct()
        .selectExpr(
            "unhex(sha2(address_line, 256)) AS line",
            "split(address_line, ' ') AS words",
        )
        .selectExpr(
            "line", "size(words) AS n_words", "posexplode(words) AS (position, word)"
        )
    )
    shape = "translate(regexp_replace(word, '[^0-9]+', 'A'), '012345678', '999999999')"
    attributes = f"""struct(
        position, word, {shape} AS shape, coalesce(roles, {shape}) AS kind,
        left(word, 3) AS opening, right(word, 3) AS ending,
        least(position, {_MAX_POSITION}) AS from_start, least(n_words - position, {_MAX_POSITION}) AS from_end)"""
    feature_indices = ", ".join(
        feature_index_sql(
            str(template_id),
            *(f"hash(get(words, i + {offset}).{attr})" for attr, offset in template),
        )
        for template_id, template in enumerate(_FEATURES)
    )
    return (
        spread_join(words, lexicon, ["word"], "left")
        .repartition(get_parallelism(cleaned.sparkSession), "line")
        .groupBy("line")
        .agg(expr(f"sort_array(collect_list({attributes})) AS words"))
        .selectExpr(
            "array_join(words.word, ' ') AS address_line",
            f"transform(words, (word, i) -> array({feature_indices})) AS features",
        )
    )
