"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb

from tests.helpers import frame

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
SYLLABLES = {
    "ka": "ka ri to mu ne sa ko ya mi ha".split(),
    "ol": "ol ber und sch ein ach ung ver ten ich".split(),
    "zh": "жи ра но ве ли ко да му ше ст".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "12345 !!!",
    "İSTANBUL ΟΔΟΣ Straße ǅ é ́x K ﬁn",
    "don't we'll 'tis ''s I'M x'",
    "a b c\u0085d\x1ce\x0bf\x00g​h",
    "漢字かな 😀👩‍💻 𝒜𝓁𝓅𝒽𝒶 ½ ² ªº µ ÿ ×",
    "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|> <|endoftext|>.",
    "aaaaaaa " + "ab" * 3000 + " " + "!" * 301,
]


def prose(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    """Generate text from synthetic words, with a few sentences per line."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3], k=n_words - 1) + [
        "."
    ]
    return "".join(word + separator for word, separator in zip(words, separators))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, texts, partitions: int = 3):
    """Build a documents DataFrame, using each text's index as its id."""
    return frame(spark, DOCUMENTS, list(enumerate(texts))).repartition(
        partitions, "doc_id"
    )


def with_clashing_columns(docs, *names):
    """Add columns to ``docs`` whose names collide with columns an operator creates."""
    return docs.selectExpr("*", *(f"'theirs' AS {name}" for name in names))


def collect_by_id(df, key: str = "doc_id") -> dict:
    """Collect a DataFrame into a dict of rows keyed by id, asserting that ids are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the documents and benchmark tables and return sorted rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(sql).fetchall())


def read_sample_texts(data_dir: str) -> dict[int, str]:
    """Return the document texts in ``data_dir`` keyed by id, in ascending id order."""
    return dict(sql_rows(data_dir, "SELECT doc_id, coalesce(text, '') FROM documents"))
