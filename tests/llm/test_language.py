"""Test language identification on held-out text and its smoothing against reference Kneser-Ney."""

import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from addressflow.llm import hash_arrays, queries
from addressflow.llm.characters import Alphabet
from addressflow.llm.language import (
    CharacterModel,
    LanguageIdentifier,
    _identify_languages,
    fit_kneser_ney_models,
    four_grams,
    ngram_counts,
)
from tests.helpers import frame, rows_of
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_clashing_columns,
)


def predict_languages(spark, identifier, texts):
    rows_by_id = collect_by_id(
        documents(spark, texts).select("doc_id", identifier.identify().alias("found"))
    )
    return [rows_by_id[doc_id].found for doc_id in range(len(texts))]


def pack_ngrams(ngrams):
    return np.frombuffer("".join(ngrams).encode("utf-16-le"), "<u8")


def kneser_ney(counts, gram):
    if not gram:
        return 2**-16
    lower_order_prob = kneser_ney(Counter(seen[1:] for seen in counts), gram[1:])
    context_counts = [count for seen, count in counts.items() if seen[:-1] == gram[:-1]]
    if not context_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[gram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture
def identifier(spark, rng):
    langs = ["ka", "ol"] * 150
    rows = [
        (n, prose(rng, rng.randint(5, 200), lang), lang) for n, lang in enumerate(langs)
    ]
    rows += [
        rows[0],
        (None, None, "ka"),
        (None, "1234", "digits"),
        (None, prose(rng, 99, "zh")),
    ]
    docs = with_clashing_columns(
        frame(spark, DOCUMENTS, rows), "in_fold", "gram", "found"
    )
    return LanguageIdentifier.fit(docs)


def test_predicts_language_of_held_out_documents(spark, data_dir):
    docs = queries.read_corpus(spark, data_dir).select("doc_id", "lang")
    rows = queries.language_id(spark, data_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    correct = [
        row.lang_pred == row.lang and not row.rejected for row in rows if row.held_out
    ]
    assert sum(correct) >= 0.98 * len(correct) > 0
    assert all(0 <= row.score <= 1 for row in rows)


def test_four_grams_do_not_cross_text_boundaries():
    grams, offsets = four_grams(
        *Alphabet(digits=False).spell(pa.array([" Ab, 1 É", "", "c"]))
    )
    expected = ["\0\0\0a", "\0\0ab", "\0ab\0", "ab\0é", "b\0é\0", "\0\0\0c", "\0\0c\0"]
    assert grams.tolist() == pack_ngrams(expected).tolist() and offsets.tolist() == [
        0,
        5,
        5,
        7,
    ]


def test_probabilities_match_reference_and_sum_to_one(spark, rng):
    train_text = prose(rng, 200)
    test_text = prose(rng, 10) + prose(rng, 5, "ol")
    counts = Counter(train_text[i : i + 4] for i in range(len(train_text) - 3))
    rows = [
        (0, gram, n) for gram, n in zip(pack_ngrams(counts).tolist(), counts.values())
    ]
    model = CharacterModel(
        fit_kneser_ney_models(
            frame(spark, "model INT, gram LONG, count LONG", rows), 1
        ),
        0,
    )
    test_ngrams = [test_text[i : i + 4] for i in range(len(test_text) - 3)]
    expected = [kneser_ney(counts, gram) for gram in test_ngrams]
    assert model.probabilities(pack_ngrams(test_ngrams)) == pytest.approx(
        expected, rel=1e-5
    )
    all_continuations = (
        pack_ngrams([train_text[:3] + "\0"]) | np.arange(2**16, dtype=np.uint64) << 48
    )
    assert model.probabilities(all_continuations).sum() == pytest.approx(1)


def test_accepts_known_languages_and_rejects_unknown(spark, rng, identifier):
    langs = ["ka", "ol"] * 100
    texts = [prose(rng, rng.choice([3, 30, 3_000]), lang) for lang in langs]
    predictions = predict_languages(
        spark, identifier, [*texts, prose(rng, 300_000).upper()]
    )
    assert [(row.lang, row.rejected) for row in predictions] == [
        (lang, False) for lang in [*langs, "ka"]
    ]
    unknown_lang_texts = [
        prose(rng, 30, "zh"),
        "the quick brown fox jumps over the lazy dog",
    ]
    for row in predict_languages(spark, identifier, unknown_lang_texts):
        assert row.rejected and row.lang in langs and row.score < 0.5


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions = predict_languages(spark, identifier, EDGE_CASE_TEXTS)
    undetermined = [
        (n, row.score, row.rejected)
        for n, row in enumerate(predictions)
        if row.lang == "und"
    ]
    assert undetermined == [(n, 0, True) for n in (0, 1, 2, 4)]
    assert predict_languages(spark, identifier, [None])[0].cross_entropy is None
    assert predict_languages(spark, identifier, []) == []


def test_empty_training_set_drops_only_texts_without_letters(spark):
    docs = documents(spark, ["words", "123"])
    assert rows_of(LanguageIdentifier.fit(docs).drop_rejected(docs), "text") == [
        ("words",)
    ]


def test_imbalanced_training_data_retains_minority_language(spark, rng):
    rows = [(n, prose(rng, 3_000, "ka"), "ka") for n in range(60)]
    rows += [(n, prose(rng, 60, "zh"), "zh") for n in range(60, 63)]
    identifier = LanguageIdentifier.fit(frame(spark, DOCUMENTS, rows))
    assert [language.name for language in identifier.languages] == ["ka", "zh"]
    predictions = predict_languages(
        spark, identifier, [prose(rng, 80, "ka"), prose(rng, 80, "zh")]
    )
    assert [row.lang for row in predictions] == ["ka", "zh"]


def test_sharded_models_match_reference_predictions(spark, rng, monkeypatch):
    def extract_ngrams(text):
        normalized = "\0\0\0" + "".join(
            word + "\0" for word in re.findall(r"[^\W\d]+", text.lower())
        )
        return [normalized[i : i + 4] for i in range(len(normalized) - 3)]

    monkeypatch.setattr(hash_arrays, "ENTRIES_PER_FILE", 1_000)
    train_texts = {lang: prose(rng, 80, lang) + " 한글" for lang in ("ka", "ol", "zh")}
    train_texts["ka, again"] = train_texts["ka"]
    rows = [(0, text, lang) for lang, text in train_texts.items()]
    texts = [
        prose(rng, 3, lang) + " 한글 " + prose(rng, 1, "ol")
        for lang in ("ka", "ol", "zh")
    ]
    predictions = predict_languages(
        spark, LanguageIdentifier.fit(frame(spark, DOCUMENTS, rows)), texts
    )
    for text, row in zip(texts, predictions):
        cross_entropy, lang = min(
            (
                -np.log2(
                    [
                        kneser_ney(Counter(extract_ngrams(train_text)), g)
                        for g in extract_ngrams(text)
                    ]
                ).mean(),
                lang,
            )
            for lang, train_text in train_texts.items()
        )
        assert (row.lang, row.cross_entropy) == (lang, pytest.approx(cross_entropy))


def test_held_out_labels_do_not_leak_into_training(spark, rng, tmp_path):
    rows = [
        (n, prose(rng, 20), "ka" if zlib.crc32(b"%d" % n) % 5 else "leak")
        for n in range(40)
    ]
    frame(spark, DOCUMENTS, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert set(rows_of(queries.language_id(spark, str(tmp_path)), "lang_pred")) == {
        ("ka",)
    }


def test_chunking_preserves_ngram_counts_and_predictions(
    spark, rng, identifier, monkeypatch
):
    texts = [
        *EDGE_CASE_TEXTS[1:-1],
        prose(rng, 40, "ol"),
        f"...  {prose(rng, 30)}",
        "жираnoве" * 30,
    ]
    docs = spark.range(len(texts), numPartitions=len(texts)).select(
        "id",
        lit(texts)[col("id")].alias("text"),
        expr("'x' lang"),
        expr("false in_fold"),
    )

    def collect_results():
        predictions_df = docs.select("id", identifier.identify().alias("found")).select(
            "id", "found.*"
        )
        return rows_of(ngram_counts(docs)), rows_of(predictions_df)

    expected_counts, expected_predictions = collect_results()
    for piece_bytes in (1, 7):
        monkeypatch.setattr("addressflow.llm.language.PIECE_BYTES", piece_bytes)
        assert collect_results() == (
            expected_counts,
            list(map(pytest.approx, expected_predictions)),
        )


def test_peak_memory_is_bounded_for_20_mb_text():
    text = pa.array(["жираnoве" * 1_500_000])
    alphabet = Alphabet(digits=False)
    tracemalloc.start()
    *_, n_symbols = _identify_languages(text, alphabet, [])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(n_symbols) == [12_000_001] and peak < 40e6
