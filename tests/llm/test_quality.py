"""Test the quality model on held-out documents. The low-quality text is synthetic."""

import math
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from addressflow.llm import queries
from addressflow.llm.quality import fit_quality_model, line_marginals, quality_score
from tests.helpers import frame, rows_of
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_sample_texts,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def make_junk_text(rng, n_words):
    return prose(rng, n_words).upper().replace(" ", "$$$ ")


def score_texts(spark, model, texts):
    rows_by_id = collect_by_id(
        documents(spark, texts).select("doc_id", quality_score(model).alias("score"))
    )
    return [rows_by_id[doc_id].score for doc_id in range(len(texts))]


def count_repeats(items, seen):
    n_seen_before = len(seen)
    seen.update(items)
    return len(items) - len(seen) + n_seen_before


def reference_features(lines):
    seen_bigrams, seen_lines = set(), set()
    for line, words in ((line, line.split()) for line in lines):
        char_classes = (rb"[a-z\x80-\xff]", rb"[A-Z]", rb"[0-9]", rb"[.,;:'\"()-]")
        byte_counts = [len(re.findall(pattern, line)) for pattern in char_classes]
        byte_counts.append(sum(map(len, words)) - sum(byte_counts))
        bigrams = list(zip([None, *words], words))
        word_counts = [
            sum(len(word) <= 3 for word in words),
            sum(len(word) >= 20 for word in words),
            sum(prev_word == word for prev_word, word in bigrams),
            count_repeats(words, set()),
            count_repeats(bigrams, seen_bigrams),
        ]
        ratios = [n / len(line) for n in byte_counts] + [
            n / len(words) for n in word_counts
        ]
        log_lengths = math.log1p(len(line)) / 5, math.log(len(line) / len(words)) / 2
        sentence_flags = words[0][:1].isupper(), words[-1][-1] in b'.?"'
        is_duplicate = count_repeats([tuple(sorted(words))], seen_lines)
        yield [
            *ratios,
            *map(math.sqrt, ratios),
            *log_lengths,
            *sentence_flags,
            is_duplicate,
        ]


def reference_score(model, text):
    """Score a text line by line with the standard forward-backward algorithm."""
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    features = list(reference_features(lines))
    transitions = np.exp(model.pairs)
    windows = zip(features, features[:1] + features, features[1:] + features[-1:])
    emissions = [
        np.exp(np.array([*a, *b, *c, 1]) @ model.weights) for a, b, c in windows
    ]
    forward, backward = emissions[:1], [np.ones(2)]
    for forward_emission, backward_emission in zip(emissions[1:], reversed(emissions)):
        forward.append(forward[-1] / forward[-1].sum() @ transitions * forward_emission)
        backward.append(
            transitions @ (backward_emission * backward[-1] / backward[-1].sum())
        )
    marginals = [a[1] * b[1] / (a @ b) for a, b in zip(forward, reversed(backward))]
    return np.average(marginals, weights=list(map(len, lines))) if lines else 0


@pytest.fixture
def model(spark, rng):
    texts = [
        prose(rng, 150) if doc_id % 2 else make_junk_text(rng, 150)
        for doc_id in range(120)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (1, 1),
        (3, None),
        (None, 0),
    ]
    docs = with_clashing_columns(documents(spark, texts), "label", "quality", "pos")
    return fit_quality_model(docs, frame(spark, LABELS_SCHEMA, labels))


def test_predicts_held_out_labels(spark, data_dir):
    scores_df = queries.quality_scores(spark, data_dir)
    rows = scores_df.join(
        queries.read_corpus(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for quality in (0, 1):
        predicted = [
            row.predicted for row in rows if row.held_out and row.quality == quality
        ]
        assert predicted.count(quality) >= 0.95 * len(predicted) > 0


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    flip_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    labels = queries.read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", flip_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_corpus(spark, data_dir).write.parquet(f"{tmp_path}/documents.parquet")
    baseline_df, flipped_df = (
        queries.quality_scores(spark, str(path)) for path in (data_dir, tmp_path)
    )
    assert rows_of(baseline_df) == rows_of(flipped_df)


def test_query_matches_reference_scores(spark, data_dir):
    labels = queries.read_corpus(spark, data_dir, "labels").filter(
        "crc32(string(doc_id)) % 3 <> 1"
    )
    model = fit_quality_model(queries.read_corpus(spark, data_dir), labels)
    scores_df = queries.quality_scores(spark, data_dir)
    actual = [score for _, score in rows_of(scores_df, "doc_id", "score")]
    texts = [*read_sample_texts(data_dir).values(), *EDGE_CASE_TEXTS]
    expected = [reference_score(model, text) for text in texts]
    assert actual + score_texts(spark, model, EDGE_CASE_TEXTS) == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("piece_bytes", [1, 50, 700])
def test_chunking_preserves_line_marginals(rng, model, monkeypatch, piece_bytes):
    mixed = "\n\n".join(
        [prose(rng, 200), make_junk_text(rng, 90), " ", *EDGE_CASE_TEXTS[1:]] * 2
    )
    texts = [pa.array([text]) for text in (mixed, *EDGE_CASE_TEXTS[1:])]
    unchunked_results = [line_marginals(model, text) for text in texts]
    monkeypatch.setattr("addressflow.llm.quality.PIECE_BYTES", piece_bytes)
    for text, expected in zip(texts, unchunked_results):
        assert all(map(np.array_equal, line_marginals(model, text), expected))


def test_peak_memory_is_bounded_for_20_mb_text(rng, model):
    text = pa.array([prose(rng, 150_000) * 22])
    tracemalloc.start()
    marginals, lengths, _ = line_marginals(model, text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert lengths.sum() > 19e6 and np.isfinite(marginals).all() and peak < 80e6


def test_score_is_fraction_of_high_quality_text(spark, rng, model):
    good = prose(rng, 3_000)
    bad = make_junk_text(rng, 1_000)
    expected = [1, 0, len(good) / len(good + bad)]
    assert score_texts(spark, model, [good, bad, f"{good}\n{bad}"]) == pytest.approx(
        expected, abs=0.05
    )


def test_scores_edge_case_and_very_long_texts(spark, rng, model):
    scores = score_texts(spark, model, [*EDGE_CASE_TEXTS, prose(rng, 300_000)])
    assert scores[:3] == [0, 0, 0] and scores[-1] > 0.9
    assert all(0 <= score <= 1 for score in scores)
    assert (
        score_texts(spark, model, [None]) == [0] and score_texts(spark, model, []) == []
    )


def test_long_documents_do_not_dominate_training_sample(spark, rng):
    texts = [
        make_junk_text(rng, 20_000) if doc_id else prose(rng, 1_500)
        for doc_id in range(8)
    ]
    labels = frame(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id == 0)) for doc_id in range(8)]
    )
    model = fit_quality_model(documents(spark, texts), labels, max_lines=400)
    good_score, bad_score = score_texts(
        spark, model, [prose(rng, 300), make_junk_text(rng, 300)]
    )
    assert good_score > 0.9 and bad_score < 0.1


def test_model_without_labels_returns_neutral_scores(spark):
    docs = frame(spark, DOCUMENTS, [(None, "Some words.")] * 2)
    model = fit_quality_model(docs, frame(spark, LABELS_SCHEMA, []))
    assert rows_of(docs.select(quality_score(model))) == [(0.5,), (0.5,)]
